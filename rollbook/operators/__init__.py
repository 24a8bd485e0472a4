"""Generic DataFrame transformations with no university-specific logic."""
