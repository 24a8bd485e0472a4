"""Text corpus preprocessing for language model training.

Nothing else in ``rollbook`` depends on this package. Unless documented otherwise, each operator:

* processes full texts, treating null as empty and invalid UTF-8 as U+FFFD;
* returns one row per input row, so duplicates are preserved and empty input gives empty output;
* preserves extra columns, but overwrites any that share a name with an output column;
* reports positions as zero-based code point offsets, with exclusive span ends.
"""
