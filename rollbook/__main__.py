"""Command-line entry point."""

from rollbook.cli import main

main()
