"""CLI entry point for `python -m birthlake`."""

from birthlake.cli import main

main()
