"""CLI entry point for ``python -m ledgerscope`` and ``spark-submit``."""

from ledgerscope.cli import main

main()
