"""CLI entry point for ``python -m cardrisk`` and ``spark-submit``."""

from cardrisk.cli import main

main()
