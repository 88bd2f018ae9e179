"""CLI entry point for ``python -m footfall`` and ``spark-submit footfall/__main__.py``."""

from footfall.cli import main

main()
