"""Entry point for ``python -m clickcast`` and ``spark-submit``."""

from clickcast.cli import main

main()
