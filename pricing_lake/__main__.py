"""CLI entry point for ``python -m pricing_lake`` and ``spark-submit``."""

from pricing_lake.cli import main

if __name__ == "__main__":
    main()
