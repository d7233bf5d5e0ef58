"""CLI entry point for ``python -m heatwise`` and ``spark-submit``."""

from heatwise.cli import main

if __name__ == "__main__":
    main()
