"""CLI entry point for ``python -m pistelake`` and ``spark-submit``."""

from pistelake.cli import main

if __name__ == "__main__":
    main()
