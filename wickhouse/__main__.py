"""CLI entry point for ``python -m wickhouse`` and ``spark-submit``."""

from wickhouse.cli import main

if __name__ == "__main__":
    main()
