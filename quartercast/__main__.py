"""CLI entry point for both ``python -m quartercast`` and ``spark-submit``."""

from quartercast.cli import main

if __name__ == "__main__":
    main()
