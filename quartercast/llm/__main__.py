"""CLI entry point for running corpus queries with ``python -m quartercast.llm``."""

from quartercast.llm.cli import main

if __name__ == "__main__":
    main()
