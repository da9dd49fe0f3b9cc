"""CLI entry point for `python -m adresar` and spark-submit."""

from adresar.cli import main

if __name__ == "__main__":
    main()
