"""CLI entry point for `python -m glucostride` and `spark-submit`."""

from glucostride.cli import main

if __name__ == "__main__":
    main()
