"""CLI entry point for `python -m orderloom` and spark-submit."""

from orderloom.cli import main

if __name__ == "__main__":
    main()
