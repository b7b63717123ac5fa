"""CLI entry point for ``python -m changefeed`` and spark-submit."""

from changefeed.cli import main

if __name__ == "__main__":
    main()
