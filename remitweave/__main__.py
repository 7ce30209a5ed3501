"""CLI entry point for `python -m remitweave` and spark-submit."""

from remitweave.cli import main

if __name__ == "__main__":
    main()
