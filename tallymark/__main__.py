"""CLI entry point for `python -m tallymark` and `spark-submit`."""

from tallymark.cli import main

if __name__ == "__main__":
    main()
