"""CLI entry point for `python -m arenalake` and `spark-submit`."""

from arenalake.cli import main

if __name__ == "__main__":
    main()
