"""CLI entry point for `python -m flowwarden` and `spark-submit`."""

from flowwarden.cli import main

if __name__ == "__main__":
    main()
