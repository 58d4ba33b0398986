"""CLI entry point for `python -m weekglass` and spark-submit."""

from weekglass.cli import main

if __name__ == "__main__":
    main()
