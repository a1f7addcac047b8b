"""CLI entry point for ``python -m gridtally`` and ``spark-submit``."""

from gridtally.cli import main

if __name__ == "__main__":
    main()
