"""CLI entry point for ``python -m billrelay`` and ``spark-submit``."""

from billrelay.cli import main

if __name__ == "__main__":
    main()
