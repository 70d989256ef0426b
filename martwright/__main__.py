"""CLI entry point: ``python -m martwright`` or ``spark-submit martwright/__main__.py``."""

from martwright.cli import main

if __name__ == "__main__":
    main()
