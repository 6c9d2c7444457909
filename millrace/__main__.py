"""CLI entry point for ``python -m millrace`` and ``spark-submit millrace/__main__.py``."""

from millrace.cli import main

if __name__ == "__main__":
    main()
