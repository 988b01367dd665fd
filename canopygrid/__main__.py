"""CLI entry point for ``python -m canopygrid`` and ``spark-submit``."""

from canopygrid.cli import main

if __name__ == "__main__":
    main()
