"""Entry point for ``python -m tastekin`` and for ``spark-submit``."""

from tastekin.cli import main

if __name__ == "__main__":
    main()
