"""Entry point for ``python -m tariffloom`` and for ``spark-submit``."""

from tariffloom.cli import main

if __name__ == "__main__":
    main()
