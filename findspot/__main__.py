"""Entry point for ``python -m findspot`` and ``spark-submit``."""

from findspot.cli import main

if __name__ == "__main__":
    main()
