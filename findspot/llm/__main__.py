"""Entry point for ``python -m findspot.llm`` and ``spark-submit``."""

from findspot.cli import main
from findspot.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
