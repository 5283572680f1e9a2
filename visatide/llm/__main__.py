"""Run a corpus job by name: ``python -m visatide.llm JOB DATA``."""

from visatide.catalog import get_jobs
from visatide.cli import main
from visatide.llm import queries

if __name__ == "__main__":
    main(available=get_jobs([queries]))
