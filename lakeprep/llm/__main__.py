"""CLI for the corpus queries: ``python -m lakeprep.llm JOB --input FOLDER --output URI``."""

from lakeprep.cli import main
from lakeprep.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
