"""Lets ``python -m shelfrank.llm`` and ``spark-submit`` start the corpus jobs."""

from shelfrank.cli import main
from shelfrank.llm.jobs import JOBS

if __name__ == "__main__":
    main(
        jobs={job.__name__: job for job in JOBS},
        purpose="Prepare a text corpus for training.",
    )
