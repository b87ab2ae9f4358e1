"""CLI entry point for the corpus jobs: ``python -m foldwise.llm JOB --input FOLDER --output FOLDER [options]``."""

from foldwise.cli import collect_jobs, main
from foldwise.llm import jobs

if __name__ == "__main__":
    main(
        jobs=collect_jobs(jobs),
        description="Prepare training data for language models on Spark.",
    )
