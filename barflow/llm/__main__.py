"""Command-line interface: ``python -m barflow.llm <job> --input <folder> --output <folder>``."""

from barflow import cli
from barflow.llm import queries

if __name__ == "__main__":
    cli.main(available={job.__name__: job for job in queries.JOBS})
