"""Run a built-in corpus job: ``python -m playtally.llm JOB --data FOLDER --output FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from playtally.llm import jobs
from playtally.session import start_session

JOBS = (
    jobs.document_quality,
    jobs.line_quality,
    jobs.distinct_lines,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.source_mix,
    jobs.balanced_shards,
    jobs.piece_round_trip,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its full result to a new Parquet table."""
    parser = ArgumentParser(
        "playtally.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--data", required=True, help="folder of Parquet tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(start_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
