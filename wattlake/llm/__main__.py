"""The command line for corpus jobs: ``python -m wattlake.llm JOB``, or this file given to spark-submit."""

import argparse
from collections.abc import Sequence

from wattlake.llm import queries
from wattlake.session import cluster_session, local_session

JOBS = (
    queries.page_articles,
    queries.archived_pages,
    queries.listed_pages,
    queries.document_toxicity,
    queries.document_quality,
    queries.document_duplicates,
    queries.embedding_duplicates,
    queries.document_contamination,
    queries.training_chats,
    queries.document_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a corpus directory and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="wattlake.llm", description="Prepare text corpora on Apache Spark."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this machine, in a session tuned for so many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        job_parser.add_argument("--corpus", required=True, metavar="FOLDER")
        job_parser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="a folder that does not exist yet",
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = local_session(args.cores) if args.cores else cluster_session()
    args.job(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
