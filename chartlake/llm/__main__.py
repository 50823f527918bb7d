"""Run one corpus job on a data directory: ``python -m chartlake.llm JOB DATA OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from chartlake.llm.jobs import JOBS
from chartlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Write the job's full result as Parquet. If the output directory exists, fail without modifying it."""
    parser = argparse.ArgumentParser(
        prog="python -m chartlake.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data", help="folder with the input tables")
        subparser.add_argument("output", help="new Parquet folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
