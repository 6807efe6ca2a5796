"""Command line: ``python -m seglab run --tables DIR --output DIR [--as-of YYYY-MM-DD]``.

Builds parent and child features and segments for one run date and writes the
four dated datasets, printing how many rows each holds for that date.
"""

from __future__ import annotations

import argparse
from datetime import date

from seglab import DEFAULT_AS_OF
from seglab.plans.segment_jobs import segmentation_run_job
from seglab.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="seglab", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="build features and segments for one run date")
    run.add_argument("--tables", required=True, help="folder holding the <table>.parquet inputs")
    run.add_argument("--output", required=True, help="folder of the dated output datasets")
    run.add_argument("--as-of", type=date.fromisoformat, default=DEFAULT_AS_OF, help="run date (default %(default)s)")
    args = parser.parse_args(argv)
    spark = build_session()
    segmentation_run_job(spark, args.tables, args.as_of, args.output).show(truncate=False)


if __name__ == "__main__":
    main()
