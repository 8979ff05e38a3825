"""Command line: run one named job over a folder of landed tables.

    python -m wavestat JOB TABLES_DIR [--out FOLDER] [--show N]

With ``--out`` the result is written as Parquet to that folder, which must not
exist yet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from wavestat.plans.catalog import JOBS
from wavestat.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wavestat", description="Run a wavestat job over landed tables.")
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="job name, e.g. category_share_trend")
    parser.add_argument("tables_dir", help="folder holding one Parquet table per landed input")
    parser.add_argument("--out", help="write the result to this new folder as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
