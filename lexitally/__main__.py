"""Command line: run the daily reports with spark-submit or ``python -m``.

    python -m lexitally process_data     --source-dir D --out O [--dataset news] [--targets a b c]
                                         [--measure documents|occurrences]
    python -m lexitally process_data_all --source-dir D --out O [--dataset news]
    python -m lexitally both             --source-dir D --out O [--targets a b c] [--measure ...]

``process_data`` writes the target snapshot, ``process_data_all`` the
vocabulary snapshot (and logs its top words), ``both`` writes both with one
scan and one run date. The Spark session comes from the submitting
environment. The written paths are printed; any failure exits non-zero.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from pyspark.sql import SparkSession

from lexitally.plans.reports import run_reports, run_target_report, run_vocabulary_report


def _arguments(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="lexitally", description="Word-frequency reports on Spark.")
    parser.add_argument("command", choices=["process_data", "process_data_all", "both"])
    parser.add_argument("--source-dir", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="folder for the dated snapshots")
    parser.add_argument("--dataset", default="news")
    parser.add_argument("--split", default="test")
    parser.add_argument("--text-column", default=None)
    parser.add_argument("--targets", nargs="*", default=None, help="target words (default: the dataset's list)")
    parser.add_argument("--run-date", default=None, type=dt.date.fromisoformat, help="YYYY-MM-DD (default today)")
    parser.add_argument(
        "--measure", default="documents", choices=["documents", "occurrences"],
        help="targets: count rows containing each word (default) or its occurrences",
    )
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run one command; returns the process exit code (0 on success)."""
    args = _arguments(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"lexitally-{args.command}").getOrCreate()
    common = dict(dataset=args.dataset, split=args.split, text_col=args.text_column, run_date=args.run_date)
    if args.command == "process_data":
        print(run_target_report(spark, args.source_dir, args.out, targets=args.targets, measure=args.measure, **common))
    elif args.command == "process_data_all":
        print(run_vocabulary_report(spark, args.source_dir, args.out, **common).path)
    else:
        for path in run_reports(spark, args.source_dir, args.out, targets=args.targets, measure=args.measure, **common).values():
            print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
