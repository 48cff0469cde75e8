"""Date-named Parquet snapshots.

A report is saved as ``<folder>/<prefix>_<date>.parquet``. Writing again for
the same prefix and date replaces that snapshot (Spark's overwrite mode
replaces exactly that folder); snapshots of other dates or prefixes are
never touched. The date is only in the name, never a column.

Rows are first written to a staging folder beside the snapshot, so a job that
fails while computing them leaves the previous snapshot as it was.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.sources.storage import list_names, path_exists, remove_own_dir, rename

DEFAULT_DATE_FORMAT = "%Y%m%d"


def format_run_date(run_date: dt.date | dt.datetime | str | None, date_format: str = DEFAULT_DATE_FORMAT) -> str:
    """The date part of a snapshot name; ``None`` means today on the local clock."""
    if run_date is None:
        run_date = dt.datetime.now()
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return run_date.strftime(date_format)


def snapshot_path(
    out_dir: str,
    prefix: str,
    run_date: dt.date | dt.datetime | str | None = None,
    date_format: str = DEFAULT_DATE_FORMAT,
) -> str:
    """``<out_dir>/<prefix>_<date>.parquet``."""
    return f"{out_dir.rstrip('/')}/{prefix}_{format_run_date(run_date, date_format)}.parquet"


def write_snapshot(
    df: DataFrame,
    out_dir: str,
    prefix: str = "word_count",
    run_date: dt.date | dt.datetime | str | None = None,
    date_format: str = DEFAULT_DATE_FORMAT,
) -> str:
    """Write ``df`` as a dated snapshot, replacing a same-day one; return the path."""
    return publish_snapshot(df.sparkSession, stage_snapshot(df, out_dir), snapshot_path(out_dir, prefix, run_date, date_format))


def stage_snapshot(df: DataFrame, out_dir: str) -> str:
    """Write ``df`` to a new staging folder in ``out_dir``; return its path."""
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    df.write.parquet(staging)
    return staging


def publish_snapshot(spark: SparkSession, staging: str, path: str) -> str:
    """Turn a staging folder of this run into the snapshot ``path``: by a
    rename, or by copying it over a snapshot that is already there."""
    if path_exists(spark, path) or not rename(spark, staging, path):
        spark.read.parquet(staging).write.mode("overwrite").parquet(path)
        remove_own_dir(spark, staging)
    return path


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read one snapshot folder back."""
    return spark.read.parquet(path)


def read_dated_snapshots(spark: SparkSession, out_dir: str, prefix: str) -> DataFrame:
    """Every ``<prefix>_<YYYYMMDD>.parquet`` snapshot in ``out_dir`` with its
    date as ``snapshot_date``, taken from the folder name of each file. Without
    any snapshot, an empty table of word counts."""
    if not any(re.fullmatch(re.escape(prefix) + r"_\d{8}\.parquet", name) for name in list_names(spark, out_dir)):
        return spark.createDataFrame([], "snapshot_date date, word string, word_count bigint")
    pattern = f"{out_dir.rstrip('/')}/{prefix}_[0-9][0-9][0-9][0-9][0-9][0-9][0-9][0-9].parquet"
    df = spark.read.parquet(pattern)
    name = F.regexp_extract(F.col("_metadata.file_path"), re.escape(prefix) + r"_(\d{8})\.parquet/", 1)
    return df.select(F.to_date(name, "yyyyMMdd").alias("snapshot_date"), *df.columns)
