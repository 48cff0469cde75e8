"""Backfilling one dated vocabulary snapshot per ingest day.

All days are counted in a single pass (one scan, one shuffle) and written
once, partitioned by day, to a staging folder inside the output folder. The
staged rows are range-partitioned on ``(day, word)``, so a busy day spreads
over several tasks while quiet days share one, and each day ends up in a few
files. Each staged day folder then becomes its snapshot by a rename, a
metadata operation; only a day that already has a snapshot (a rerun) is
rewritten through Spark's overwrite, which replaces exactly that snapshot.
The staging folder, created by this run, is removed at the end.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import tokenize
from lexitally.functions.timefns import utc_date
from lexitally.operators.tokens import WORD
from lexitally.sources.snapshots import snapshot_path, write_snapshot
from lexitally.sources.storage import list_names, path_exists, remove_own_dir, rename, write_text

SNAPSHOT_SCHEMA = "word string, word_count bigint"


def daily_word_counts_by(corpus: DataFrame, text_col: str = "description", day_of: str = "ingested_at") -> DataFrame:
    """``(day, word, word_count)`` by UTC day of ``day_of``."""
    rows = corpus.select(utc_date(day_of).alias("day"), F.explode(tokenize(text_col)).alias(WORD))
    return rows.groupBy("day", WORD).agg(F.count(F.lit(1)).alias("word_count"))


def backfill_daily_snapshots(
    spark: SparkSession,
    corpus: DataFrame,
    out_dir: str,
    prefix: str = "word_count_all",
    text_col: str = "description",
    day_of: str = "ingested_at",
) -> list[str]:
    """Write ``<out_dir>/<prefix>_<YYYYMMDD>.parquet`` for every day having
    a row and return the paths; rerunning replaces only the snapshots of the
    days it writes. Days whose rows hold no tokens get an empty snapshot."""
    out_dir = out_dir.rstrip("/")
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex[:12]}"
    counted = daily_word_counts_by(corpus, text_col, day_of)
    counted.repartitionByRange("day", WORD).write.partitionBy("day").parquet(staging)
    days = sorted(r["day"] for r in corpus.select(utc_date(day_of).alias("day")).distinct().collect())
    staged = {
        dt.date.fromisoformat(name.split("=", 1)[1]): f"{staging}/{name}"
        for name in list_names(spark, staging)
        if name.startswith("day=")
    }
    paths = []
    for day in days:
        target = snapshot_path(out_dir, prefix, day)
        source = staged.get(day)
        if source is None:
            write_snapshot(spark.createDataFrame([], SNAPSHOT_SCHEMA), out_dir, prefix, day)
        elif not path_exists(spark, target) and rename(spark, source, target):
            write_text(spark, f"{target}/_SUCCESS", "")
        else:
            write_snapshot(spark.read.parquet(source), out_dir, prefix, day)
        paths.append(target)
    remove_own_dir(spark, staging)
    return paths
