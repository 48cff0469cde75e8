"""The vocabulary report of every outlet at once.

All outlets are counted in one pass and staged together, partitioned by
outlet; each outlet's part then becomes a dated snapshot in a folder of its
own. The folder is named by a hash of the source value, as values that differ
only by case or a trailing space are separate outlets, and so are null and the
empty string.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import tokenize
from lexitally.operators.tokens import WORD
from lexitally.plans.reports import VOCABULARY_PREFIX
from lexitally.sources.snapshots import publish_snapshot, snapshot_path
from lexitally.sources.storage import list_names, remove_own_dir

SNAPSHOT_SCHEMA = "source string, word string, word_count bigint"


def run_outlet_reports(
    spark: SparkSession, corpus: DataFrame, out_dir: str, source_col: str = "source", text_col: str = "description",
    run_date: dt.date | str | None = None,
) -> dict[str, str]:
    """Write ``<out_dir>/<outlet>/word_count_all_<YYYYMMDD>.parquet`` for every
    outlet that has words; return the paths by outlet folder."""
    outlet = F.coalesce(F.md5(F.col(source_col).cast("binary")), F.lit("none"))
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    (
        corpus.select(F.col(source_col).alias("source"), F.explode(tokenize(text_col)).alias(WORD))
        .groupBy("source", WORD).agg(F.count(F.lit(1)).alias("word_count"))
        .select("source", WORD, "word_count", outlet.alias("outlet"))
        .repartitionByRange("outlet", WORD).write.partitionBy("outlet").parquet(staging)
    )
    run_date = run_date or dt.datetime.now().date()
    names = [name.removeprefix("outlet=") for name in list_names(spark, staging) if name.startswith("outlet=")]
    paths = {
        name: publish_snapshot(spark, f"{staging}/outlet={name}", snapshot_path(f"{out_dir}/{name}", VOCABULARY_PREFIX, run_date))
        for name in names
    }
    remove_own_dir(spark, staging)
    return paths


def read_outlet_snapshots(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Outlets' snapshots as one table: ``(source, word, word_count)``."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SNAPSHOT_SCHEMA)
