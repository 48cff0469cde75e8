"""Streaming word statistics over arriving article records.

Running counts live in Structured Streaming's state store, keyed by word, so
each micro-batch only shuffles its own tokens and the changed totals come
out in ``update`` mode. ``foreachBatch`` then upserts those totals into a
stored table (see :mod:`lexitally.streaming.sinks`). The checkpoint folder
records both the files consumed and the state, so a stopped query resumes
without losing or double counting a row; a replayed batch rewrites the same
values.

Each ``start_*`` function returns the running ``StreamingQuery``; the
matching ``read_*`` function reads the stored result at any time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitally.functions.text import tokenize
from lexitally.operators.counts import top_words
from lexitally.operators.sizing import fits
from lexitally.operators.tokens import WORD
from lexitally.plans.current_articles import CurrentArticleStore
from lexitally.sources.feed import PARSED_COLUMNS, QUARANTINE_COLUMNS, classify_records, parsed_records, quarantined_records
from lexitally.sources.storage import StoredTable
from lexitally.streaming.sinks import append_epoch, upsert_by_key

AVAILABLE_NOW = {"availableNow": True}

# Versions of a stored table a running stream keeps: the current one and the
# one before it, which a reader may still be scanning.
RETAINED_VERSIONS = 2


def _start(stream: DataFrame, name: str, checkpoint: str, handler: Callable, mode: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(**(trigger or AVAILABLE_NOW))
    )
    return writer.start()


def _running_counts(stream: DataFrame, text_col: str) -> DataFrame:
    return stream.select(F.explode(tokenize(text_col)).alias(WORD)).groupBy(WORD).agg(
        F.count(F.lit(1)).alias("word_count")
    )


# --- word counts -------------------------------------------------------------


def start_word_counts(
    stream: DataFrame, store_root: str, checkpoint: str, text_col: str = "description", trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``(word, word_count)`` over every arrived row in ``store_root``."""
    table = StoredTable(stream.sparkSession, store_root, keep=RETAINED_VERSIONS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(table, batch, [WORD])

    return _start(_running_counts(stream, text_col), "word_counts", checkpoint, handle, "update", trigger)


def read_word_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """The stored running word counts (empty before the first batch)."""
    df = StoredTable(spark, store_root).read()
    return df if df is not None else spark.createDataFrame([], "word string, word_count bigint")


# --- target counts -----------------------------------------------------------


def start_target_counts(
    stream: DataFrame,
    targets: DataFrame,
    store_root: str,
    checkpoint: str,
    split: str | None = "test",
    text_col: str = "description",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep, per target word, the number of arrived rows of ``split`` whose
    tokens include it. Every target has a row (0) before any match."""
    spark = stream.sparkSession
    table = StoredTable(spark, store_root, keep=RETAINED_VERSIONS)
    wanted = targets.select(WORD).where(F.col(WORD).isNotNull()).distinct()
    if table.current_version() is None:
        table.commit({"data": wanted.select(WORD, F.lit(0).cast("long").alias("word_count"))})
    rows = stream if split is None else stream.where(F.col("split") == F.lit(split))
    # The target list is a static table: a stream-static semi join, with the
    # list broadcast once its size check passes.
    lookup = F.broadcast(wanted) if fits(wanted) else wanted
    matched = rows.select(F.explode(F.array_distinct(tokenize(text_col))).alias(WORD)).join(lookup, WORD, "left_semi")
    counts = matched.groupBy(WORD).agg(F.count(F.lit(1)).alias("word_count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(table, batch, [WORD])

    return _start(counts, "target_counts", checkpoint, handle, "update", trigger)


def read_target_counts(spark: SparkSession, store_root: str, targets: DataFrame) -> DataFrame:
    """One row per target entry, in list order: ``(word, word_count)``."""
    stored = StoredTable(spark, store_root).read()
    joined = targets.join(stored, WORD, "left") if stored is not None else targets.withColumn("word_count", F.lit(None))
    return joined.orderBy("position").select(
        WORD, F.coalesce(F.col("word_count"), F.lit(0)).cast("long").alias("word_count")
    )


# --- top words -----------------------------------------------------------------


def start_top_words(
    stream: DataFrame, store_root: str, checkpoint: str, k: int = 20, text_col: str = "description",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the running counts under ``<store_root>/counts`` and, after each
    batch, the ``k`` most frequent words under ``<store_root>/top``."""
    spark = stream.sparkSession
    counts_table = StoredTable(spark, f"{store_root}/counts", keep=RETAINED_VERSIONS)
    top_table = StoredTable(spark, f"{store_root}/top", keep=RETAINED_VERSIONS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if upsert_by_key(counts_table, batch, [WORD]) is None:
            return
        ranked = top_words(counts_table.read(), k).coalesce(1)
        top_table.commit({"data": ranked})

    return _start(_running_counts(stream, text_col), "top_words", checkpoint, handle, "update", trigger)


def read_top_words(spark: SparkSession, store_root: str) -> DataFrame:
    """``(rank, word, word_count)``, most frequent first, ties by word."""
    top = StoredTable(spark, f"{store_root}/top").read()
    if top is None:
        return spark.createDataFrame([], "rank int, word string, word_count bigint")
    ranked = top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"), WORD, "word_count"
    )
    return ranked.orderBy("rank")


def _rank_window():
    # At most k rows: the window runs over the stored top list only.
    return Window.orderBy(F.col("word_count").desc(), F.col(WORD).asc())


# --- feed ingest -----------------------------------------------------------------


def start_records_ingest(
    stream: DataFrame, parsed_root: str, quarantine_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse arriving feed records; append typed rows under ``parsed_root``
    and invalid records (with raw payload and reason) under
    ``quarantine_root``, one folder per batch, each record exactly once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append_epoch(parsed_records(classified), parsed_root, batch_id)
            append_epoch(quarantined_records(classified), quarantine_root, batch_id)
        finally:
            classified.unpersist()

    return _start(stream, "records_ingest", checkpoint, handle, "append", trigger)


PARSED_SCHEMA = (
    "record_id bigint, batch_id bigint, received_at timestamp, label int, title string, "
    "description string, source string, split string, published_at timestamp"
)
QUARANTINE_SCHEMA = "record_id bigint, batch_id bigint, received_at timestamp, payload string, reason string"


def read_ingested(spark: SparkSession, root: str, quarantine: bool = False) -> DataFrame:
    """All batches appended under ``root``."""
    schema = QUARANTINE_SCHEMA if quarantine else PARSED_SCHEMA
    cols = QUARANTINE_COLUMNS if quarantine else PARSED_COLUMNS
    return spark.read.schema(f"{schema}, batch int").option("basePath", root).parquet(f"{root}/batch=*").select(*cols)


# --- current articles --------------------------------------------------------------


def start_corrections_upsert(
    stream: DataFrame, store: CurrentArticleStore, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Merge arriving corrections into a stored current-articles table.

    Each batch's corrections reduce to a state and are applied by revision
    stamp, so a correction arriving after newer ones still takes its
    revision-order place, and a replayed batch changes nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            store.apply(batch)

    return _start(stream, "corrections_upsert", checkpoint, handle, "append", trigger)


def read_latest_articles(spark: SparkSession, store_root: str) -> DataFrame | None:
    """The stored latest delivery per article, or ``None`` before the first
    batch."""
    return StoredTable(spark, store_root).read()
