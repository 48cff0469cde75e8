"""A cumulative vocabulary maintained one ingest day at a time.

Every merged day's word counts lie in a folder of their own. A ledger, kept as
a :class:`~lexitally.sources.storage.StoredTable`, names each day's folder and
how many rows the day had when it was counted. A day is pending while its row
count differs from the ledger's, so rows that arrive later on a day already
merged make it pending again; its counts are then replaced, and those of other
days stay as they are. A run that dies before the ledger's next version is
committed leaves the previous one current.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import tokenize
from lexitally.functions.timefns import utc_date, utc_day_start
from lexitally.operators.tokens import WORD
from lexitally.sources.storage import StoredTable, list_names

DAY_SCHEMA = "word string, word_count bigint, day date"
LEDGER_SCHEMA = "day date, n_rows bigint, path string"


class VocabularyStore:
    """Cumulative word counts by ingest day, kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, text_col: str = "description", day_of: str = "ingested_at"):
        self.spark = spark
        self.table = StoredTable(spark, root)
        self.text_col = text_col
        self.day_of = day_of

    def _ledger(self) -> dict[dt.date, tuple[int, str | None]]:
        """Rows and folder of each merged day; one entry per calendar day."""
        df = self.table.read("days")
        return {} if df is None else {r["day"]: (r["n_rows"], r["path"]) for r in df.collect()}

    def counts(self) -> DataFrame:
        """``(word, word_count, first_day, last_day)`` over all merged days."""
        paths = [path for _, path in self._ledger().values() if path]
        days = self.spark.read.schema(DAY_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], DAY_SCHEMA)
        return days.groupBy(WORD).agg(
            F.sum("word_count").cast("long").alias("word_count"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
        )

    def merged_days(self) -> list[dt.date]:
        return sorted(self._ledger())

    def _pending(self, corpus: DataFrame, through: dt.date | None = None) -> dict[dt.date, int]:
        days = corpus.groupBy(utc_date(self.day_of).alias("day")).agg(F.count("*").alias("n_rows")).where("day is not null")
        if through is not None:
            days = days.where(F.col("day") <= F.lit(through))
        done = self._ledger()
        return {r["day"]: r["n_rows"] for r in days.orderBy("day").collect() if done.get(r["day"], (None,))[0] != r["n_rows"]}

    def pending_days(self, corpus: DataFrame, through: dt.date | None = None) -> list[dt.date]:
        """Ingest days in ``corpus``, up to ``through``, that are not merged
        or have other rows than when they were. Reads the arrival times only."""
        return list(self._pending(corpus, through))

    def merge(self, corpus: DataFrame, days: list[dt.date]) -> int | None:
        """Count those of ``days`` that are pending and commit; return the new
        version, or ``None`` if none was."""
        pending = {day: n for day, n in self._pending(corpus).items() if day in set(days)}
        if not pending:
            return None
        low, high = utc_day_start(F.lit(min(pending))), utc_day_start(F.date_add(F.lit(max(pending)), 1))
        rows = corpus.where((F.col(self.day_of) >= low) & (F.col(self.day_of) < high)).select(utc_date(self.day_of).alias("day"), self.text_col)
        folder = f"{self.table.root}/counts-{uuid.uuid4().hex[:12]}"
        (
            rows.where(F.col("day").isin(*pending)).select("day", F.explode(tokenize(self.text_col)).alias(WORD))
            .groupBy("day", WORD).agg(F.count(F.lit(1)).alias("word_count"))
            .select(WORD, "word_count", "day", F.col("day").cast("string").alias("ingest_day"))
            .write.partitionBy("ingest_day").parquet(folder)
        )
        written = set(list_names(self.spark, folder))
        ledger = self._ledger()
        for day, n_rows in pending.items():
            name = f"ingest_day={day}"
            ledger[day] = n_rows, f"{folder}/{name}" if name in written else None
        entries = self.spark.createDataFrame([(day, *entry) for day, entry in sorted(ledger.items())], LEDGER_SCHEMA)
        return self.table.commit({"days": entries.coalesce(1)})

    def merge_next_day(self, corpus: DataFrame, through: dt.date | None = None) -> dt.date | None:
        """The daily run: merge the earliest pending day only."""
        pending = self.pending_days(corpus, through)
        if not pending:
            return None
        self.merge(corpus, pending[:1])
        return pending[0]

    def catch_up(self, corpus: DataFrame, through: dt.date | None = None) -> list[dt.date]:
        """Merge every pending day up to ``through`` in one pass."""
        pending = self.pending_days(corpus, through)
        self.merge(corpus, pending)
        return pending
