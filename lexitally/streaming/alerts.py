"""Alerts for words that suddenly come up after a month of silence.

The stream only keeps when articles arrived and which words they have, in a
folder for each micro-batch. Alerts are worked out from that store, so they are
the same for any order and batching of the rows, and a batch that is repeated
after a stop replaces its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitally.functions.text import tokenize
from lexitally.functions.timefns import utc_date
from lexitally.operators.sizing import join_word_totals
from lexitally.operators.tokens import WORD
from lexitally.sources.storage import stored
from lexitally.streaming.queries import AVAILABLE_NOW
from lexitally.streaming.sinks import append_epoch

ARRIVALS = "article_id bigint, arrived_at timestamp, words array<string>, batch int"


def _first_arrivals(rows: DataFrame) -> DataFrame:
    """When each article arrived first, and its words then."""
    # As one text, words take half as much room in the shuffle as in a list.
    text = F.min_by(F.array_join("words", " "), "arrived_at").alias("text")
    return rows.groupBy("article_id").agg(text, F.min("arrived_at").alias("arrived_at")).select("arrived_at", tokenize("text").alias("words"))


def start_word_arrivals(
    stream: DataFrame, store_root: str, checkpoint: str, text_col: str = "description", trigger: dict | None = None
) -> StreamingQuery:
    """Store the words of arriving articles under ``store_root``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        words = F.coalesce(F.array_distinct(tokenize(text_col)), F.array().cast("array<string>"))
        append_epoch(batch.select("article_id", F.col("ingested_at").alias("arrived_at"), words.alias("words")), store_root, batch_id)

    writer = stream.writeStream.queryName("word_arrivals").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(handle).trigger(**(trigger or AVAILABLE_NOW)).start()


def read_word_alerts(spark: SparkSession, store_root: str, silent_days: int = 30, within_hours: int = 48, articles: int = 3) -> DataFrame:
    """The alerts so far: ``(word, started_at, article_count)``.

    An alert opens when an article brings a word that none has had in the
    ``silent_days`` before, and at least ``articles`` have it from then until
    ``within_hours`` later, both times included. None opens until the stream is
    that many days old. Of an article that arrives repeatedly, only the first
    arrival counts.

    Arrivals of a word are first summed up by periods as long as the silence,
    in each of which one alert can open at most, with the first arrival. That
    rules out frequent words before their single arrivals would be shuffled.
    """
    rows = spark.read.schema(ARRIVALS).option("basePath", store_root).parquet(f"{store_root}/batch=*")
    begun = rows.agg(F.min("arrived_at")).first()[0]
    words = stored(_first_arrivals(rows), "first-arrivals").select("arrived_at", F.explode("words").alias(WORD))
    days = max(int(silent_days), 1)
    period = F.floor(F.unix_date(utc_date("arrived_at")) / days).alias("period")
    periods = words.groupBy(WORD, period).agg(
        F.min("arrived_at").alias("started_at"), F.max("arrived_at").alias("last"), F.count("*").alias("arrivals"))
    silence = F.expr(f"INTERVAL {int(silent_days) * 24} HOURS")
    by_period = Window.partitionBy(WORD).orderBy("period")
    soon = by_period.rangeBetween(0, int(within_hours) // (24 * days) + 1)
    silent = F.col("before").isNull() | (F.col("before") < F.col("started_at") - silence)
    opens = silent & (F.col("started_at") >= F.lit(begun) + silence) & (F.col("at_most") >= articles)
    totals = (
        periods.select("*", F.lag("last").over(by_period).alias("before"), F.sum("arrivals").over(soon).alias("at_most"))
        .groupBy(WORD).agg(F.sum("arrivals").alias("arrivals"), F.collect_list(F.when(opens, F.col("started_at"))).alias("openings"))
    )
    opened = join_word_totals(words, stored(totals, "word-openings"), WORD, "arrivals").select(WORD, "arrived_at", F.explode("openings").alias("started_at"))
    until = F.col("started_at") + F.expr(f"INTERVAL {int(within_hours)} HOURS")
    held = opened.where((F.col("arrived_at") >= F.col("started_at")) & (F.col("arrived_at") <= until))
    return held.groupBy(WORD, "started_at").agg(F.count("*").alias("article_count")).where(F.col("article_count") >= articles)
