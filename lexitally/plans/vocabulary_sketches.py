"""How much vocabulary outlets share, from small stored summaries.

Each outlet has a theta sketch of its words for every day. Sketches of any
days add up to that of the whole period, and two of them tell how many words
both outlets have, so no article is read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import tokenize
from lexitally.functions.timefns import utc_date
from lexitally.operators.tokens import WORD

# A sketch keeps two to this power of words, 128 kB at most. Counts are then
# within about 2%, and shares within 0.01, nearly always.
SKETCH_BITS = 14


def write_vocabulary_sketches(articles: DataFrame, path: str, text_col: str = "description", at: str = "ingested_at") -> None:
    """Summarize the words of each outlet on each UTC day under ``path``. Later
    days can be appended as further files. Rows without an outlet are left out."""
    rows = articles.where(F.col("source").isNotNull())
    words = rows.select("source", utc_date(at).alias("day"), F.explode(tokenize(text_col)).alias(WORD))
    words.groupBy("source", "day").agg(F.theta_sketch_agg(WORD, SKETCH_BITS).alias("sketch")).write.mode("append").parquet(path)


def vocabulary_overlap(spark: SparkSession, path: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """For any two outlets, the distinct words of each in the days from
    ``first_day`` to ``last_day`` and the part of all their words that both
    have: ``(source_a, source_b, words_a, words_b, overlap)``.

    Without a first or last day, the period is open on that side. Outlets
    without words in it are left out. The result has a row for every pair, so
    it grows with the square of the number of outlets.
    """
    sketches = spark.read.parquet(path)
    if first_day is not None:
        sketches = sketches.where(F.col("day") >= F.lit(first_day))
    if last_day is not None:
        sketches = sketches.where(F.col("day") <= F.lit(last_day))
    whole = sketches.groupBy("source").agg(F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    side = lambda name: whole.select(F.col("source").alias(f"source_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    pairs = side("a").join(side("b"), F.col("source_a") < F.col("source_b"))
    words = lambda sketch: F.theta_sketch_estimate(sketch)
    shared = words(F.theta_intersection("sketch_a", "sketch_b")) / words(F.theta_union("sketch_a", "sketch_b", SKETCH_BITS))
    return pairs.select("source_a", "source_b", words("sketch_a").alias("words_a"), words("sketch_b").alias("words_b"), shared.alias("overlap"))
