"""Data-quality reports on the article tables and the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import has_tokens
from lexitally.functions.timefns import MICROS_PER_DAY, MICROS_PER_SECOND, micros_between, utc_date
from lexitally.sources.feed import classify_records

VALID_SPLITS = ("train", "test")
VALID_LABELS = (1, 2, 3, 4)


def article_check(text_col: str = "description") -> F.Column:
    """The first failing check of an article row, NULL when it is usable:
    ``null_text``, ``no_tokens``, ``bad_split`` or ``bad_label``."""
    label = F.col("label")
    return (
        F.when(F.col(text_col).isNull(), F.lit("null_text"))
        .when(~has_tokens(text_col), F.lit("no_tokens"))
        .when(~F.coalesce(F.col("split").isin(*VALID_SPLITS), F.lit(False)), F.lit("bad_split"))
        .when(label.isNull() | ~label.isin(*VALID_LABELS), F.lit("bad_label"))
    )


def validate_articles(articles: DataFrame, text_col: str = "description") -> DataFrame:
    """Every row with ``valid`` and ``reason`` added; repeated rows kept."""
    reason = article_check(text_col)
    return articles.select("*", reason.isNull().alias("valid"), reason.alias("reason"))


def redelivery_audit(articles: DataFrame, key: str = "article_id", arrival: str = "ingested_at") -> DataFrame:
    """Keys delivered more than once: deliveries, first and last arrival and
    whether the copies differ in any column other than the arrival time.

    Copies are compared exactly, NULL equal to NULL, as the minimum and
    maximum of one struct of all content columns: two aggregates that reduce
    map-side, so an article delivered very many times costs no more than
    any other.
    """
    content = F.struct(*[F.col(c) for c in articles.columns if c not in (key, arrival)])
    per_key = articles.groupBy(key).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(arrival).alias("first_ingested_at"),
        F.max(arrival).alias("last_ingested_at"),
        F.min(content).alias("_lo"),
        F.max(content).alias("_hi"),
    )
    return per_key.where(F.col("deliveries") >= 2).select(
        key,
        "deliveries",
        "first_ingested_at",
        "last_ingested_at",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("content_changed"),
    )


def late_arrival_report(articles: DataFrame) -> DataFrame:
    """Per UTC publication day: rows, rows a day or more late, rows that
    arrived before publication, and the longest delay in whole seconds
    (truncated toward zero). Rows without a publication time are left out."""
    delay = micros_between("ingested_at", "published_at")
    rows = articles.where(F.col("published_at").isNotNull()).select(
        utc_date("published_at").alias("day"), delay.alias("_delay")
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_delay") >= F.lit(MICROS_PER_DAY), 1)).alias("late_rows"),
        F.count(F.when(F.col("_delay") < F.lit(0), 1)).alias("early_rows"),
        F.expr(f"max(_delay) div {MICROS_PER_SECOND}").cast("long").alias("max_delay_seconds"),
    )


def label_class_balance(articles: DataFrame) -> DataFrame:
    """Per split and label: rows, distinct articles and the label's share of
    its split's rows. The share's window runs over the aggregated groups
    (a few per split), never over article rows."""
    groups = articles.groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("article_id").alias("n_articles")
    )
    split_total = F.sum("n_rows").over(Window.partitionBy("split"))
    return groups.select("split", "label", "n_rows", "n_articles", (F.col("n_rows") / split_total).alias("share"))


def feed_batch_quality(records: DataFrame) -> DataFrame:
    """Per delivery batch: records, parsed and quarantined counts, parsed
    records without a usable description, and first and last receipt."""
    c = classify_records(records)
    return c.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("parsed"), 1)).alias("n_parsed"),
        F.count(F.when(~F.col("parsed"), 1)).alias("n_quarantined"),
        F.count(F.when(F.col("parsed") & F.col("description").isNull(), 1)).alias("n_no_text"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
