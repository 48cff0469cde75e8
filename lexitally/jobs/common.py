"""Shared table names and readers for the ready-to-run jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.dedup import latest_by_key
from lexitally.sources.corpus import read_table, spread

TEXT = "description"
ARTICLES = "news_articles"
TARGETS = "word_targets"
FEED = "feed_records"
CORRECTIONS = "article_corrections"


def articles(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The article table; with ``columns``, pruned to them and spread over
    the cluster for tokenizing."""
    df = read_table(spark, data_dir, ARTICLES)
    return spread(df.select(*columns)) if columns else df


def latest_articles(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The latest delivery of every article, pruned to ``columns`` (the key
    and arrival time are always read)."""
    keep = ["article_id", "ingested_at", *[c for c in columns if c not in ("article_id", "ingested_at")]]
    return latest_by_key(read_table(spark, data_dir, ARTICLES).select(*keep))
