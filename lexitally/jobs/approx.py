"""Approximate statistics from sketches.

Estimates have no exact SQL statement; they are checked against exact
counts within their stated error bounds instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs.common import TEXT, articles
from lexitally.operators import approx


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words over all descriptions (about 1% error)."""
    return approx.approx_distinct_words(articles(spark, data_dir, TEXT), TEXT)


def approx_distinct_words_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per label (null label its own group; 0 for a
    label without tokens)."""
    return approx.approx_distinct_words(articles(spark, data_dir, "label", TEXT), TEXT, ["label"])


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent words with counts from a frequent-items sketch."""
    return approx.approx_top_words(articles(spark, data_dir, TEXT), TEXT, 20)


def approx_token_count_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of per-row token counts per
    label."""
    return approx.approx_token_count_percentiles(articles(spark, data_dir, "label", TEXT), TEXT, ["label"])
