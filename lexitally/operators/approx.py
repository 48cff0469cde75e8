"""Approximate word statistics from mergeable sketches.

Each estimate is an aggregate whose partial state is a small fixed-size
sketch, so it reduces on the map side like a count and needs no exact
distinct set or full vocabulary in any task:

* distinct words: HyperLogLog++ (``approx_count_distinct``);
* frequent words: a frequent-items sketch (``approx_top_k``);
* length percentiles: Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import count_of, tokenize
from lexitally.operators.tokens import WORD

# Relative standard deviation of the distinct-word estimate: about 1%, far
# inside a 5% tolerance.
DISTINCT_RSD = 0.01

# Items tracked by the frequent-items sketch. Its error is below about
# 3.5 / (map size) of the token total, roughly 0.0002 N here.
TOP_K_ITEMS_TRACKED = 10_000

# Accuracy of percentile_approx: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_words(df: DataFrame, text_col: str = "description", by: Sequence[str] = ()) -> DataFrame:
    """Estimated number of distinct tokens, overall or per ``by`` group.

    Groups whose rows hold no tokens still appear, with 0 (``explode_outer``
    keeps them as a NULL word, which the estimate ignores).
    """
    words = df.select(*by, F.explode_outer(tokenize(text_col)).alias(WORD))
    est = F.approx_count_distinct(WORD, DISTINCT_RSD).cast("long").alias("distinct_words")
    if by:
        return words.groupBy(*by).agg(est)
    return words.agg(est)


def approx_top_words(df: DataFrame, text_col: str = "description", k: int = 20,
                     items_tracked: int = TOP_K_ITEMS_TRACKED) -> DataFrame:
    """The ``k`` most frequent tokens with estimated counts:
    ``(word, est_count)``, most frequent first."""
    words = df.select(F.explode(tokenize(text_col)).alias(WORD))
    sketch = F.expr(f"approx_top_k({WORD}, {int(k)}, {int(items_tracked)})")
    top = words.agg(sketch.alias("_top")).select(F.posexplode("_top").alias("_pos", "_item"))
    return top.select(
        F.col("_item.item").alias(WORD), F.col("_item.count").cast("long").alias("est_count")
    ).orderBy(F.col("est_count").desc(), F.col(WORD).asc())


def approx_token_count_percentiles(df: DataFrame, text_col: str = "description", by: Sequence[str] = ("label",),
                                   accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of the per-row token count per group
    (NULL text counts as a row of length 0): ``(*by, p50, p90, p99)``."""
    lengths = df.select(*by, count_of(tokenize(text_col)).alias("_n"))
    q = F.percentile_approx("_n", [0.5, 0.9, 0.99], accuracy).alias("_q")
    per_group = lengths.groupBy(*by).agg(q)
    return per_group.select(
        *by,
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )
