"""Word-frequency aggregations.

Every count is a ``groupBy`` over exploded tokens. Spark plans it as a
partial aggregation inside the scan stage, one hash exchange on the grouping
keys and a final aggregation, so a very frequent word (``the``) or a hot
grouping key is collapsed to one row per map task before anything is
shuffled: skewed keys cost no more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import count_of, tokens_of
from lexitally.operators.tokens import WORD, explode_distinct_tokens, explode_tokens


def _count(alias: str) -> Column:
    return F.count(F.lit(1)).alias(alias)


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n_rows``, counting rows whatever their text holds."""
    return df.agg(_count("n_rows"))


def total_words(df: DataFrame, text_col: str = "description") -> DataFrame:
    """One row: ``total_words``, the token total; 0 for an empty table."""
    total = F.coalesce(F.sum(count_of(tokens_of(df, text_col))), F.lit(0)).cast("long")
    return df.agg(total.alias("total_words"))


def word_counts(df: DataFrame, text_col: str = "description", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every distinct token, per ``by`` group if given:
    ``(*by, word, word_count)``. Unordered; every count is at least 1."""
    return explode_tokens(df, text_col, by).groupBy(*by, WORD).agg(_count("word_count"))


def word_doc_counts(df: DataFrame, text_col: str = "description", by: Sequence[str] = ()) -> DataFrame:
    """Rows containing each distinct token: ``(*by, word, doc_count)``.

    Tokens are de-duplicated within each row before the explode, so a row
    counts once per word however often the word occurs in it.
    """
    return explode_distinct_tokens(df, text_col, by).groupBy(*by, WORD).agg(_count("doc_count"))


def word_and_doc_counts(df: DataFrame, text_col: str = "description", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences and containing rows of each token:
    ``(*by, word, word_count, doc_count)``.

    Two generators, one over every token (tagged as an occurrence) and one
    over each row's distinct tokens (tagged as a document), are unioned into
    a single aggregation by word. Both stay inside whole-stage code
    generation and reduce map-side, so this is one shuffle of partial counts;
    the input's own exchange, if it has one, is shared by both branches.
    """
    tokens = tokens_of(df, text_col)
    occurrences = df.select(*by, F.explode(tokens).alias(WORD), F.lit(1).alias("_o"), F.lit(0).alias("_d"))
    documents = df.select(*by, F.explode(F.array_distinct(tokens)).alias(WORD), F.lit(0).alias("_o"), F.lit(1).alias("_d"))
    return occurrences.unionByName(documents).groupBy(*by, WORD).agg(
        F.sum("_o").cast("long").alias("word_count"), F.sum("_d").cast("long").alias("doc_count")
    )


def word_frequencies(df: DataFrame, text_col: str = "description") -> DataFrame:
    """Every token's occurrences and share of all tokens:
    ``(word, word_count, share)``.

    The token total is a scalar subquery over the aggregated counts, so the
    corpus is tokenized once and the total costs a pass over the vocabulary,
    not a second pass over the text.
    """
    counts = word_counts(df, text_col)
    total = counts.agg(F.sum("word_count")).scalar()
    return counts.select(WORD, "word_count", (F.col("word_count") / total).alias("share"))


def top_words(counts: DataFrame, k: int = 20, count_col: str = "word_count") -> DataFrame:
    """The ``k`` most frequent words, ties broken by word (code point order),
    returned in that order. Planned as a per-partition top-k and a merge, not
    a full sort."""
    return counts.orderBy(F.col(count_col).desc(), F.col(WORD).asc()).limit(k)


def top_words_by(counts: DataFrame, by: Sequence[str], k: int = 20, count_col: str = "word_count") -> DataFrame:
    """The ``k`` most frequent words of each ``by`` group with a 1-based
    ``rank``: ``(*by, rank, word, word_count)``.

    The ``rank <= k`` filter lets Spark insert a partial group limit before
    the exchange, so each map task ships at most ``k`` rows per group and a
    group with a huge vocabulary never lands whole in one task.
    """
    w = Window.partitionBy(*by).orderBy(F.col(count_col).desc(), F.col(WORD).asc())
    ranked = counts.select(*by, WORD, count_col, F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(*by, "rank", WORD, count_col)


def token_count_summary(df: DataFrame, text_col: str = "description", by: Sequence[str] = ("label",)) -> DataFrame:
    """Per group: rows, token total, shortest, longest and mean token count.

    NULL text counts as a row of 0 tokens.
    """
    n = count_of(tokens_of(df, text_col))
    per_row = df.select(*by, n.alias("n"))
    return per_row.groupBy(*by).agg(
        _count("n_rows"),
        F.sum("n").cast("long").alias("total_tokens"),
        F.min("n").cast("long").alias("min_tokens"),
        F.max("n").cast("long").alias("max_tokens"),
        (F.sum("n") / F.count(F.lit(1))).cast("double").alias("mean_tokens"),
    )
