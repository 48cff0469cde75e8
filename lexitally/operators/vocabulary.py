"""Vocabulary reports: per-article terms, growth over time, comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import count_of, tokenize, word_places
from lexitally.functions.timefns import utc_date
from lexitally.operators.tokens import WORD, explode_tokens


def article_term_counts(articles: DataFrame, text_col: str = "description", key: str = "article_id") -> DataFrame:
    """Occurrences of each word in each article: ``(key, word, term_count)``.

    Expects one row per key (see :func:`lexitally.operators.dedup.latest_by_key`).
    Each row is counted by itself, so a task never holds more than one article's
    words.
    """
    words = articles.select(key, F.inline(word_places(tokenize(text_col))).alias(WORD, "places"))
    return words.select(key, WORD, F.size("places").cast("long").alias("term_count"))


def article_vocabulary_size(
    articles: DataFrame, text_col: str = "description", keep: Sequence[str] = (), key: str = "article_id"
) -> DataFrame:
    """Per row: ``key``, the ``keep`` columns, token count and distinct-token
    count, 0 and 0 for NULL or token-free text. Nothing is shuffled."""
    tokens = tokenize(text_col)
    return articles.select(
        key, *keep, count_of(tokens).alias("n_tokens"), count_of(F.array_distinct(tokens)).alias("n_distinct")
    )


def multi_column_word_counts(df: DataFrame, text_cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Per word, its occurrences in each of several text columns and in all
    of them: ``(word, <name>..., word_count)``.

    Columns are tokenized separately, so words never join across them. One
    generator per column tags each token with the column it came from; the
    generators are unioned into a single aggregation by word, all inside
    whole-stage code generation, with one shuffle of partial counts.
    """
    tagged = None
    for i, c in enumerate(text_cols):
        part = df.select(F.explode(tokenize(c)).alias(WORD), F.lit(i).alias("_src"))
        tagged = part if tagged is None else tagged.unionByName(part)
    per_col = [F.count(F.when(F.col("_src") == i, 1)).alias(n) for i, n in enumerate(names)]
    return tagged.groupBy(WORD).agg(*per_col, F.count(F.lit(1)).alias("word_count"))


def vocabulary_growth(articles: DataFrame, text_col: str = "description", day_of: str = "ingested_at") -> DataFrame:
    """Per UTC day of ``day_of``: tokens, distinct words, words seen for the
    first time, and the vocabulary size so far.

    The corpus is tokenized once into per-(day, word) counts. A window over
    each word's rows (one per day it occurs on, so bounded by the calendar)
    marks its first day; one aggregation by day then gives all four
    figures. Every day with a row is reported, even if its rows hold no
    tokens (``explode_outer`` keeps such rows as a NULL word). The running
    total is a window over the per-day rows only, one row per calendar day.
    """
    rows = articles.select(utc_date(day_of).alias("day"), F.explode_outer(tokenize(text_col)).alias(WORD))
    per_day_word = rows.groupBy("day", WORD).agg(F.count(F.lit(1)).alias("n"))
    first_day = F.min("day").over(Window.partitionBy(WORD))
    tagged = per_day_word.select("day", WORD, "n", (F.col("day") == first_day).alias("_first"))
    has_word = F.col(WORD).isNotNull()
    per_day = tagged.groupBy("day").agg(
        F.coalesce(F.sum(F.when(has_word, F.col("n"))), F.lit(0)).cast("long").alias("n_tokens"),
        F.count(WORD).alias("n_words"),
        F.count(F.when(has_word & F.col("_first"), 1)).alias("new_words"),
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("*", F.sum("new_words").over(running).cast("long").alias("vocabulary_size"))


def snapshot_diff(articles: DataFrame, c1, c2, text_col: str = "description", at: str = "ingested_at") -> DataFrame:
    """Words whose count changed between the cutoffs ``c1 < c2``:
    ``(word, old_count, new_count, change)``, counting rows with ``at``
    before each cutoff. One scan of rows before ``c2``; the filter is pushed
    into the Parquet reader."""
    t1, t2 = F.lit(c1).cast("timestamp"), F.lit(c2).cast("timestamp")
    rows = articles.where(F.col(at) < t2).select((F.col(at) < t1).alias("_old"), F.explode(tokenize(text_col)).alias(WORD))
    counts = rows.groupBy(WORD).agg(
        F.count(F.when(F.col("_old"), 1)).alias("old_count"), F.count(F.lit(1)).alias("new_count")
    )
    return counts.where(F.col("new_count") != F.col("old_count")).select(
        WORD, "old_count", "new_count", (F.col("new_count") - F.col("old_count")).alias("change")
    )


def out_of_vocabulary(articles: DataFrame, text_col: str = "description", split_col: str = "split",
                      held_out: str = "test", training: str = "train") -> DataFrame:
    """Words of the held-out split that never occur in the training split,
    with their held-out occurrences: ``(word, test_count)``.

    One scan and one aggregation count each word per split; the filter
    keeps words with held-out but no training occurrences.
    """
    rows = articles.where(F.col(split_col).isin(held_out, training))
    tokens = explode_tokens(rows, text_col, [split_col])
    per_word = tokens.groupBy(WORD).agg(
        F.count(F.when(F.col(split_col) == held_out, 1)).alias("test_count"),
        F.count(F.when(F.col(split_col) == training, 1)).alias("_train"),
    )
    return per_word.where((F.col("test_count") > 0) & (F.col("_train") == 0)).select(WORD, "test_count")
