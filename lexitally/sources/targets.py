"""Target-word lists for the target reports.

A target list is a small table ``(position, word)``. Entries are data: they
are compared to tokens exactly as written and never spliced into SQL, so a
quote, a space or punctuation in an entry simply matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.sources.corpus import read_table

TARGETS_SCHEMA = "position int, word string"

# The configured default target list of the news corpus.
DEFAULT_TARGET_WORDS = ("president", "the", "Asia")


def targets_from_words(spark: SparkSession, words: Sequence[str | None]) -> DataFrame:
    """A target table from a Python list, positions from 1.

    Entries must be strings (``None`` is allowed and matches nothing); any
    other type, such as a boolean read from an unquoted YAML ``on``, raises
    ``TypeError`` instead of being searched for as text.
    """
    if isinstance(words, str):
        raise TypeError("target words must be a sequence of strings, not one string")
    rows = []
    for i, w in enumerate(words, start=1):
        if w is not None and not isinstance(w, str):
            raise TypeError(f"target entry {i} is {type(w).__name__}, not a string: {w!r}")
        rows.append((i, w))
    return spark.createDataFrame(rows, TARGETS_SCHEMA)


def read_target_lists(spark: SparkSession, source_dir: str, table: str = "word_targets") -> DataFrame:
    """Every named list: ``(list_name, position, word)``."""
    return read_table(spark, source_dir, table).select("list_name", "position", "word")


def read_target_list(
    spark: SparkSession, source_dir: str, list_name: str = "news", table: str = "word_targets"
) -> DataFrame:
    """One named list as ``(position, word)``."""
    lists = read_target_lists(spark, source_dir, table)
    return lists.where(F.col("list_name") == F.lit(list_name)).select("position", "word")
