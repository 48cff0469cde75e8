"""Size checks that guard broadcasts.

A broadcast copies one side of a join to every executor, so it is only safe
for a side whose size is known to be small. :func:`fits` proves the bound by
counting at most ``max_rows + 1`` rows, which costs a scan of the small side
only and stops early when it is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a report broadcasts. Target lists and label
# statistics sit far below it; a vocabulary-sized table above it is joined
# with a shuffle instead.
DEFAULT_BROADCAST_ROWS = 200_000

# A word is frequent if it has more than one part in so many of all rows.
FREQUENT_KEYS = 100_000


def bounded_count(df: DataFrame, cap: int) -> int:
    """The row count of ``df`` if it is at most ``cap``, else ``cap + 1``;
    reads no more than ``cap + 1`` rows."""
    return df.limit(cap + 1).count()


def fits(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return bounded_count(df, max_rows) <= max_rows


def broadcast_if_fits(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``(F.broadcast(df), True)`` when the size check passes, else
    ``(df, False)`` so the caller can plan a shuffle join."""
    if fits(df, max_rows):
        return F.broadcast(df), True
    return df, False


def join_word_totals(rows: DataFrame, totals: DataFrame, key: str, weight: str) -> DataFrame:
    """``rows`` joined with ``totals``, which has one row per ``key``, without
    a task that gets all rows of a very frequent word.

    ``weight`` is a column of ``totals``: at least the number of ``rows`` with
    that key. Fewer than ``FREQUENT_KEYS`` keys can each exceed that share of
    the whole weight, so those are broadcast; the others are each too small to
    burden a task of the shuffle join. Read both sides from stored tables, as
    they are scanned more than once.
    """
    whole = totals.agg(F.sum(weight)).first()[0] or 0
    frequent = F.col(weight) > whole / FREQUENT_KEYS
    often = totals.where(frequent)
    others = rows.join(F.broadcast(often.select(key)), key, "left_anti")
    return rows.join(F.broadcast(often), key).unionByName(others.join(totals.where(~frequent), key))
