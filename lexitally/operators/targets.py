"""Counts for a list of target words.

Two measures are offered:

* ``documents``: rows whose tokens include the word, each row counted once
  however often the word occurs in it;
* ``occurrences``: total occurrences of the word.

The corpus is scanned once for the whole list. Each row's tokens (made
distinct within the row for ``documents``) are exploded and semi-joined with
the distinct target words; only matching tokens reach the aggregation. The
target side is broadcast after a size check; a list too large to broadcast
is matched against the aggregated vocabulary with a shuffle join instead.
Every list entry gets a row, repeated entries included, and an entry that
never matches (absent, NULL, empty, padded or punctuated) gets 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import tokens_of
from lexitally.operators.sizing import DEFAULT_BROADCAST_ROWS, bounded_count, fits
from lexitally.operators.tokens import WORD
from lexitally.sources.targets import targets_from_words

MEASURES = ("documents", "occurrences")

# Most target entries a per-group report expands from a literal in the plan;
# longer lists build the (group, entry) grid with a bucketed join.
MAX_GRID_TARGETS = 10_000

# Buckets of that join: each group row is repeated this many times.
GRID_BUCKETS = 64


def _matched_counts(
    df: DataFrame, targets: DataFrame, text_col: str, measure: str, by: Sequence[str], small: bool
) -> DataFrame:
    """``(*by, word, _n)`` for the target words that occur. ``small`` says
    the list passed its size check and may be broadcast."""
    if measure not in MEASURES:
        raise ValueError(f"measure must be one of {MEASURES}, not {measure!r}")
    tokens = tokens_of(df, text_col)
    words = F.array_distinct(tokens) if measure == "documents" else tokens
    exploded = df.select(*by, F.explode(words).alias(WORD))
    # A semi join only tests existence, so repeated entries need no
    # de-duplication. Entries that are not a single token never equal one and
    # simply match nothing; filtering them here would let Catalyst copy the
    # test onto every token of the corpus.
    wanted = targets.select(WORD)
    if small:
        matched = exploded.join(F.broadcast(wanted), WORD, "left_semi")
        return matched.groupBy(*by, WORD).agg(F.count(F.lit(1)).alias("_n"))
    counted = exploded.groupBy(*by, WORD).agg(F.count(F.lit(1)).alias("_n"))
    return counted.join(wanted, WORD, "left_semi")


def target_counts(
    df: DataFrame,
    targets: DataFrame | Sequence[str | None],
    text_col: str = "description",
    measure: str = "documents",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One row per target entry: the target's columns plus ``word_count``.

    ``targets`` is a list of words or a table with a ``word`` column; other
    columns (``position``, ``list_name``) are carried through. Rows come back
    ordered by the target columns other than ``word``, i.e. in list order.
    """
    if not isinstance(targets, DataFrame):
        targets = targets_from_words(df.sparkSession, targets)
    small = fits(targets, broadcast_rows)
    matched = _matched_counts(df, targets, text_col, measure, (), small)
    order = [c for c in targets.columns if c != WORD]
    out = targets.join(matched, WORD, "left").select(
        *targets.columns, F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("word_count")
    )
    return out.orderBy(*order) if order else out


def target_counts_by(
    df: DataFrame,
    targets: DataFrame,
    by: Sequence[str],
    text_col: str = "description",
    measure: str = "documents",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Per group value present in ``df`` and per target entry:
    ``(*by, word, word_count)``, with 0 where the word never occurs.

    The groups come from a scan of the grouping columns alone. A list of up
    to :data:`MAX_GRID_TARGETS` entries is expanded for each group from a
    literal, so the grid needs no join. A longer list is never brought to
    the driver: each group row is repeated into :data:`GRID_BUCKETS` buckets,
    each entry is given one bucket, and an equi-join on the bucket yields
    every (group, entry) pair exactly once, spread over the buckets.
    """
    n = bounded_count(targets, max(broadcast_rows, MAX_GRID_TARGETS))
    matched = _matched_counts(df, targets, text_col, measure, by, n <= broadcast_rows)
    groups = df.select(*by).distinct()
    if n <= MAX_GRID_TARGETS:
        grid = _literal_grid(groups, targets, by)
    else:
        grid = _bucketed_grid(groups, targets, by)
    keys = [*by, WORD]
    joined = grid.join(matched, [grid[c].eqNullSafe(matched[c]) for c in keys], "left")
    return joined.select(
        *[grid[c] for c in keys], F.coalesce(matched["_n"], F.lit(0)).cast("long").alias("word_count")
    )


def _literal_grid(groups: DataFrame, targets: DataFrame, by: Sequence[str]) -> DataFrame:
    entries = targets.select("position", WORD).orderBy("position").collect()
    items = F.array(
        *[F.struct(F.lit(r["position"]).cast("int").alias("position"), F.lit(r[WORD]).cast("string").alias(WORD))
          for r in entries]
    )
    empty = F.array().cast("array<struct<position:int,word:string>>")
    return groups.select(*by, F.inline(items if entries else empty))


def _bucketed_grid(groups: DataFrame, targets: DataFrame, by: Sequence[str]) -> DataFrame:
    bucket = "_bucket"
    spread_groups = groups.select(*by, F.explode(F.sequence(F.lit(0), F.lit(GRID_BUCKETS - 1))).alias(bucket))
    keyed = targets.select("position", WORD, F.pmod(F.xxhash64("position", WORD), F.lit(GRID_BUCKETS)).alias(bucket))
    return spread_groups.join(keyed, bucket).select(*by, "position", WORD)
