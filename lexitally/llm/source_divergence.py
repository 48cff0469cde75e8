"""How far the sources of each language differ in their use of words.

Every word has a share of each source's text, and two sources differ by the sum of
the differences of these shares. Most words are missing from most sources, so
the sum is taken as if both lacked every word, and then corrected: first for
words that one of the two has, by the list of each source's shares, then for
words that both have.

The last corrections come from a frequent-pattern tree. A word is a row of the
sources that have it with their shares, in a fixed order, and rows that start
alike share a path from the root. A node counts the words below it. It is
paired with each of its ancestors once, whatever that count. Rows arrive
sorted, so a task holds only the path it is on, and any cut between tasks
leaves the sums right.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lexitally.llm.common import portions
from lexitally.sources.storage import stored

# What each byte of a text counts as: a letter, in lower case if it is one of A
# to Z, or a space. All bytes of characters beyond ASCII are letters.
LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
# Characters of the texts that a task counts at a time.
PORTION = 12_000_000
# Shares are whole numbers of this size, so that sums are exact.
WHOLE = 1_000_000_000
GROUP = ["lang", "source"]
# Pairs of sources that a task corrects at a time and keeps before it adds up.
PAIRS = 1_000_000


def _share(count: Column | str, total: str, terms: str, smoothing: int) -> Column:
    """The share that a count has of a total, smoothed; null without terms."""
    exact = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(27,0)")
    parts = F.lit(WHOLE).cast("decimal(10,0)") * (exact(count) + smoothing).cast("decimal(27,0)")
    whole = exact(total) + smoothing * exact(terms)
    return (F.call_function("div", parts, F.nullif(whole, F.lit(0).cast("decimal(38,0)"))) + 1).cast("long")


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each source has each word, and in how many documents."""
    for docs in portions(batches, PORTION):
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        words = [text.encode().translate(LETTERS).split() for text in docs["text"]]
        sizes = [len(w) for w in words]
        found = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, sum(sizes))
        held, n = np.unique(np.repeat(np.arange(len(docs)), sizes) << 32 | found, return_counts=True)
        group = docs.groupby(GROUP, sort=False).ngroup().to_numpy()
        held = group[held >> 32] << 32 | held & (2**32 - 1)
        order = np.argsort(held, kind="stable")
        keys, at, in_docs = np.unique(held[order], return_index=True, return_counts=True)
        names = docs.loc[np.unique(group, return_index=True)[1], GROUP].iloc[keys >> 32].reset_index(drop=True)
        terms = [word.decode() for word in numbers]
        n = np.add.reduceat(n[order], at) if len(at) else n
        yield names.assign(term=[terms[k] for k in (keys & (2**32 - 1)).tolist()], n=n, docs=in_docs)


def _added(parts: list[np.ndarray]) -> np.ndarray:
    """Rows ``(a, b, value)`` with the values of each pair added up."""
    rows = np.concatenate(parts, axis=1)
    rows = rows[:, np.lexsort(rows[1::-1])]
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    at = np.flatnonzero(new)
    return np.vstack([rows[:2, at], np.add.reduceat(rows[2], at)])


@lru_cache(256)
def _below(nodes: int, first: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each of so many nodes from ``first`` on with each of its ancestors."""
    return np.tril_indices(nodes, first - 1, depth)


def _corrections(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """By how much the words that two sources both have change the sum of the
    corrections made for each of them alone."""
    lang, path, counts, parts, pairs = None, np.empty((3, 0), np.int64), np.empty(0, np.int64), [], 0

    def left(depth: int) -> None:
        """Pair the nodes of the path from ``depth`` on with their ancestors."""
        block = max(1, PAIRS // 10 // path.shape[1])
        for first in range(depth, path.shape[1], block):
            node, above = _below(min(block, path.shape[1] - first), first, path.shape[1])
            node = node + first
            (b, share_b, missing_b), (a, share_a, missing_a) = path[:, node], path[:, above]
            change = abs(share_a - share_b) - abs(share_a - missing_b) - abs(missing_a - share_b) + abs(missing_a - missing_b)
            parts.append(np.stack([a, b, change * counts[node]]))

    def rows() -> pd.DataFrame:
        a, b, value = _added(parts)
        parts.clear()
        return pd.DataFrame({"lang": lang, "a": a, "b": b, "value": value})

    for batch in batches:
        for row_lang, words, *row in batch[["lang", "words", "place", "share", "missing"]].itertuples(index=False):
            row, common = np.stack(row), 0
            if row_lang == lang:
                n = min(row.shape[1], path.shape[1])
                differs = (row[:, :n] != path[:, :n]).any(axis=0)
                common = int(differs.argmax()) if differs.any() else n
            if path.shape[1] > common:
                left(common)
                pairs += parts[-1].shape[1]
            if parts and (row_lang != lang or pairs > PAIRS):
                yield rows()
                pairs = 0
            lang, path = row_lang, row
            counts = np.concatenate([counts[:common], np.zeros(row.shape[1] - common, np.int64)]) + words
    if path.shape[1]:
        left(0)
        yield rows()


def source_divergence(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    min_docs: int = 30, smoothing: int = 5, top_terms: int = 50,
) -> DataFrame:
    """Which sources of a language differ most from each other, and which words
    set each source apart: ``(lang, source, part, item, value, rank)``.

    Words are runs of letters, with A to Z in lower case; those in fewer than
    ``min_docs`` documents of a language are left out. A word's share is its
    count plus ``smoothing`` over the total of these, in parts of a thousand
    million, rounded down, plus one.

    In part ``pair``, ``item`` is another source of the language, and ``value``
    the sum of the differences of all words' shares. In part ``term``, it is one
    of the ``top_terms`` words whose share in the source exceeds most that in the whole
    language, and ``value`` is by how much. Rank 1 has the greatest value; ties
    go by item. All values are exact.

    Null texts, languages and sources count as empty ones. A source without
    words is listed, too, and so are pairs in a language without words, at 0.
    Repeated rows count each time. Other columns are ignored.
    """
    of = lambda column: F.coalesce(column, F.lit(""))
    rows = docs.select(of(lang_col).alias("lang"), of(source_col).alias("source"), of(text_col).alias("text"))
    counted = (
        rows.mapInPandas(_counts, "lang string, source string, term string, n long, docs long")
        # One shuffle serves the counts of sources and those of languages.
        .repartition("lang", "term").groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    in_lang = lambda column: F.sum(column).over(W.partitionBy("lang", "term"))
    kept = counted.withColumn("n_lang", in_lang("n")).withColumn("docs", in_lang("docs")).where(F.col("docs") >= min_docs)
    kept = stored(kept.drop("docs"), "kept-terms")

    # The smallest sources come first in a row, as their few different counts
    # make many words share a path.
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("total_lang"))
    totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"), F.count("*").alias("has"))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    groups = rows.select(*GROUP).distinct().join(totals, GROUP, "left").join(langs, "lang", "left").select(*GROUP, *map(zero, ("total", "has", "terms", "total_lang")))
    place = F.row_number().over(W.partitionBy("lang").orderBy("total", "source"))
    groups = stored(groups.withColumn("place", place).withColumn("missing", _share(F.lit(0), "total", "terms", smoothing)), "sources")
    shares = stored(kept.join(groups, GROUP).withColumn("share", _share("n", "total", "terms", smoothing)), "shares")

    words = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("place", "share", "missing"))).alias("row"))
    paths = stored(words.groupBy("lang", "row").agg(F.count("*").alias("words")), "word-rows").orderBy("lang", "row")
    paths = paths.select("lang", "words", *[F.col(f"row.{c}").cast("array<long>").alias(c) for c in ("place", "share", "missing")])
    both = paths.mapInPandas(_corrections, "lang string, a long, b long, value long")

    # For each pair, how far all shares of one source are from what a word
    # missing from the other has: with the shares and that value in order, sums
    # of those below it and in all are enough.
    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("item_place"), F.col("missing").alias("item_missing"))
    pairs = groups.join(other, "lang").where("place <> item_place")
    listed = shares.groupBy("lang", "place", "share").agg(F.count("*").alias("m"))
    line = listed.select("lang", "place", F.col("share").alias("at"), "m", F.lit(None).cast("int").alias("item_place")).unionByName(
        pairs.select("lang", "place", F.col("item_missing").alias("at"), F.lit(0).cast("long").alias("m"), "item_place"))
    whole = W.partitionBy("lang", "place")
    upto = whole.orderBy("at").rangeBetween(W.unboundedPreceding, 0)
    number, amount = F.sum("m"), F.sum(F.col("m") * F.col("at"))
    apart = F.col("at") * (2 * number.over(upto) - number.over(whole)) + amount.over(whole) - 2 * amount.over(upto)
    alone = line.withColumn("value", apart).where("item_place is not null").select("lang", F.col("place").alias("a"), F.col("item_place").alias("b"), "value")

    either = alone.unionByName(both)
    corrected = either.select("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "value").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ends = [F.col("lang"), F.least("place", "item_place").alias("a"), F.greatest("place", "item_place").alias("b")]
    missing = F.abs(F.col("missing") - F.col("item_missing")) * (F.col("terms") - F.col("has") - F.col("item_has"))
    has = groups.select("lang", F.col("place").alias("item_place"), F.col("has").alias("item_has"))
    values = pairs.join(has, ["lang", "item_place"]).select("source", "item", missing.alias("missing"), *ends).join(corrected, ["lang", "a", "b"], "left")
    pair = values.select(*GROUP, F.lit("pair").alias("part"), "item", F.coalesce(F.col("missing") + F.col("value"), F.lit(0)).alias("value"))

    above = F.col("share") - _share("n_lang", "total_lang", "terms", smoothing)
    term = shares.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")
    order = W.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(order))
    return ranked(pair).unionByName(ranked(term).where(F.col("rank") <= top_terms))
