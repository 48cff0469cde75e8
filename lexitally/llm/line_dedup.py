"""Deleting passages that repeat earlier ones, line by line.

From each line on, the shortest run of lines with the wanted number of words is
a window, and runs with half as many words are hashed. The least hash inside a
window is its fingerprint. Equal windows have equal fingerprints, so only
windows whose fingerprint stands in several places can be repeats. Each of them
is matched with the first equal window in the collection, unless the two
overlap, and the match is extended line by line in both directions. The later
copy goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.common import small
from lexitally.sources.storage import stored


def fingerprints(text: str, min_words: int) -> tuple[np.ndarray, ...]:
    """The hashes of a text's lines, and for each window its fingerprint, the
    fingerprint's line, the window's own hash, its first line and the line
    after its last."""
    lines = [line.strip() for line in text.split("\n")]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines)).view(np.int64)
    before = np.concatenate([[0], np.cumsum([len(line.split()) for line in lines])])
    starts = np.flatnonzero(np.diff(before))
    # Where the shortest run with so many words ends, for each first line.
    ends = lambda words: (lambda at: at[at < len(before)].tolist())(np.searchsorted(before, before[starts] + words))
    half_ends, window_ends = ends((min_words + 1) // 2), ends(min_words)
    starts = starts.tolist()
    run_hash = lambda first, end: xxhash.xxh3_64_intdigest(hashes[first:end].tobytes())
    runs = [run_hash(*run) for run in zip(starts, half_ends)]
    stops = np.searchsorted(half_ends, window_ends, side="right").tolist()
    least = [min(range(k, stop), key=runs.__getitem__) for k, stop in enumerate(stops)]
    signed = lambda values: np.array(values, np.uint64).view(np.int64)
    return (
        hashes, signed([runs[k] for k in least]), np.array([starts[k] for k in least], np.int32),
        signed([run_hash(*window) for window in zip(starts, window_ends)]), np.array(starts[: len(window_ends)], np.int32), np.array(window_ends, np.int32))


def repeated_lines(lines: np.ndarray, earlier: np.ndarray, shift: int, seeds: np.ndarray) -> np.ndarray:
    """Lines of a document that continue the matches at ``seeds`` in both
    directions; line ``i`` is compared with ``earlier[i - shift]``."""
    first, stop = max(0, shift), min(len(lines), len(earlier) + shift)
    equal = np.zeros(len(lines) + 1, bool)
    equal[first:stop] = lines[first:stop] == earlier[first - shift : stop - shift]
    run = np.cumsum(~equal)
    return np.flatnonzero(equal & np.isin(run, run[seeds[equal[seeds]]]))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """The lines to delete, counted from 0: ``(doc_id, lines)``, for documents
    that have any. See :func:`without_repeated_passages`."""

    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [fingerprints(text, min_words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"]}).join(pd.DataFrame(rows, columns=["hashes", "print", "line", "window", "start", "stop"], index=batch.index))

    def extended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [repeated_lines(np.asarray(a), np.asarray(b), shift, np.asarray(seeds))
                     for a, b, shift, seeds in zip(batch["hashes"], batch["earlier"], batch["shift"], batch["seeds"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lines": lines})

    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    known = stored(
        texts.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .mapInPandas(profiles, "doc_id long, hashes array<long>, print array<long>, line array<int>, window array<long>, start array<int>, stop array<int>"),
        "line-hashes",
    )
    windows = known.select("doc_id", F.inline(F.arrays_zip("print", "line", "window", "start", "stop")))
    place = F.xxhash64("doc_id", "line")
    repeated = stored(windows.groupBy("print").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("print"), "fingerprints")
    candidates = stored(windows.join(small(repeated), "print").select("doc_id", "window", "start", "stop"), "windows")
    first = stored(candidates.groupBy("window").agg(F.min(F.struct("doc_id", "start", "stop")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-windows")
    matches = stored(
        candidates.join(small(first), "window").where("doc_id <> first.doc_id or start >= first.stop")
        .groupBy("doc_id", F.col("first.doc_id").alias("first_id"), (F.col("start") - F.col("first.start")).alias("shift"))
        .agg(F.collect_set("start").alias("seeds")),
        "line-matches",
    )
    lines = known.select("doc_id", "hashes")
    return (
        matches.join(lines, "doc_id")
        .join(lines.select(F.col("doc_id").alias("first_id"), F.col("hashes").alias("earlier")), "first_id")
        .mapInPandas(extended, "doc_id long, lines array<int>")
        .select("doc_id", F.explode("lines").alias("line"))
        .groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    )


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` without the lines that repeat a passage of ``min_words`` or
    more words from a document with a smaller id, or from further up in the
    same one. Of every passage, the first copy stays, and so do shorter
    repeats.

    Lines are compared without the white space around them. A document that
    only repeats others is left with an empty text. Null texts and rows
    without an id stay as they are; rows that repeat an id should be removed
    beforehand, as they count as one document. All columns are kept.
    """
    found = stored(repeated_passages(docs, id_col, text_col, min_words), "repeated-lines").select(
        F.col("doc_id").alias(id_col), F.col("lines").alias("repeated_lines_"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("text_lines_") - 1), "repeated_lines_")
    rest = F.array_join(F.transform(kept, lambda line: F.get("text_lines_", line)), "\n")
    text = F.when(F.col("repeated_lines_").isNull(), F.col(text_col)).otherwise(rest)
    split = docs.join(small(found), id_col, "left").withColumn("text_lines_", F.when(F.col("repeated_lines_").isNotNull(), F.split(text_col, "\n")))
    return split.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])
