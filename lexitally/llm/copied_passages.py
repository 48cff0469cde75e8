"""Deleting passages that other documents have word for word.

Every document is cut into blocks of half a window, side by side, and every run
of so many words is looked up among the blocks. A window that two documents
share holds a whole block of either, so the hits show where repeats can be.
Each hit is then extended to the windows around it, which are compared as a
whole; windows that overlap make up the longest exact repeats.

Runs meet in buckets, by their hashes. They travel packed into a few rows for
each bucket, four bytes a word. A run that stands in many documents is sent
only a few times by each task, so no bucket grows with a single passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.common import portions

# Characters of the texts that a task handles at a time, and of those whose
# runs share a bucket.
PORTION = 6_000_000
BUCKET = 24_000_000
# Two to this power is the least number of buckets, so that small collections
# are spread as widely as large ones.
LEAST_BITS = 6
# Documents of a portion that ask for the same run. If more have it, all of
# them take it for a hit.
CROWD = 8
# Bits of a run's hash that are compared within a bucket.
PRINT = 31
FACTOR = 0x9E3779B97F4A7C15


def _words(texts: pd.Series) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text, and for all words in a row their hashes, their
    texts' numbers and how many words their texts have from there on."""
    words = [text.encode().split() for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, counts.sum())
    return words, hashes, np.repeat(np.arange(len(words)), counts), np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))


def _runs(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words from ``starts`` on."""
    powers = np.cumprod(np.full(len(hashes), FACTOR, np.uint64))
    inverse = np.cumprod(np.full(len(hashes), pow(FACTOR, -1, 2**64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    runs = (sums[starts + size] - sums[starts]) * inverse[starts]
    runs ^= runs >> np.uint64(32)
    return runs * np.uint64(FACTOR)


def _groups(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where each group of equal keys starts."""
    new = np.zeros(len(sorted_keys[0]), bool)
    new[:1] = True
    for keys in sorted_keys:
        new[1:] |= keys[1:] != keys[:-1]
    return np.flatnonzero(new)


def _sizes(groups: np.ndarray, total: int) -> np.ndarray:
    return np.diff(groups, append=total)


def _packed(bucket: np.ndarray, ids: np.ndarray, keys: np.ndarray) -> pd.DataFrame:
    """One row for each bucket, with its documents and keys."""
    order = np.lexsort((ids, bucket))
    bucket, ids, keys = bucket[order], ids[order], keys[order]
    at = _groups(bucket)
    ends = at + _sizes(at, len(bucket))
    return pd.DataFrame({
        "bucket": bucket[at], "ids": [ids[a:b].tobytes() for a, b in zip(at, ends)], "keys": [keys[a:b].tobytes() for a, b in zip(at, ends)]})


def _by_document(ids: np.ndarray, keys: np.ndarray) -> pd.DataFrame:
    order = np.argsort(ids, kind="stable")
    ids, keys = ids[order], keys[order].astype(np.int64)
    at = _groups(ids)
    return pd.DataFrame({"doc_id": ids[at], "found": [keys[a:b].tobytes() for a, b in zip(at, at + _sizes(at, len(ids)))]})


def _probes(size: int, bits: int) -> Callable:
    """Every run of ``size`` words, marked if it is a block."""

    def probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in portions(batches, PORTION):
            docs = docs.sort_values("doc_id", ignore_index=True)
            _, hashes, text, left = _words(docs["text"])
            starts = np.flatnonzero(left >= size)
            if not len(starts):
                continue
            keys = _runs(hashes, starts, size) >> np.uint64(64 - PRINT - bits)
            first = np.searchsorted(text, np.arange(len(docs)))
            block = (starts - first[text[starts]]) % size == 0
            order = np.argsort(keys, kind="stable")
            keys, block, ids = keys[order], block[order], docs["doc_id"].to_numpy()[text[starts[order]]]
            at = _groups(keys, ids)
            keys, ids, block = keys[at], ids[at], np.logical_or.reduceat(block, at)
            at = _groups(keys)
            holders = np.repeat(_sizes(at, len(keys)), _sizes(at, len(keys)))
            place = np.arange(len(keys)) - np.repeat(at, _sizes(at, len(keys)))
            known, asked = holders > CROWD, place < CROWD
            # A run in so many documents has no need to be a block here: it
            # may be one elsewhere.
            yield _packed(-1 - (ids[known] % 2**bits), ids[known], keys[known])
            keys, ids, block = keys[asked], ids[asked], block[asked]
            prints = (keys & np.uint64(2**PRINT - 1)) << np.uint64(1) | block
            yield _packed((keys >> np.uint64(PRINT)).astype(np.int64), ids, prints.astype(np.uint32))

    return probes


def _hits(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The runs of each document that are blocks in other documents."""
    ids, keys = np.frombuffer(b"".join(rows["ids"]), np.int64), b"".join(rows["keys"])
    if key[0] < 0:
        return _by_document(ids, np.frombuffer(keys, np.uint64))
    prints = np.frombuffer(keys, np.uint32)
    order = np.argsort(prints, kind="stable")
    prints, ids = prints[order], ids[order]
    at = _groups(prints >> np.uint32(1))
    found = (np.minimum.reduceat(ids, at) != np.maximum.reduceat(ids, at)) & (np.bitwise_or.reduceat(prints, at) & np.uint32(1)).astype(bool)
    found = np.repeat(found, _sizes(at, len(ids)))
    return _by_document(ids[found], (np.int64(key[0]) << np.int64(PRINT)) | (prints[found] >> np.uint32(1)).astype(np.int64))


def _windows(size: int, bits: int) -> Callable:
    """The windows around the hits. Of those that several documents of a
    portion share, only the first document asks; the others repeat it."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in portions(batches, PORTION):
            docs = docs.sort_values("doc_id", ignore_index=True)
            half = size // 2
            _, hashes, text, left = _words(docs["text"])
            starts = np.flatnonzero(left >= half)
            keys = _runs(hashes, starts, half) >> np.uint64(64 - PRINT - bits)
            found = [np.frombuffer(b"".join(f), np.uint64) for f in docs["found"]]
            hit = np.zeros(len(hashes) + 1, np.int64)
            edges = np.searchsorted(text[starts], np.arange(len(docs) + 1))
            for a, b, of_text in zip(edges, edges[1:], found):
                hit[starts[a:b]] = np.isin(keys[a:b], of_text)
            # A window from here holds a run that starts within these words.
            hits = np.concatenate([[0], np.cumsum(hit)])
            starts = np.flatnonzero(left >= size)
            starts = starts[hits[starts + size - half + 1] > hits[starts]]
            if not len(starts):
                continue
            keys = _runs(hashes, starts, size)
            order = np.argsort(keys, kind="stable")
            keys, ids = keys[order], docs["doc_id"].to_numpy()[text[starts[order]]]
            at = _groups(keys, ids)
            keys, ids = keys[at], ids[at]
            at = _groups(keys)
            again = ids != np.repeat(ids[at], _sizes(at, len(ids)))
            yield _packed(-1 - (ids[again] % 2**bits), ids[again], keys[again])
            keys, ids = keys[at], ids[at]
            yield _packed((keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64), ids, keys)

    return windows


def _repeats(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The windows of each document that stand in an earlier one."""
    ids, keys = np.frombuffer(b"".join(rows["ids"]), np.int64), np.frombuffer(b"".join(rows["keys"]), np.uint64)
    if key[0] < 0:
        return _by_document(ids, keys)
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    at = _groups(keys)
    later = ids > np.repeat(np.minimum.reduceat(ids, at), _sizes(at, len(ids)))
    return _by_document(ids[later], keys[later])


def _rest(size: int) -> Callable:
    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in portions(batches, PORTION):
            rows = []
            for text, found in zip(docs["text"], docs["found"]):
                n_removed = 0
                if found is None or not len(found):
                    n_words = len(text.encode().split())
                else:
                    (words,), hashes, _, left = _words([text])
                    starts = np.flatnonzero(left >= size)
                    starts = starts[np.isin(_runs(hashes, starts, size), np.frombuffer(b"".join(found), np.uint64))]
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + size, -1)
                    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()
                    n_words, n_removed = len(words), len(words) - len(kept)
                    text = b" ".join([words[k] for k in kept]).decode()
                rows.append((text, n_words, n_removed))
            yield pd.DataFrame({"doc_id": docs["doc_id"]}).join(pd.DataFrame(rows, columns=["text", "n_words", "n_removed"], index=docs.index))

    return rest


def without_copied_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Texts without the words of any ``window`` consecutive words that also
    stand in a document with a smaller id: ``(doc_id, text, n_words,
    n_removed)``.

    Words are what ASCII white space separates, compared exactly. What counts
    is the texts as given, not what is left of them. A text that loses words
    has the others joined by single spaces; one that loses none stays as it is.

    Null texts count as empty, and shorter texts than a window lose nothing.
    Rows that repeat an id are treated alike and never as copies of each other.
    Rows without an id are left out. Other columns are ignored. A text of any
    length is handled by one task, in memory of about 100 bytes a word.
    ``window`` must be even. Windows are compared by 64-bit hashes.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    length = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(LEAST_BITS, (length // BUCKET).bit_length())
    packed, found = "bucket long, ids binary, keys binary", "doc_id long, found binary"
    of_documents = lambda rows: rows.groupBy("doc_id").agg(F.collect_list("found").alias("found"))
    # Both joins use the same shuffled texts.
    placed = texts.repartition("doc_id")
    hits = of_documents(texts.mapInPandas(_probes(window // 2, bits), packed).groupBy("bucket").applyInPandas(_hits, found))
    repeats = placed.join(hits, "doc_id").mapInPandas(_windows(window, bits), packed).groupBy("bucket").applyInPandas(_repeats, found)
    return placed.join(of_documents(repeats), "doc_id", "left").mapInPandas(_rest(window), "doc_id long, text string, n_words long, n_removed long")
