"""Runs of words that repeat over and over within a text.

A stretch of words is a run with period ``q`` if words ``q`` apart are equal
all along. A run that repeats four times or more matches itself, ``q`` words
on, over at least three periods. So for every range of periods there is a length of
word k-gram that all their runs must hold twice, ``q`` words apart. Equal
k-grams are looked up in an index of the text. Each pair that lies one period
apart is extended both ways as far as the words agree; a table of how far each
period has been covered saves extending the same run again.

The k-grams are that long, too, that within a run the next equal one lies exactly
one smallest period on. Only neighbouring occurrences have to be paired, and no
pair leads to a multiple of the period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4
RUNS = "array<struct<start:long,length:long,period:long>>"


def _numbered(*keys: np.ndarray) -> np.ndarray:
    """Equal numbers for equal (pairs of) keys below 2**31."""
    return np.unique(keys[0] if len(keys) == 1 else keys[0] << 32 | keys[1], return_inverse=True)[1]


def _agreeing(same: np.ndarray) -> int:
    """How many values at the start are true."""
    return len(same) if same.all() else int(same.argmin())


def _extended(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words equal those ``lag`` on,
    compared in steps of doubling length."""
    end, step = at, 64
    while end + lag < len(words):
        stop = min(end + step, len(words) - lag)
        more = _agreeing(words[end:stop] == words[end + lag : stop + lag])
        end, step = end + more, 2 * step
        if end < stop:
            break
    start, step = at, 64
    while start:
        first = max(start - step, 0)
        more = _agreeing((words[first:start] == words[first + lag : start + lag])[::-1])
        start, step = start - more, 2 * step
        if start > first:
            break
    return start, end


def runs_of(words: np.ndarray, min_words: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs in a list of word numbers, by
    start, then period. See :func:`periodic_runs`."""
    found, period = [], 1
    grams, size = words, 1
    while max(min_words, REPEATS * period) <= len(words):
        k = max(min_words, REPEATS * period) - period
        longest = max(period, (k + 1) // 2)
        while 2 * size <= k:
            grams, size = _numbered(grams[:-size], grams[size:]), 2 * size
        index = grams if k == size else _numbered(grams[: len(words) - k + 1], grams[k - size :])
        order = np.argsort(index, kind="stable")
        again = index[order[1:]] == index[order[:-1]]
        if not again.any():
            # No longer k-gram can stand twice either.
            break
        lags = (order[1:] - order[:-1])
        seeds = np.flatnonzero(again & (lags >= period) & (lags <= longest))
        covered: dict[int, int] = {}
        for at, lag in sorted(zip(order[seeds].tolist(), lags[seeds].tolist())):
            if at >= covered.get(lag, 0):
                start, covered[lag] = _extended(words, at, lag)
                length = covered[lag] - start + lag
                if length >= max(min_words, REPEATS * lag):
                    found.append((start, length, lag))
        period = longest + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6) -> DataFrame:
    """The runs of every text and the text without their repeats:
    ``(doc_id, n_words, runs, collapsed)``.

    Words are what ASCII white space separates, compared exactly and numbered
    from 0. A run is as long as its period allows, has ``min_words`` words or
    more (4 at least) and repeats four times or more. Its period is the
    smallest. ``runs`` lists ``(start, length, period)`` by start, then period.
    ``collapsed`` has the words that no run repeats, joined by single spaces:
    of each run, only the first period stays.

    Null and empty texts have no words and no runs. Each row is treated alone,
    so repeated rows and ids make no difference. Other columns are ignored. A
    text is handled by one task, however long, in time that grows little
    faster than its length.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in batches:
            rows = []
            for text in docs["text"]:
                words = text.encode().split()
                numbers: dict[bytes, int] = {}
                found = runs_of(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), min_words)
                kept = np.ones(len(words), bool)
                for start, length, period in found:
                    kept[start + period : start + length] = False
                rest = [words[k] for k in np.flatnonzero(kept).tolist()] if found else words
                rows.append((len(words), [dict(zip(("start", "length", "period"), run)) for run in found], b" ".join(rest).decode()))
            yield pd.DataFrame({"doc_id": docs["doc_id"]}).join(pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"], index=docs.index))

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(rows, f"doc_id {kind}, n_words long, runs {RUNS}, collapsed string")
