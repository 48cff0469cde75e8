"""Packing documents into training sequences of several context sizes.

Each document goes to the smallest context size that holds it; whole longest
windows are cut off first. A size's windows are opened by its own documents,
longest first. What stays free in a window is filled with the longest document
of a shorter size that fits, and at last with a piece cut from one. Finished
windows are dealt to step groups so that the attention cost of the groups is
alike.

Every task packs the documents of its own partition, a bounded number at a
time, so nothing is shuffled. Only a partition's last window may need padding.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.tokens import bulk_encoder

CONTEXTS = (256, 512, 1024, 2048)
END_OF_TEXT = 1
# Windows in a step group, and documents that are packed together.
GROUP_WINDOWS = 8
CHUNK_DOCUMENTS = 4096
# Pieces that are handed on together.
PORTION_ROWS = 512

COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step_group"]

Piece = tuple[int, int, int]  # document, start, length


def pack(lengths: list[int], contexts: tuple[int, ...] = CONTEXTS) -> list[tuple[int, list[Piece]]]:
    """Windows ``(context size, pieces)`` that hold every token of documents
    of the given lengths once. All windows but the last are full."""
    longest, windows = contexts[-1], []
    # By context size: (length, document, start), in ascending order.
    tiers: list[list[Piece]] = [[] for _ in contexts]
    for doc, length in enumerate(lengths):
        whole = length - length % longest
        windows += [(longest, [(doc, start, longest)]) for start in range(0, whole, longest)]
        if length > whole:
            tiers[bisect_left(contexts, length - whole)].append((length - whole, doc, whole))
    for tier in tiers:
        tier.sort()

    for tier in range(len(contexts) - 1, -1, -1):
        while tiers[tier]:
            length, doc, start = tiers[tier].pop()
            pieces, free = [(doc, start, length)], contexts[tier] - length
            while free:
                # The longest document that fits, from this size or below.
                for lower in range(min(tier, bisect_left(contexts, free)), -1, -1):
                    at = bisect_right(tiers[lower], (free, 1 << 62, 0)) - 1
                    if at >= 0:
                        length, doc, start = tiers[lower].pop(at)
                        break
                else:
                    # None fits: cut one, from the shortest size that has any.
                    lower = next((k for k in range(tier + 1) if tiers[k]), None)
                    if lower is None:
                        break
                    length, doc, start = tiers[lower].pop()
                    rest = length - free
                    insort(tiers[bisect_left(contexts, rest)], (rest, doc, start + free))
                    length = free
                pieces.append((doc, start, length))
                free -= length
            windows.append((contexts[tier], pieces))
    return windows


def step_groups(windows: list[tuple[int, list[Piece]]], size: int = GROUP_WINDOWS) -> list[int]:
    """A group for each window: groups hold up to ``size`` windows of one
    context size, and their costs (squared piece lengths) are balanced."""
    groups, first = [0] * len(windows), 0
    for context in sorted({context for context, _ in windows}):
        own = [i for i, (c, _) in enumerate(windows) if c == context]
        cost = {i: sum(length**2 for _, _, length in windows[i][1]) for i in own}
        count = -(-len(own) // size)
        open_ = [(0, 0, first + k) for k in range(count)]
        for i in sorted(own, key=cost.get, reverse=True):
            total, used, group = heapq.heappop(open_)
            groups[i] = group
            if used + 1 < size:
                heapq.heappush(open_, (total + cost[i], used + 1, group))
        first += count
    return groups


def _packed(tokenizer: str, contexts: tuple[int, ...]):
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = bulk_encoder(tokenizer)
        base = TaskContext.get().partitionId() << 40
        sequences = groups = 0
        end = np.array([END_OF_TEXT], "<u4").tobytes()

        def rows(ids: list, plain: list[str]) -> Iterator[pd.DataFrame]:
            nonlocal sequences, groups
            texts = encoder.encode(plain)
            plain.clear()
            for k in range(len(texts)):
                texts[k] += end
            windows = pack([len(t) // 4 for t in texts], contexts)
            of, out = step_groups(windows), []
            table = lambda: pd.DataFrame(out, columns=COLUMNS).astype({"doc_id": "Int64"})
            for k, (context, pieces) in enumerate(windows):
                offset = 0
                for doc, start, length in pieces:
                    out.append((ids[doc], start, length, texts[doc][4 * start : 4 * (start + length)], len(texts[doc]) // 4,
                                base + sequences + k, offset, context, base + groups + of[k]))
                    offset += length
                if len(out) >= PORTION_ROWS:
                    yield table()
                    out.clear()
            if out:
                yield table()
            sequences, groups = sequences + len(windows), groups + max(of, default=-1) + 1

        ids: list = []
        texts: list[str] = []
        for docs in batches:
            for at in range(0, len(docs), 512):
                part = docs.iloc[at : at + 512]
                ids += [None if pd.isna(i) else int(i) for i in part["doc_id"]]
                texts += [t or "" for t in part["text"]]
                if len(texts) >= CHUNK_DOCUMENTS:
                    yield from rows(ids, texts)
                    ids, texts = [], []
        if texts:
            yield from rows(ids, texts)

    return packed


def packed_sequences(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", contexts: tuple[int, ...] = CONTEXTS
) -> DataFrame:
    """The documents' tokens, each text ended by id 1, in training sequences.

    One row per piece of a document: ``doc_id``, its ``start`` in the document
    and ``length`` in tokens, the ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens`` in all, its ``offset`` in the sequence ``sequence_id``, and
    the sequence's ``context`` size and ``step_group``.

    ``tokenizer`` is the path of a byte-level tokenizer's file on every
    machine. Null and empty texts are packed as their end mark alone. Repeated
    rows are packed as often as they occur. Other columns are ignored.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInPandas(
        _packed(tokenizer, tuple(sorted(contexts))),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step_group long",
    )
