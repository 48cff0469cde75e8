"""Formatting conversations as token ids for training a chat model.

The parts of a conversation are encoded one by one and joined by reserved ids
that no text can produce::

    <turn> role <text> text </turn>

The names of these marks are escaped where they occur inside a text, so the
format can also be written out and read back as plain text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.tokens import TextEncoder, text_encoder

# The marks, in the order of their ids, which follow the tokenizer's own.
MARKS = ("<turn>", "<text>", "</turn>")
_MARK = "|".join(map(re.escape, MARKS))
_TO_ESCAPE = re.compile(rf"(\\*)({_MARK})")
_ESCAPED = re.compile(rf"(\\+)({_MARK})")


def escape(text: str) -> str:
    """Put a backslash before every mark's name, and double those that stand
    there already."""
    return _TO_ESCAPE.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def assemble(turns: list[tuple[str, str]], encoder: TextEncoder, learn: str = "assistant") -> tuple[np.ndarray, np.ndarray]:
    """Token ids of a conversation and its loss mask, which covers the texts
    of the role ``learn``."""
    start, text, end = (encoder.tokenizer.get_vocab_size() + k for k in range(len(MARKS)))
    parts, length, edges = [], 0, []
    encoded = encoder.encode([escape(part) for turn in turns for part in turn])
    for (role, _), role_ids, text_ids in zip(turns, encoded[::2], encoded[1::2]):
        role_ids, text_ids = np.frombuffer(role_ids, "<u4"), np.frombuffer(text_ids, "<u4")
        parts += [[start], role_ids, [text], text_ids, [end]]
        begins = length + len(role_ids) + 2
        length = begins + len(text_ids) + 1
        if role == learn:
            edges.append((begins, length - 1))
    change = np.zeros(length + 1, np.int64)
    for begins, ends in edges:
        change[begins] += 1
        change[ends] -= 1
    return np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64), np.cumsum(change)[:-1] > 0


def read_back(ids: np.ndarray, encoder: TextEncoder) -> list[tuple[str, str]]:
    """The roles and texts of a conversation's ids."""
    start = encoder.tokenizer.get_vocab_size()
    marks = np.flatnonzero(ids >= start)
    texts = [unescape(_decode(ids[a + 1 : b], encoder)) for a, b in zip(marks, marks[1:])]
    return list(zip(texts[::3], texts[1::3]))


def masked_text(ids: np.ndarray, mask: np.ndarray, encoder: TextEncoder) -> str:
    """The text under a loss mask."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return "".join(unescape(_decode(ids[a:b], encoder)) for a, b in zip(edges[::2], edges[1::2]))


def formatted_text(ids: np.ndarray, encoder: TextEncoder) -> str:
    """A conversation's ids as plain text, marks by their names."""
    start = encoder.tokenizer.get_vocab_size()
    marks = np.flatnonzero(ids >= start)
    return "".join(MARKS[ids[a] - start] + _decode(ids[a + 1 : b], encoder) for a, b in zip(marks, [*marks[1:], len(ids)]))


def _decode(ids: np.ndarray, encoder: TextEncoder) -> str:
    return encoder.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def formatted_conversations(
    turns: DataFrame, tokenizer: str, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: ``(conv_id, ids, loss_mask)``.

    Turns follow each other by number; rows without a number come last, and
    rows with the same number by role and text. Null roles and texts are
    empty, repeated rows are turns of their own, and rows without a
    conversation id form one conversation. Other columns are ignored.
    ``tokenizer`` is the path of a byte-level tokenizer's file on every
    machine.
    """

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer, plain=True)
        for conversations in batches:
            out = [assemble(list(zip(roles, texts)), encoder) for roles, texts in zip(conversations["role"], conversations["text"])]
            yield pd.DataFrame({"conv_id": conversations["conv_id"], "ids": [ids for ids, _ in out], "loss_mask": [mask for _, mask in out]})

    turn = F.struct(
        F.col(turn_col).isNull().alias("last"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (
        turns.groupBy(F.col(id_col).cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", "turns.role", "turns.text")
        .mapInPandas(formatted, "conv_id long, ids array<int>, loss_mask array<boolean>")
    )
