"""Row-level text operators: pick a text column, tokenize, explode.

Operators that explode or count tokens accept either a text column or a
column that already holds token lists (see
:func:`lexitally.functions.text.tokens_of`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import contains_word, count_of, scrub_text, tokenize, tokens_of

WORD = "word"


def select_text(df: DataFrame, text_col: str, keep: Sequence[str] = (), alias: str = "description") -> DataFrame:
    """Keep ``keep`` and expose ``text_col`` unchanged as ``alias``.

    Lets any table serve as a corpus. A missing text column raises an
    analysis error at once, not when the job runs.
    """
    if text_col not in df.columns:
        raise ValueError(f"text column {text_col!r} not in {df.columns}")
    return df.select(*keep, F.col(text_col).alias(alias))


def explode_tokens(df: DataFrame, text_col: str = "description", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: ``keep`` columns and ``word``.

    NULL or token-free text gives no rows; a word repeated in a row gives a
    row per occurrence.
    """
    return df.select(*keep, F.explode(tokens_of(df, text_col)).alias(WORD))


def explode_distinct_tokens(df: DataFrame, text_col: str = "description", keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct token of each row (document frequency input)."""
    return df.select(*keep, F.explode(F.array_distinct(tokens_of(df, text_col))).alias(WORD))


def tokenized(df: DataFrame, text_col: str = "description", keep: Sequence[str] = (), alias: str = "tokens") -> DataFrame:
    """``keep`` columns and the ordered token list of ``text_col``."""
    return df.select(*keep, tokenize(text_col).alias(alias))


def with_token_count(df: DataFrame, text_col: str = "description", keep: Sequence[str] = (), alias: str = "n_tokens") -> DataFrame:
    """``keep`` columns and the row's token count (0 for NULL text)."""
    return df.select(*keep, count_of(tokenize(text_col)).alias(alias))


def flag_word(df: DataFrame, word: str, text_col: str = "description", keep: Sequence[str] = (), alias: str = "has_word") -> DataFrame:
    """``keep`` columns and whether the text holds ``word`` as a whole token."""
    return df.select(*keep, contains_word(text_col, word).alias(alias))


def scrubbed(df: DataFrame, text_col: str = "description", keep: Sequence[str] = (), alias: str = "clean_text") -> DataFrame:
    """``keep`` columns and the text with non-ASCII-alphanumeric, non-space
    characters replaced by spaces."""
    return df.select(*keep, scrub_text(text_col).alias(alias))
