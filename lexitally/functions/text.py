"""Column functions for turning text into words.

A *token* is a maximal run of ASCII letters and digits, compared exactly
(case-sensitive). Every other character separates tokens: white space,
punctuation, underscores, and any non-ASCII code point, so ``café`` yields
``caf`` and ``Asia's`` yields ``Asia`` and ``s``.

All functions return JVM-side Column expressions, so they run inside
whole-stage code generation on the executors and never call Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lexitally.functions.columns import ColumnOrName, to_col

# One token: a maximal run of ASCII letters and digits.
TOKEN_PATTERN = "[A-Za-z0-9]+"

# Characters kept by scrub_text: ASCII letters, digits, space and the five
# ASCII white-space controls tab, line feed, vertical tab, form feed and
# carriage return (U+0009 to U+000D). Everything else becomes one space.
SCRUB_PATTERN = "[^A-Za-z0-9 \\x09-\\x0D]"

# A whole string that is exactly one token.
WORD_PATTERN = "^[A-Za-z0-9]+$"


def tokenize(text: ColumnOrName) -> Column:
    """Ordered token list of ``text``, duplicates kept.

    NULL text gives a NULL list; text without letters or digits gives an
    empty list. No element is empty or NULL.
    """
    return F.regexp_extract_all(to_col(text), F.lit(TOKEN_PATTERN), 0)


def tokens_of(df: DataFrame, column: str) -> Column:
    """The token list of ``df[column]``: the column itself when it already
    holds token lists (``array<string>``), else its text tokenized. Lets a
    job tokenize once, keep the lists, and run several counts over them."""
    if isinstance(df.schema[column].dataType, ArrayType):
        return F.col(column)
    return tokenize(column)


def word_places(tokens: ColumnOrName) -> Column:
    """The different words of a token list, in order, each with the places
    where it stands, counted from 1: ``array<struct<word, places>>``.

    Sorting brings equal words together, so the cost hardly grows faster than
    the list, and nothing outside the row is held or shuffled.
    """
    placed = F.array_sort(F.transform(to_col(tokens), lambda word, i: F.struct(word.alias("word"), (i + 1).alias("place"))))

    def firsts(sorted_: Column) -> Column:
        first = F.transform(sorted_, lambda x, i: F.when((i == 0) | (F.get(sorted_, i - 1)["word"] != x["word"]), i))
        return F.filter(first, lambda i: i.isNotNull())

    def runs(both: Column) -> Column:
        sorted_, starts = both["sorted"], both["starts"]
        length = lambda at, k: F.coalesce(F.get(starts, k + 1), F.size(sorted_)) - at
        places = lambda at, k: F.transform(F.slice(sorted_, at + 1, length(at, k)), lambda x: x["place"])
        return F.transform(starts, lambda at, k: F.struct(F.get(sorted_, at)["word"].alias("word"), places(at, k).alias("places")))

    # Arrays of one element bind a value, which is then computed only once.
    both = F.transform(F.array(placed), lambda x: F.struct(x.alias("sorted"), firsts(x).alias("starts")))
    return F.get(F.transform(both, runs), F.lit(0))


def scrub_text(text: ColumnOrName) -> Column:
    """Replace each code point that is not an ASCII letter, digit or white
    space with exactly one space. No trimming, case change or collapsing."""
    return F.regexp_replace(to_col(text), SCRUB_PATTERN, " ")


def token_count(text: ColumnOrName) -> Column:
    """Number of tokens in ``text`` as a bigint; NULL text counts 0."""
    return count_of(tokenize(text))


def count_of(tokens: ColumnOrName) -> Column:
    """Length of a token list as a bigint, 0 for a NULL list."""
    return F.coalesce(F.array_size(to_col(tokens)), F.lit(0)).cast("long")


def has_tokens(text: ColumnOrName) -> Column:
    """True when ``text`` holds at least one ASCII letter or digit; NULL
    text gives false."""
    return F.coalesce(to_col(text).rlike("[A-Za-z0-9]"), F.lit(False))


def contains_word(text: ColumnOrName, word: str | Column | None) -> Column:
    """True when ``word`` equals one of the tokens of ``text`` exactly.

    Never NULL: NULL text or a NULL word gives false. A word that is not a
    single token (empty, or holding any other character) can never match.
    A literal word is found with one regular-expression scan, bounded on
    both sides by a non-alphanumeric character or the end of the text, which
    is exactly "equals a maximal run of letters and digits" and avoids
    building the token list; a word given as a column is looked up in it.
    """
    if isinstance(word, Column):
        return F.coalesce(F.array_contains(tokenize(text), word), F.lit(False))
    if word is None or not re.fullmatch(WORD_PATTERN, word):
        return F.lit(False)
    # The word holds only ASCII letters and digits, so it needs no escaping.
    pattern = f"(?<![A-Za-z0-9]){word}(?![A-Za-z0-9])"
    return F.coalesce(to_col(text).rlike(pattern), F.lit(False))


def is_single_token(word: ColumnOrName) -> Column:
    """True when ``word`` is exactly one token, i.e. could ever match."""
    return F.coalesce(to_col(word).rlike(WORD_PATTERN), F.lit(False))
