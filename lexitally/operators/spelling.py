"""Rare words that are probably misspellings of frequent ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import tokenize
from lexitally.operators.tokens import WORD

# Words up to this length are found by what is left after deleting letters,
# longer ones by parts that they share.
SHORT = 20
SHIFTS = (-2, -1, 0, 1, 2)


def _shorter(words: Column) -> Column:
    """Each word of a list without any one of its letters."""
    without = lambda word: F.transform(
        F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.flatten(F.transform(words, without)))


def _deletions(word: Column) -> Column:
    """A word and what is left of it without one or two of its letters. Words
    at a distance of 2 or less have one of these in common."""
    once = _shorter(F.array(word))
    return F.array_distinct(F.concat(F.array(word), once, _shorter(once)))


def _thirds(word: Column, length: Column, shifts: tuple[int, ...]) -> Column:
    """What a word has in place of each third of a word of some length, or up
    to two letters beside it. Two edits leave a third as it is."""
    third = F.floor(length / 3).cast("int")
    part = lambda i, shift: F.concat_ws(" ", length, F.lit(i), F.substring(word, third * i + 1 + shift, third))
    return F.array(*[F.when(third * i + shift >= 0, part(i, shift)) for i in range(3) for shift in shifts])


def spelling_variants(texts: DataFrame, text_col: str = "description", times: int = 10, letters: int = 5) -> DataFrame:
    """Words with a far more frequent word next to them in spelling: ``(word,
    word_count, suggestion, suggestion_count, distance)``.

    The distance of two words is the least number of letters to insert, delete
    or replace. Candidates are the words at distance 1 or 2 that occur ``times``
    times as often or more; the suggestion is the nearest, then the most
    frequent, then the first. Words are compared in lower case. Only those of
    ``letters`` letters or more and without digits take part; at least 3.

    Candidates are looked up in an index of deletions, so words are not
    compared with the whole vocabulary.
    """
    tokens = texts.select(F.explode(tokenize(text_col)).alias(WORD))
    words = tokens.select(F.lower(WORD).alias(WORD)).where(F.col(WORD).rlike(f"^[a-z]{{{letters},}}$"))
    counts = words.groupBy(WORD).agg(F.count("*").alias("word_count"))
    frequent = counts.where(F.col("word_count") >= times).select(F.col(WORD).alias("suggestion"), F.col("word_count").alias("suggestion_count"))
    length = F.length("suggestion")
    # Words that may be two letters apart use the same kind of key at either
    # end of the limit.
    keys = F.concat(
        F.when(length <= SHORT + 2, _deletions(F.col("suggestion"))).otherwise(F.array()),
        F.when(length > SHORT - 2, _thirds(F.col("suggestion"), length, (0,))).otherwise(F.array()))
    of_word = F.length(WORD)
    near = F.flatten(F.array(*[_thirds(F.col(WORD), of_word + more, SHIFTS) for more in SHIFTS]))
    looked_up = F.when(of_word <= SHORT, _deletions(F.col(WORD))).otherwise(near)
    pairs = (
        counts.select("*", F.explode(F.array_distinct(looked_up)).alias("key"))
        .join(frequent.select("*", F.explode(keys).alias("key")), "key")
        .where(F.col("suggestion_count") >= times * F.col("word_count"))
        .withColumn("distance", F.levenshtein(WORD, "suggestion", 2)).where("distance > 0")
    )
    best = F.min(F.struct("distance", -F.col("suggestion_count"), "suggestion", "suggestion_count")).alias("best")
    return pairs.groupBy(WORD, "word_count").agg(best).select(WORD, "word_count", "best.suggestion", "best.suggestion_count", "best.distance")
