"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lexitally.operators.sizing import broadcast_if_fits
from lexitally.sources.storage import stored

# What separates words once letters are lower case: every ASCII character
# that is neither a letter nor a digit. Other alphabets' letters are kept.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column | str) -> Column:
    """The lower-case words of a text, in order. Null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def shingle_hashes(word_list: Column | str, size: int) -> Column:
    """64-bit hashes of every run of ``size`` consecutive words, in order.

    Lists with fewer words have none.
    """
    word_list = F.col(word_list) if isinstance(word_list, str) else word_list
    hashes = F.transform(
        word_list, lambda word, i: F.xxhash64(word, *[F.get(word_list, i + k) for k in range(1, size)])
    )
    return F.slice(hashes, 1, F.greatest(F.size(word_list) - (size - 1), F.lit(0)))


def small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``max_rows`` rows;
    otherwise as it is, so that Spark shuffles it."""
    return broadcast_if_fits(df, max_rows)[0]


def sampled_texts(docs: DataFrame, id_col: str, columns: list[str], rows: int, by: str | None = None) -> list:
    """The given columns of at most ``rows`` documents (of each value of
    ``by``), chosen by a hash of the id.

    Only the chosen documents' texts are moved. A first look at the hash
    leaves about twice as many ids as wanted, so that ranking them stays a
    small task at any size. Rows that repeat an id count once.
    """
    keys = stored(docs.select(F.col(id_col).alias("id"), (F.col(by) if by else F.lit(0)).alias("by")).distinct(), "sample-ids")
    groups = small(keys.groupBy("by").agg(F.count("*").alias("n")))
    place = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    order = W.partitionBy("by").orderBy(F.xxhash64("id"), "id")
    chosen = (
        keys.join(groups, "by").where(place * F.col("n") <= 2 * rows + 50)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows).select("id").distinct()
    )
    texts = docs.join(F.broadcast(chosen.withColumnRenamed("id", id_col)), id_col, "left_semi")
    return texts.dropDuplicates([id_col, *([by] if by else [])]).select(*columns).collect()


def portions(batches: Iterator[pd.DataFrame], characters: int) -> Iterator[pd.DataFrame]:
    """``batches`` in parts whose column ``text`` has about so many characters,
    or one row if that alone has more."""
    for batch in batches:
        part = (batch["text"].str.len().cumsum() // characters).to_numpy()
        for _, rows in batch.groupby(part):
            yield rows.reset_index(drop=True)
