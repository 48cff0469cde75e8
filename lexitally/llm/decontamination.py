"""Finding benchmark items inside training documents.

An item is contained in a document when the document holds at least
``threshold`` of the item's distinct word shingles. Documents are far longer
than items, so only items are sketched: a sketch is the item's shingles with
the smallest hashes. Items are partitioned by size, and each size class gets
the shortest sketch of which a containing document cannot miss every part.
Looking up all document shingles among the sketches thus finds every
containing document; the exact share of shingles then decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lexitally.llm.common import shingle_hashes, small, words
from lexitally.sources.storage import stored

ORDER_SEED = 7


def item_shingles(items: DataFrame, item_col: str, text_col: str, size: int, threshold: float) -> DataFrame:
    """One row per item and distinct shingle, with the item's number of
    shingles and whether the shingle belongs to the item's sketch."""
    by_item = W.partitionBy("item")
    shingles = (
        items.select(F.col(item_col).alias("item_id"), F.xxhash64(item_col, text_col).alias("item"), words(F.col(text_col)).alias("word_list"))
        .select("item_id", "item", F.explode(F.array_distinct(shingle_hashes("word_list", size))).alias("shingle"))
        .distinct()
        .withColumn("n_shingles", F.count("*").over(by_item))
        .withColumn("rank", F.row_number().over(by_item.orderBy(F.xxhash64("shingle", F.lit(ORDER_SEED)), "shingle")))
    )
    # Size class: the power of two at or above the number of shingles. An item
    # of that size may lack at most (1 - threshold) of them, so one more than
    # that is enough.
    largest = F.pow(F.lit(2.0), F.ceil(F.log2("n_shingles")))
    return shingles.withColumn("sketched", F.col("rank") <= F.floor(largest * (1 - threshold) + 1e-9) + 1).drop("rank")


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    size: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains:
    ``(doc_id, item_id, shared, n_shingles, containment)``.

    Case and punctuation do not matter. Items with fewer than ``size`` words,
    null or empty ones included, are too short to recognise and never match.
    Repeated item rows count once; rows with the same id but other texts are
    items of their own. Rows that repeat a document id are read as one
    document; rows without an id are left out. Other columns are ignored.
    """
    index = stored(item_shingles(items, item_col, item_text_col, size, threshold), "benchmark-shingles")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def lookup(some_texts: DataFrame, some_shingles: DataFrame) -> DataFrame:
        return (
            some_texts.select("doc_id", words("text").alias("word_list"))
            .select("doc_id", F.explode(shingle_hashes("word_list", size)).alias("shingle"))
            .join(small(some_shingles, 2_000_000), "shingle")
        )

    sketches = index.where("sketched").select("shingle").distinct()
    candidates = stored(lookup(texts, sketches).select("doc_id").distinct(), "benchmark-candidates")
    return (
        lookup(texts.join(small(candidates), "doc_id", "left_semi"), index)
        .groupBy("doc_id", "item")
        .agg(F.first("item_id").alias("item_id"), F.count_distinct("shingle").alias("shared"), F.first("n_shingles").alias("n_shingles"))
        .withColumn("containment", F.col("shared") / F.col("n_shingles"))
        .where(F.col("containment") >= threshold)
        .select("doc_id", "item_id", "shared", "n_shingles", "containment")
    )


def without_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item. Documents
    without an id are kept. Takes the options of :func:`contained_items`."""
    found = stored(contained_items(docs, items, id_col=id_col, **options).select(F.col("doc_id").alias(id_col)).distinct(), "contaminated")
    return docs.join(small(found), id_col, "left_anti")
