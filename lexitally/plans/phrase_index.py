"""A stored index of where words stand, to find phrases without rereading texts.

The index has a row for each word of an article, with the places where it
stands. Every file indexes articles of its own and is sorted by word, so that
building the index shuffles no words. Parquet keeps the first and last word of
every page of a file, so a search reads only the pages that its words are in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.text import tokenize, word_places
from lexitally.operators.sizing import bounded_count
from lexitally.operators.tokens import WORD
from lexitally.sources.storage import small_parts

# Bytes of shuffled texts that a task indexes, about. Its sorted words take some
# twenty times as much memory.
INDEXED_BYTES = 8 << 20
# Most different words of a search that are named in the read itself, so that
# files are skipped. A longer list is joined with the whole index.
NAMED_WORDS = 20_000


def write_phrase_index(articles: DataFrame, path: str, text_col: str = "description", key: str = "article_id") -> None:
    """Index one row per article under ``path``, which must not exist yet."""
    places = articles.select(key, F.inline(word_places(tokenize(text_col))).alias(WORD, "places"))
    with small_parts(articles.sparkSession, INDEXED_BYTES):
        places.select(WORD, key, "places").sortWithinPartitions(WORD, key).write.parquet(path)


def search_phrases(spark: SparkSession, path: str, phrases: DataFrame, phrase_col: str = "word", key: str = "article_id") -> DataFrame:
    """Every article that holds a phrase: the other columns of ``phrases``,
    which must tell its rows apart, with ``(key, hits, first_token)``.

    An article holds a phrase where its tokens follow each other directly,
    whatever stands between them; case matters. ``hits`` counts these places,
    overlapping ones too, and ``first_token`` is the first, counted from 1.
    Phrases without tokens are in no article.
    """
    names = [c for c in phrases.columns if c != phrase_col]
    tokens = tokenize(phrase_col)
    wanted = phrases.select(*names, F.size(tokens).alias("length"), F.posexplode(tokens).alias("offset", WORD))
    index, words = spark.read.parquet(path), wanted.select(WORD).distinct()
    if bounded_count(words, NAMED_WORDS) <= NAMED_WORDS:
        index = index.where(F.col(WORD).isin([r[WORD] for r in words.collect()]))
    # Where the phrase would have to start, by each of its tokens.
    starts = F.transform("places", lambda place: place - F.col("offset"))
    found = index.join(wanted, WORD).select(*names, key, "length", starts.alias("starts"))
    several = found.where("length > 1").groupBy(*names, key, "length").agg(F.collect_list("starts").alias("starts"))
    # A single word is found with its row; only the words of longer phrases have to meet.
    single = found.where("length = 1").withColumn("starts", F.array("starts"))
    held = single.unionByName(several.where(F.size("starts") == F.col("length")))
    common = F.aggregate(F.slice("starts", 2, F.size("starts")), F.get("starts", F.lit(0)), F.array_intersect)
    hits = held.select(*names, key, common.alias("starts")).where(F.size("starts") > 0)
    return hits.select(*names, key, F.size("starts").cast("long").alias("hits"), F.array_min("starts").cast("long").alias("first_token"))
