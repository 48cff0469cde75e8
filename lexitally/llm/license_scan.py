"""Finding licence names and notices in documents.

Every run of two consecutive words in a document is looked up among the
word pairs of the licence phrases. A hit at document word ``p`` for template
word ``t`` votes for the diagonal ``p - t``: all pairs of one occurrence
share it. A diagonal with every vote is a whole occurrence. Where words were
inserted or left out, the votes fall on neighbouring diagonals; these are
merged and kept if together they cover enough of the template.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lexitally.llm.common import shingle_hashes, words
from lexitally.sources.storage import stored

GRAM = 2


@dataclass(frozen=True)
class Template:
    """A phrase that shows a licence. An ``exact`` phrase counts only where
    all of its words follow each other."""

    label: str
    phrase: str
    exact: bool = False


# Names that licences are referred to by.
NAMES = (
    Template("gpl", "gnu general public license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("cc-by", "cc by", exact=True),
    Template("mit", "mit license", exact=True),
)

# Sentences by which works are put under a licence.
NOTICES = (
    Template("gpl-3", "licensed under the gnu general public license version 3"),
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    Template("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)


def template_index(spark, templates) -> DataFrame:
    """One row per template and word pair: its hash and its place."""
    rows = [(i, t.label, t.exact, t.phrase) for i, t in enumerate(templates)]
    return (
        spark.createDataFrame(rows, "template int, label string, exact boolean, phrase string")
        .withColumn("word_list", words("phrase"))
        .select("template", "label", "exact", (F.size("word_list") - (GRAM - 1)).alias("pairs"),
                F.posexplode(shingle_hashes("word_list", GRAM)).alias("place", "gram"))
    )


def license_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: tuple[Template, ...] = NAMES + NOTICES,
    drift: int = 3,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Every place where a document shows a licence.

    Returns ``(doc_id, n_words, label, exact, start, end, coverage)``: the
    label, its first and last word counted from 0, and the share of the
    template's word pairs found there. A document without any keeps one
    row whose label is null. ``drift`` is how many words may be inserted or
    missing between two parts of an inexact notice.

    Null and empty texts have no words. Rows that repeat an id are read as one
    document, and so are rows without an id. Other columns are ignored.
    """
    spark = docs.sparkSession
    # The closing gram 0 stands for the document itself: it always matches, so
    # that documents without a licence stay in the result of the one join.
    itself = spark.createDataFrame([(-1, None, True, 1, 0, 0)], "template int, label string, exact boolean, pairs int, place int, gram long")
    index = template_index(spark, templates).unionByName(itself)
    grams = (
        docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("word_list"))
        .select("doc_id", F.size("word_list").cast("long").alias("n_words"),
                F.posexplode(F.concat(shingle_hashes("word_list", GRAM), F.array(F.lit(0).cast("long")))).alias("at", "gram"))
    )
    # Written out, as whole and merged occurrences both start from here.
    diagonals = stored(
        grams.join(F.broadcast(index), "gram")
        .withColumn("diagonal", F.when(F.col("template") >= 0, F.col("at") - F.col("place")).otherwise(0))
        .groupBy("doc_id", "template", "diagonal")
        .agg(F.max("n_words").alias("n_words"), F.first("label").alias("label"), F.first("exact").alias("exact"),
             F.first("pairs").alias("pairs"), F.collect_set("place").alias("places"),
             F.min("at").alias("first_at"), F.max("at").alias("last_at"))
        .withColumn("whole", F.size("places") == F.col("pairs")),
        "license-diagonals",
    )
    found = diagonals.where("whole").select(
        "doc_id", "n_words", "label", "exact", F.col("first_at").cast("long").alias("start"),
        (F.col("last_at") + (GRAM - 1)).cast("long").alias("end"), F.lit(1.0).alias("coverage"))

    order = W.partitionBy("doc_id", "template").orderBy("diagonal")
    merged = (
        diagonals.where("not whole and not exact")
        .withColumn("apart", (F.col("diagonal") - F.lag("diagonal").over(order) > drift).cast("int"))
        .withColumn("run", F.sum(F.coalesce("apart", F.lit(0))).over(order))
        .groupBy("doc_id", "template", "run")
        .agg(F.max("n_words").alias("n_words"), F.first("label").alias("label"), F.first("pairs").alias("pairs"),
             F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered"),
             F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("coverage", F.col("covered") / F.col("pairs"))
        .where((F.col("coverage") >= min_coverage) & (F.col("last_at") - F.col("first_at") < F.col("pairs") + drift * GRAM))
        .select("doc_id", "n_words", "label", F.lit(False).alias("exact"), F.col("first_at").cast("long").alias("start"),
                (F.col("last_at") + (GRAM - 1)).cast("long").alias("end"), "coverage")
    )
    return found.unionByName(merged)


def license_summary(spans: DataFrame) -> DataFrame:
    """One row per document: how often and where licence names stand, which
    labels apply, and the best coverage (0 without any licence)."""
    named = F.col("exact") & F.col("label").isNotNull()
    joined = lambda condition: F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")
    return spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count(F.when(named, 1)).alias("n_base"),
        F.min(F.when(named, F.col("start"))).alias("first_word"),
        F.max(F.when(named, F.col("start"))).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.col("label").isNotNull()).alias("labels"),
        F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("coverage"))), F.lit(0.0)).alias("score"),
    )
