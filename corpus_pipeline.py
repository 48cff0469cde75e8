"""From raw documents to packed training sequences.

Every stage takes the documents that the one before has kept, written out as
Parquet, so a lost machine or a restart costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.decontamination import without_items
from lexitally.llm.language_id import document_languages
from lexitally.llm.line_dedup import without_repeated_passages
from lexitally.llm.near_duplicates import without_near_duplicates
from lexitally.llm.packing import packed_sequences
from lexitally.llm.tokens import tokenizer_path
from lexitally.sources.corpus import read_table
from lexitally.sources.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language known from the labelled ones."""
    return document_languages(docs).where("not lang_rejected").select(*docs.columns)


def delete_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete lines that repeat earlier passages, and documents that have
    nothing else."""
    rest = without_repeated_passages(docs).where(F.col("text").rlike(r"\S"))
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return without_items(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents' tokens into training sequences."""
    return packed_sequences(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("repeated passages", delete_repeated_passages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
