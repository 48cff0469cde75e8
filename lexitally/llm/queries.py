"""Ready-to-run jobs over a folder of training-data tables.

Each takes ``(spark, data_dir)``, reads its whole table and returns one row
per document, piece, pair or result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.copied_passages import without_copied_passages
from lexitally.llm.decontamination import contained_items
from lexitally.llm.language_id import document_languages
from lexitally.llm.license_scan import license_spans, license_summary
from lexitally.llm.line_dedup import without_repeated_passages
from lexitally.llm.near_duplicates import near_duplicate_groups
from lexitally.llm.packing import packed_sequences
from lexitally.llm.resharding import numbered, reshard, rewrite_shards
from lexitally.llm.secret_scan import MODEL, secret_spans
from lexitally.llm.source_divergence import source_divergence
from lexitally.llm.tokens import tokenizer_path
from lexitally.llm.vector_search import fixed_point, top_inner_products
from lexitally.sources.corpus import read_table
from lexitally.sources.storage import new_work_dir


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    packed = packed_sequences(read_table(spark, data_dir, "documents"), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_group")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or is put under."""
    return license_summary(license_spans(read_table(spark, data_dir, "documents")))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that training documents contain."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of each document, by pairs of words."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), size=2)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language that each document is written in."""
    found = document_languages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "held_out", "lang_pred", "score", "lang_rejected")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without passages that repeat earlier ones."""
    return without_repeated_passages(read_table(spark, data_dir, "documents"))


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move documents from six shards that keep sources together to eight of
    equal size, rewrite the affected shards and list what lies where."""
    docs = numbered(read_table(spark, data_dir, "documents").drop("shard", "slot"), "row_id")
    dealt = reshard(docs, F.pmod(F.xxhash64("source"), F.lit(6)), shards=8, id_col="row_id")
    path = new_work_dir(spark, "shards")
    rewritten = rewrite_shards(docs, dealt, path, id_col="row_id")
    unmoved = docs.join(dealt.where(~F.col("shard").isin(rewritten)).select(F.col("doc_id").alias("row_id"), "shard", "slot"), "row_id")
    stored = unmoved
    if rewritten:
        stored = spark.read.schema(unmoved.schema).parquet(path)
        if len(rewritten) < 8:
            stored = stored.unionByName(unmoved)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return stored.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens in each document."""
    found = secret_spans(read_table(spark, data_dir, "documents"))
    rules = F.filter("spans", lambda s: s["kind"] != MODEL)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(rules), 256).alias("base_sha256"), listed("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others with the greatest inner
    product."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), fixed_point("embedding").alias("vector"))
    return top_inner_products(vectors, vectors.where("id % 100 = 0"), k=10)


def documents_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left without the passages of 50 words or
    more that it shares with earlier ones, and a digest of the rest."""
    rest = without_copied_passages(read_table(spark, data_dir, "documents"))
    kept = F.array_join(F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""), " ")
    return rest.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which words."""
    return source_divergence(read_table(spark, data_dir, "documents"))
