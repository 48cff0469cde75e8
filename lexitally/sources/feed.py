"""The raw JSON article feed.

Feed records carry ``record_id``, ``batch_id``, ``received_at`` and a JSON
``payload``. Parsing uses the declared payload schema in
:mod:`lexitally.functions.payload`, never an inference pass over the data,
and runs on the executors. Records whose payload is not a JSON object (NULL,
empty, truncated or otherwise invalid text, or a JSON array, string or
number) are quarantined with their raw payload and a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexitally.functions.payload import is_json_object, parse_payload, payload_columns

RECORD_KEYS = ("record_id", "batch_id", "received_at")

# Column order of a parsed feed record.
PARSED_COLUMNS = (
    "record_id",
    "batch_id",
    "received_at",
    "label",
    "title",
    "description",
    "source",
    "split",
    "published_at",
)

QUARANTINE_COLUMNS = ("record_id", "batch_id", "received_at", "payload", "reason")


def classify_records(records: DataFrame) -> DataFrame:
    """Every record with its typed payload fields, ``parsed`` and ``reason``.

    ``parsed`` is true for a JSON-object payload. ``reason`` is NULL for
    parsed records and otherwise one of ``null_payload``, ``invalid_json``
    or ``not_an_object``.
    """
    v = parse_payload(F.col("payload"))
    staged = records.select(*RECORD_KEYS, "payload", v.alias("_v"))
    is_obj = is_json_object(F.col("_v"))
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(F.col("_v").isNull(), F.lit("invalid_json"))
        .when(~is_obj, F.lit("not_an_object"))
    )
    fields = payload_columns(F.col("_v"))
    return staged.select(
        *RECORD_KEYS,
        "payload",
        is_obj.alias("parsed"),
        reason.alias("reason"),
        *fields,
    )


def parsed_records(classified: DataFrame) -> DataFrame:
    """The typed rows of records whose payload is a JSON object."""
    return classified.where(F.col("parsed")).select(*PARSED_COLUMNS)


def quarantined_records(classified: DataFrame) -> DataFrame:
    """Records that could not be parsed, with their raw payload and reason."""
    return classified.where(~F.col("parsed")).select(*QUARANTINE_COLUMNS)


def split_feed(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantined)`` views of one feed; together they hold every
    input record exactly once."""
    classified = classify_records(records)
    return parsed_records(classified), quarantined_records(classified)


def read_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON Lines records with a declared schema (no inference pass).

    Lines that are not valid JSON keep their text in ``_corrupt_record``
    when the schema declares that column.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )
