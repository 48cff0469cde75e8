"""Streaming readers for tables that arrive as files.

A stream reads every Parquet file that lands in a folder (or matches a glob)
with a declared schema; the file source records which files each micro-batch
took in its checkpoint, so a restarted query resumes where it stopped and
never reads a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_glob(data_dir: str, table: str) -> str:
    """A glob matching exactly ``<data_dir>/<table>.parquet``.

    The file source needs a folder or a glob, not a single file; the
    one-choice alternation ``{name}`` matches only that name.
    """
    return f"{data_dir.rstrip('/')}/{{{table}}}.parquet"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A streaming DataFrame over the files at ``path`` with ``schema``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def schema_of(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType:
    """The schema of stored files, read from their footers."""
    return spark.read.format(fmt).load(path).schema
