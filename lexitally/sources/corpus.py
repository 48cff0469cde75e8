"""Named corpora and the scans that load them.

A corpus is a table with one document per row and one text column. A
:class:`CorpusSpec` names where it lives and which column holds the text, so
every report can be pointed at a dataset by name. Scans stay lazy: Catalyst
prunes the columns a report does not read and pushes the split filter into
the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.sources.storage import file_size


@dataclass(frozen=True)
class CorpusSpec:
    """Where a corpus lives and how reports read it.

    ``table`` is resolved against the folder given to :func:`read_corpus`
    (``<folder>/<table>.parquet``) unless ``path`` names the data directly,
    or, with ``catalog=True``, read as a table of the session's catalog.
    """

    name: str
    table: str
    text_column: str = "description"
    target_list: str = "news"
    split_column: str = "split"
    format: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)
    catalog: bool = False

    def location(self, source_dir: str | None) -> str:
        if self.path:
            return self.path
        if source_dir is None:
            raise ValueError(f"dataset {self.name!r} needs a source folder")
        return f"{source_dir.rstrip('/')}/{self.table}.{self.format}"


# The datasets known by name. ``news`` is the news-article corpus whose text
# column is ``description`` and whose default target list is ``news``.
DATASETS: dict[str, CorpusSpec] = {
    "news": CorpusSpec(name="news", table="news_articles", text_column="description"),
}


def resolve_dataset(name: str, catalog: dict[str, CorpusSpec] | None = None) -> CorpusSpec:
    """Look up a dataset by name; an unknown name raises ``ValueError``."""
    specs = DATASETS if catalog is None else catalog
    if not isinstance(name, str) or name not in specs:
        raise ValueError(f"unknown dataset {name!r}; known: {sorted(specs)}")
    return specs[name]


def read_table(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan ``<source_dir>/<table>.<fmt>``."""
    return spark.read.format(fmt).load(f"{source_dir.rstrip('/')}/{table}.{fmt}")


def read_corpus(
    spark: SparkSession,
    source_dir: str | None,
    dataset: str | CorpusSpec = "news",
    split: str | None = "test",
) -> DataFrame:
    """All columns of one split of a named corpus.

    ``split=None`` keeps every row. The split is compared exactly
    (case-sensitive). An unknown dataset name raises ``ValueError`` before
    anything is read.
    """
    spec = dataset if isinstance(dataset, CorpusSpec) else resolve_dataset(dataset)
    if spec.catalog:
        df = spark.table(spec.table)
    else:
        df = spark.read.format(spec.format).options(**spec.options).load(spec.location(source_dir))
    if split is not None:
        df = df.where(F.col(spec.split_column) == F.lit(split))
    return df


def with_text_column(spec: CorpusSpec, text_column: str) -> CorpusSpec:
    """The same corpus read through another text column."""
    return replace(spec, text_column=text_column)


# Smallest input (bytes on disk) worth spreading: below it one task
# tokenizes the text faster than a shuffle could hand it out.
SPREAD_MIN_BYTES = 1 << 20


def spread(df: DataFrame, min_partitions: int | None = None, min_bytes: int = SPREAD_MIN_BYTES) -> DataFrame:
    """Spread a scan that would arrive in too few partitions.

    Call it on a scan (after column pruning and filters, before any
    aggregation or join), ahead of the tokenizing. A scan with at least
    ``min_partitions`` partitions (default: the cluster's parallelism) is
    returned unchanged, with no shuffle; that is every large corpus, and
    asking a plain scan for its partition count only plans it. A scan with
    fewer partitions may sit in a few big row groups that Spark cannot
    split: if its files hold at least ``min_bytes`` it gets one round-robin
    repartition so tokenizing runs on every core; a tiny one is left alone.
    Only such a small scan has its files listed and sized.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    if sum(file_size(df.sparkSession, f) for f in df.inputFiles()) < min_bytes:
        return df
    return df.repartition(target)
