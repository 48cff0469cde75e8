"""A stored table of current articles, merged with the corrections feed.

The table starts as the latest delivery of every article and is kept as a
:class:`~lexitally.sources.storage.StoredTable`. Applying corrections reads
the current version, applies the corrections' reduced state (see
:mod:`lexitally.operators.corrections`) and commits the next version:
updates and deletes by article key, every other row unchanged, nothing
inserted. Because each corrected field keeps its revision stamp, applying
the same corrections twice, or a late correction after newer ones, gives the
same table as applying everything once in revision order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lexitally.operators.corrections import (
    apply_state,
    correction_state,
    unknown_corrections,
    with_revision_columns,
    without_revision_columns,
)
from lexitally.operators.dedup import latest_by_key
from lexitally.sources.storage import StoredTable

log = logging.getLogger(__name__)


def current_articles(articles: DataFrame, corrections: DataFrame) -> DataFrame:
    """Current articles in one lazy plan: latest deliveries with the
    corrections applied, deleted articles left out, plus ``last_revised_at``.

    ``articles`` needs ``article_id`` and ``ingested_at``; of the corrected
    fields only those present are updated. Select just the columns a report
    needs first: the latest-delivery step keeps whole rows, so columns it
    carries are read even if nothing later uses them.
    """
    base = with_revision_columns(latest_by_key(articles))
    return without_revision_columns(apply_state(base, correction_state(corrections)))


class CurrentArticleStore:
    """Current articles kept under ``root``, merged in place by version."""

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.table = StoredTable(spark, root, keep=keep)

    def initialize(self, articles: DataFrame) -> int:
        """Commit the latest delivery of every article as the base version."""
        return self.table.commit({"data": with_revision_columns(latest_by_key(articles))})

    def read(self, with_revisions: bool = False) -> DataFrame:
        df = self.table.read("data")
        if df is None:
            raise RuntimeError(f"no current-articles table under {self.table.root}")
        return df if with_revisions else without_revision_columns(df)

    def apply(self, corrections: DataFrame) -> int:
        """Merge a batch of corrections and commit the next version."""
        current = self.read(with_revisions=True)
        return self.table.commit({"data": apply_state(current, correction_state(corrections))})

    def unknown(self, corrections: DataFrame, articles: DataFrame) -> DataFrame:
        """Corrections that name an article never delivered, for reporting."""
        return unknown_corrections(corrections, articles)


def report_unknown(corrections: DataFrame, articles: DataFrame, path: str) -> int:
    """Write the distinct corrections that name an article never delivered to
    ``path``; log and return their number."""
    unknown_corrections(corrections.distinct(), articles).write.parquet(path)
    n = corrections.sparkSession.read.parquet(path).count()
    log.info("%d corrections name an unknown article and were ignored; see %s", n, path)
    return n
