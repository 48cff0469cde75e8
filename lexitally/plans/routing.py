"""Routing rows to clean and quarantine tables.

Each table is written from a scan of its own, filtered by the check, so no
checked rows have to be kept. Rows are counted in the tables written.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.operators.quality import validate_articles
from lexitally.sources.feed import classify_records, parsed_records, quarantined_records

log = logging.getLogger(__name__)


@dataclass
class Routed:
    """Where routed rows went and how many went each way."""

    clean_path: str
    quarantine_path: str
    n_clean: int
    n_quarantined: int


def _write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` to a new table at ``path`` (an existing one is an error,
    never overwritten) and return its row count."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).count()


def route_articles(articles: DataFrame, clean_path: str, quarantine_path: str, text_col: str = "description") -> Routed:
    """Write usable article rows to ``clean_path`` (their own columns) and
    the rest to ``quarantine_path`` with the reason they failed."""
    checked = validate_articles(articles, text_col)
    n_clean = _write_counted(checked.where("valid").select(*articles.columns), clean_path)
    n_bad = _write_counted(checked.where(~F.col("valid")).select(*articles.columns, "reason"), quarantine_path)
    log.info("articles: %d clean rows to %s, %d quarantined to %s", n_clean, clean_path, n_bad, quarantine_path)
    return Routed(clean_path, quarantine_path, n_clean, n_bad)


def route_feed(records: DataFrame, parsed_path: str, quarantine_path: str) -> Routed:
    """Write typed rows of JSON-object payloads to ``parsed_path`` and the
    other records, with raw payload and reason, to ``quarantine_path``."""
    classified = classify_records(records)
    n_parsed = _write_counted(parsed_records(classified), parsed_path)
    n_bad = _write_counted(quarantined_records(classified), quarantine_path)
    log.info("feed: %d records parsed to %s, %d quarantined to %s", n_parsed, parsed_path, n_bad, quarantine_path)
    return Routed(parsed_path, quarantine_path, n_parsed, n_bad)
