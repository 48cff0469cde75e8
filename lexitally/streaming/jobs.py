"""Streaming jobs over a folder of tables.

Each job streams a table's files through its streaming query until every
available file is processed (``availableNow``), with its checkpoint and
stored tables in a fresh folder under the session's checkpoint folder, and
returns the stored result. Each job has, beside it, a DuckDB query stating
the final result, which must equal the batch answer over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs.common import ARTICLES, CORRECTIONS, FEED, TEXT
from lexitally.jobs.feed import RECORDS_SCAN_SQL
from lexitally.jobs.counts import WORD_COUNTS_SQL
from lexitally.jobs.articles import CORRECTED_ARTICLES_SQL
from lexitally.jobs.reports import TARGET_REPORT_SQL
from lexitally.plans.current_articles import CurrentArticleStore
from lexitally.sources.corpus import read_table
from lexitally.sources.storage import new_work_dir
from lexitally.sources.targets import read_target_list
from lexitally.streaming import alerts, queries
from lexitally.streaming.sources import read_file_stream, schema_of, table_glob


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    path = table_glob(data_dir, table)
    return read_file_stream(spark, path, schema_of(spark, path))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the articles through running word counts; return the stored
    counts."""
    work = new_work_dir(spark, "stream-word-counts")
    _run(queries.start_word_counts(_stream(spark, data_dir, ARTICLES), f"{work}/store", f"{work}/checkpoint", TEXT))
    return queries.read_word_counts(spark, f"{work}/store")


STREAMING_WORD_COUNTS_SQL = WORD_COUNTS_SQL


def streaming_target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the articles through running test-split counts of the ``news``
    targets."""
    work = new_work_dir(spark, "stream-target-counts")
    targets = read_target_list(spark, data_dir, "news")
    stream = _stream(spark, data_dir, ARTICLES)
    _run(queries.start_target_counts(stream, targets, f"{work}/store", f"{work}/checkpoint", "test", TEXT))
    return queries.read_target_counts(spark, f"{work}/store", targets)


STREAMING_TARGET_COUNTS_SQL = TARGET_REPORT_SQL


def streaming_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the articles, keeping the 20 most frequent words current; return
    them ranked."""
    work = new_work_dir(spark, "stream-top-words")
    _run(queries.start_top_words(_stream(spark, data_dir, ARTICLES), f"{work}/store", f"{work}/checkpoint", 20, TEXT))
    return queries.read_top_words(spark, f"{work}/store")


STREAMING_TOP_WORDS_SQL = """
SELECT row_number() OVER (ORDER BY word_count DESC, word)::INTEGER AS rank, word, word_count
FROM (SELECT word, count(*)::BIGINT AS word_count
      FROM (SELECT unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM news_articles)
      GROUP BY word)
ORDER BY word_count DESC, word
LIMIT 20
"""


def streaming_records_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON feed into parsed and quarantine tables; return the
    parsed rows."""
    work = new_work_dir(spark, "stream-records")
    stream = _stream(spark, data_dir, FEED)
    _run(queries.start_records_ingest(stream, f"{work}/parsed", f"{work}/quarantine", f"{work}/checkpoint"))
    return queries.read_ingested(spark, f"{work}/parsed")


STREAMING_RECORDS_INGEST_SQL = RECORDS_SCAN_SQL


def streaming_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the corrections into a stored current-articles table; return the
    table."""
    work = new_work_dir(spark, "stream-corrections")
    store = CurrentArticleStore(spark, f"{work}/store", keep=queries.RETAINED_VERSIONS)
    store.initialize(read_table(spark, data_dir, ARTICLES))
    _run(queries.start_corrections_upsert(_stream(spark, data_dir, CORRECTIONS), store, f"{work}/checkpoint"))
    return store.read()


STREAMING_CORRECTIONS_UPSERT_SQL = CORRECTED_ARTICLES_SQL


def streaming_latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the article deliveries into one current row per article; return
    the table."""
    work = new_work_dir(spark, "stream-latest")
    _run(queries.start_latest_articles(_stream(spark, data_dir, ARTICLES), f"{work}/store", f"{work}/checkpoint"))
    latest = queries.read_latest_articles(spark, f"{work}/store")
    return read_table(spark, data_dir, ARTICLES).limit(0) if latest is None else latest


STREAMING_LATEST_ARTICLES_SQL = """
SELECT * FROM news_articles
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ingested_at DESC) = 1
"""


def live_word_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the articles and return the alerts for words that came up after
    a month of silence."""
    work = new_work_dir(spark, "stream-word-alerts")
    _run(alerts.start_word_arrivals(_stream(spark, data_dir, ARTICLES), f"{work}/store", f"{work}/checkpoint", TEXT))
    return alerts.read_word_alerts(spark, f"{work}/store")


LIVE_WORD_ALERTS_SQL = """
WITH a AS (SELECT article_id, min(ingested_at) AS t, arg_min(description, ingested_at) AS description
           FROM news_articles GROUP BY article_id),
w AS (SELECT DISTINCT article_id, t, unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM a),
s AS (SELECT word, t, lag(t) OVER (PARTITION BY word ORDER BY t) AS before,
             count(*) OVER (PARTITION BY word ORDER BY t
                            RANGE BETWEEN CURRENT ROW AND INTERVAL 48 HOURS FOLLOWING) AS n FROM w)
SELECT word, t AS started_at, n::BIGINT AS article_count FROM s
WHERE n >= 3 AND (before IS NULL OR before < t - INTERVAL 720 HOURS)
  AND t >= (SELECT min(t) FROM a) + INTERVAL 720 HOURS
"""
