"""The daily reports, dated snapshots and vocabulary history.

Jobs that write snapshots or stored tables put them in a fresh folder under
the session's checkpoint folder and return what they wrote, read back. Each
job with an exact answer has, beside it, a DuckDB query stating it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.timefns import utc_date
from lexitally.jobs.common import ARTICLES, TEXT, articles
from lexitally.operators import vocabulary
from lexitally.plans import reports
from lexitally.plans.backfill import backfill_daily_snapshots
from lexitally.plans.incremental import VocabularyStore
from lexitally.plans.outlets import read_outlet_snapshots, run_outlet_reports
from lexitally.sources.corpus import read_corpus, read_table
from lexitally.sources.snapshots import read_dated_snapshots, read_snapshot, write_snapshot
from lexitally.sources.storage import new_work_dir
from lexitally.sources.targets import read_target_lists

# Rows of one list with the number of test-split rows containing each entry.
_TEST_DOC_COUNTS_SQL = """
d AS (SELECT unnest(list_distinct(regexp_extract_all(description, '[A-Za-z0-9]+'))) AS word
      FROM news_articles WHERE split = 'test'),
c AS (SELECT word, count(*) AS n FROM d GROUP BY word)"""

_TEST_WORD_COUNTS_SQL = """
SELECT word, count(*)::BIGINT AS word_count
FROM (SELECT unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM news_articles WHERE split = 'test')
GROUP BY word"""


def target_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's target snapshot of the ``news`` dataset, read back."""
    out = new_work_dir(spark, "reports")
    path = reports.run_target_report(spark, data_dir, out, "news")
    return read_snapshot(spark, path)


TARGET_REPORT_SQL = f"""
WITH t AS (SELECT position, word FROM word_targets WHERE list_name = 'news'),
{_TEST_DOC_COUNTS_SQL}
SELECT t.word, coalesce(c.n, 0)::BIGINT AS word_count FROM t LEFT JOIN c ON c.word = t.word ORDER BY t.position
"""


def vocabulary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's vocabulary snapshot of the ``news`` dataset, read back."""
    out = new_work_dir(spark, "reports")
    run = reports.run_vocabulary_report(spark, data_dir, out, "news")
    return read_snapshot(spark, run.path)


VOCABULARY_REPORT_SQL = _TEST_WORD_COUNTS_SQL


def vocabulary_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run today's vocabulary report and return its preview: the 20 most
    frequent words read back from the written snapshot, with their rank."""
    out = new_work_dir(spark, "reports")
    run = reports.run_vocabulary_report(spark, data_dir, out, "news", preview=0)
    return reports.snapshot_preview(spark, run.path, 20)


VOCABULARY_REPORT_PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY word_count DESC, word)::INTEGER AS rank, word, word_count
FROM ({_TEST_WORD_COUNTS_SQL})
ORDER BY word_count DESC, word
LIMIT 20
"""


def both_reports(spark: SparkSession, data_dir: str, measure: str = "documents") -> DataFrame:
    """Both of today's snapshots, labelled and read back."""
    out = new_work_dir(spark, "reports")
    paths = reports.run_reports(spark, data_dir, out, "news", measure=measure)
    labelled = [
        read_snapshot(spark, paths[name]).select(F.lit(name).alias("report"), "word", "word_count")
        for name in ("targets", "all")
    ]
    return labelled[0].unionByName(labelled[1])


BOTH_REPORTS_SQL = f"""
WITH t AS (SELECT position, word FROM word_targets WHERE list_name = 'news'),
{_TEST_DOC_COUNTS_SQL}
SELECT 'targets' AS report, t.word, coalesce(c.n, 0)::BIGINT AS word_count FROM t LEFT JOIN c ON c.word = t.word
UNION ALL
SELECT 'all' AS report, * FROM ({_TEST_WORD_COUNTS_SQL})
"""


def both_reports_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both of today's snapshots with targets counted by occurrences, so that
    a word has the same count in either."""
    return both_reports(spark, data_dir, "occurrences")


BOTH_REPORTS_OCCURRENCES_SQL = f"""
WITH c AS ({_TEST_WORD_COUNTS_SQL})
SELECT 'targets' AS report, t.word, coalesce(c.word_count, 0)::BIGINT AS word_count
FROM word_targets t LEFT JOIN c ON c.word = t.word WHERE t.list_name = 'news'
UNION ALL
SELECT 'all' AS report, * FROM c
"""


def vocabulary_report_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's vocabulary snapshot of every outlet, read back."""
    out = new_work_dir(spark, "outlet-reports")
    corpus = read_corpus(spark, data_dir, "news", "test").select("source", TEXT)
    return read_outlet_snapshots(spark, list(run_outlet_reports(spark, corpus, out).values()))


VOCABULARY_REPORT_BY_SOURCE_SQL = """
SELECT source, word, count(*)::BIGINT AS word_count
FROM (SELECT source, unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM news_articles WHERE split = 'test')
GROUP BY source, word
"""


def list_target_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every target list, counted over the test split."""
    corpus = read_corpus(spark, data_dir, "news", "test")
    return reports.list_target_reports(corpus, read_target_lists(spark, data_dir), TEXT)


LIST_TARGET_REPORTS_SQL = f"""
WITH {_TEST_DOC_COUNTS_SQL.strip()}
SELECT t.list_name, t.position, t.word, coalesce(c.n, 0)::BIGINT AS word_count
FROM word_targets t LEFT JOIN c ON c.word = t.word
"""


def dated_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write today's snapshot of the article texts and read it back."""
    rows = read_table(spark, data_dir, ARTICLES).select("article_id", TEXT)
    out = new_work_dir(spark, "snapshots")
    path = write_snapshot(rows, out, "word_count")
    return read_snapshot(spark, path)


DATED_PARQUET_SINK_SQL = """
SELECT article_id, description FROM news_articles
"""


def daily_vocabulary_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vocabulary snapshot per ingest day of the test split, read back."""
    out = new_work_dir(spark, "daily-snapshots")
    corpus = read_corpus(spark, data_dir, "news", "test").select("ingested_at", TEXT)
    backfill_daily_snapshots(spark, corpus, out, reports.VOCABULARY_PREFIX)
    return read_dated_snapshots(spark, out, reports.VOCABULARY_PREFIX)


DAILY_VOCABULARY_SNAPSHOTS_SQL = """
SELECT snapshot_date, word, count(*)::BIGINT AS word_count
FROM (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS snapshot_date,
             unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word
      FROM news_articles WHERE split = 'test')
GROUP BY snapshot_date, word
"""


def incremental_vocabulary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a new cumulative store with all ingest days but the latest, merge
    that one as the daily run does, and return the store's counts."""
    store = VocabularyStore(spark, new_work_dir(spark, "vocabulary-store"))
    corpus = read_table(spark, data_dir, ARTICLES).select("ingested_at", TEXT)
    latest = corpus.agg(F.max(utc_date("ingested_at"))).first()[0]
    if latest is not None:
        store.catch_up(corpus, latest - dt.timedelta(days=1))
        store.merge_next_day(corpus)
    return store.counts()


INCREMENTAL_VOCABULARY_MERGE_SQL = """
SELECT word, count(*)::BIGINT AS word_count, min(day) AS first_day, max(day) AS last_day
FROM (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day,
             unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word
      FROM news_articles)
GROUP BY word
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC ingest day: tokens, distinct words, first-seen words and
    vocabulary size so far."""
    return vocabulary.vocabulary_growth(articles(spark, data_dir, "ingested_at", TEXT), TEXT)


VOCABULARY_GROWTH_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day,
                  regexp_extract_all(description, '[A-Za-z0-9]+') AS toks FROM news_articles),
days AS (SELECT DISTINCT day FROM r),
w AS (SELECT day, unnest(toks) AS word FROM r),
per_day AS (SELECT day, count(*) AS n_tokens, count(DISTINCT word) AS n_words FROM w GROUP BY day),
first_seen AS (SELECT word, min(day) AS day FROM w GROUP BY word),
fresh AS (SELECT day, count(*) AS new_words FROM first_seen GROUP BY day)
SELECT days.day, coalesce(n_tokens, 0)::BIGINT AS n_tokens, coalesce(n_words, 0)::BIGINT AS n_words,
       coalesce(new_words, 0)::BIGINT AS new_words,
       (sum(coalesce(new_words, 0)) OVER (ORDER BY days.day))::BIGINT AS vocabulary_size
FROM days LEFT JOIN per_day USING (day) LEFT JOIN fresh USING (day)
"""

# Cutoffs of the snapshot comparison: the vocabulary as of the start of
# July 2024 against the start of October 2024 (UTC).
DIFF_CUTOFFS = (
    dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc),
)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose counts changed between the two ingest cutoffs in
    :data:`DIFF_CUTOFFS`."""
    c1, c2 = DIFF_CUTOFFS
    return vocabulary.snapshot_diff(articles(spark, data_dir, "ingested_at", TEXT), c1, c2, TEXT)


SNAPSHOT_DIFF_SQL = """
WITH w AS (SELECT ingested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' AS old,
                  unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word
           FROM news_articles WHERE ingested_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'),
c AS (SELECT word, (count(*) FILTER (WHERE old))::BIGINT AS old_count, count(*)::BIGINT AS new_count
      FROM w GROUP BY word)
SELECT word, old_count, new_count, new_count - old_count AS change FROM c WHERE new_count <> old_count
"""
