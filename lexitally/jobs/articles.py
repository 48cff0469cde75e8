"""Jobs over articles as entities: latest deliveries, corrections, audits.

Each job with an exact answer has, beside it, a DuckDB query stating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs.common import ARTICLES, CORRECTIONS, TEXT, articles, latest_articles
from lexitally.operators import counts, quality, vocabulary
from lexitally.operators.dedup import latest_by_key
from lexitally.plans.current_articles import CurrentArticleStore, report_unknown, current_articles
from lexitally.plans.routing import route_articles
from lexitally.sources.corpus import read_table
from lexitally.sources.storage import new_work_dir

# The latest delivery of every article, in DuckDB.
_LATEST_SQL = """
latest AS (SELECT * FROM news_articles
           QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ingested_at DESC) = 1)"""


def article_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word in each article's latest delivery."""
    return vocabulary.article_term_counts(latest_articles(spark, data_dir, TEXT), TEXT)


ARTICLE_TERM_COUNTS_SQL = f"""
WITH {_LATEST_SQL}
SELECT article_id, word, count(*)::BIGINT AS term_count
FROM (SELECT article_id, unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM latest)
GROUP BY article_id, word
"""


def article_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token and distinct-word counts of each article's latest delivery."""
    # Every delivery is counted where it is read, so that no text is shuffled.
    sizes = vocabulary.article_vocabulary_size(articles(spark, data_dir, "article_id", "ingested_at", TEXT), TEXT, ["ingested_at"])
    return latest_by_key(sizes).drop("ingested_at")


ARTICLE_VOCABULARY_SIZE_SQL = f"""
WITH {_LATEST_SQL}
SELECT article_id,
       coalesce(len(regexp_extract_all(description, '[A-Za-z0-9]+')), 0)::BIGINT AS n_tokens,
       coalesce(len(list_distinct(regexp_extract_all(description, '[A-Za-z0-9]+'))), 0)::BIGINT AS n_distinct
FROM latest
"""


def unique_article_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and document counts with each article counted once."""
    return counts.word_and_doc_counts(latest_articles(spark, data_dir, TEXT), TEXT)


UNIQUE_ARTICLE_WORD_COUNTS_SQL = f"""
WITH {_LATEST_SQL}
SELECT word, count(*)::BIGINT AS word_count, count(DISTINCT article_id)::BIGINT AS doc_count
FROM (SELECT article_id, unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM latest)
GROUP BY word
"""


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles delivered more than once, with arrival range and whether copies
    differ."""
    return quality.redelivery_audit(read_table(spark, data_dir, ARTICLES))


REDELIVERY_AUDIT_SQL = """
SELECT article_id, count(*)::BIGINT AS deliveries, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       count(DISTINCT {'s': split, 'l': label, 't': title, 'd': description, 'o': source, 'p': published_at}) > 1
         AS content_changed
FROM news_articles GROUP BY article_id HAVING count(*) >= 2
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC publication day: rows arriving a day or more late, before
    publication, and the longest delay."""
    return quality.late_arrival_report(read_table(spark, data_dir, ARTICLES))


LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', published_at) AS DATE) AS day,
                  epoch_us(ingested_at) - epoch_us(published_at) AS delay
           FROM news_articles WHERE published_at IS NOT NULL)
SELECT day, count(*)::BIGINT AS n_rows,
       (count(*) FILTER (WHERE delay >= 86400000000))::BIGINT AS late_rows,
       (count(*) FILTER (WHERE delay < 0))::BIGINT AS early_rows,
       CAST(trunc(max(delay) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM r GROUP BY day
"""


def validate_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows to clean and quarantine tables; return every row's check result."""
    rows = read_table(spark, data_dir, ARTICLES)
    work = new_work_dir(spark, "validate-articles")
    route_articles(rows, f"{work}/clean", f"{work}/quarantine")
    return quality.validate_articles(rows).select("article_id", "ingested_at", "valid", "reason")


VALIDATE_ARTICLES_SQL = """
WITH r AS (
  SELECT article_id, ingested_at,
         CASE WHEN description IS NULL THEN 'null_text'
              WHEN NOT regexp_matches(description, '[A-Za-z0-9]') THEN 'no_tokens'
              WHEN split IS NULL OR split NOT IN ('train', 'test') THEN 'bad_split'
              WHEN label IS NULL OR label NOT IN (1, 2, 3, 4) THEN 'bad_label'
         END AS reason
  FROM news_articles)
SELECT article_id, ingested_at, reason IS NULL AS valid, reason FROM r
"""


def corrected_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections into a stored current-articles table and return
    it. Corrections of unknown articles are written to a table beside it."""
    rows = read_table(spark, data_dir, ARTICLES)
    feed = read_table(spark, data_dir, CORRECTIONS)
    work = new_work_dir(spark, "current-articles")
    store = CurrentArticleStore(spark, f"{work}/articles")
    store.initialize(rows)
    store.apply(feed)
    report_unknown(feed, rows, f"{work}/unknown-corrections")
    return store.read()


# Current articles in DuckDB: corrections ordered per article by revision,
# the latest non-NULL value of each field winning, any delete removing.
_CURRENT_SQL = f"""{_LATEST_SQL},
c AS (SELECT DISTINCT * FROM article_corrections),
dels AS (SELECT DISTINCT article_id FROM c WHERE op = 'delete'),
upd AS (
  SELECT article_id,
         first(title ORDER BY revised_at DESC, correction_id DESC)
           FILTER (WHERE op = 'update' AND title IS NOT NULL) AS new_title,
         first(description ORDER BY revised_at DESC, correction_id DESC)
           FILTER (WHERE op = 'update' AND description IS NOT NULL) AS new_description,
         first(label ORDER BY revised_at DESC, correction_id DESC)
           FILTER (WHERE op = 'update' AND label IS NOT NULL) AS new_label,
         max(revised_at) FILTER (WHERE op = 'update') AS last_revised_at
  FROM c GROUP BY article_id),
cur AS (
  SELECT b.article_id, b.split, coalesce(u.new_label, b.label) AS label,
         coalesce(u.new_title, b.title) AS title, coalesce(u.new_description, b.description) AS description,
         b.source, b.published_at, b.ingested_at, u.last_revised_at
  FROM latest b LEFT JOIN upd u USING (article_id)
  WHERE b.article_id NOT IN (SELECT article_id FROM dels))"""

CORRECTED_ARTICLES_SQL = f"""
WITH {_CURRENT_SQL}
SELECT * FROM cur
"""


def corrected_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over current articles: one delivery each, corrected,
    deleted ones left out."""
    # Only the key, arrival time and text are read: max_by keeps whole rows,
    # so pruning has to happen before the latest delivery is picked.
    rows = read_table(spark, data_dir, ARTICLES).select("article_id", "ingested_at", TEXT)
    current = current_articles(rows, read_table(spark, data_dir, CORRECTIONS))
    return counts.word_counts(current.select(TEXT), TEXT)


CORRECTED_WORD_COUNTS_SQL = f"""
WITH {_CURRENT_SQL}
SELECT word, count(*)::BIGINT AS word_count
FROM (SELECT unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM cur)
GROUP BY word
"""
