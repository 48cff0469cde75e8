"""Word-count jobs over the whole article table, overall and per group.

Every article row counts, repeated deliveries included. Each job has, beside
it, a DuckDB query stating what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.timefns import utc_date
from lexitally.jobs.common import ARTICLES, TEXT, articles
from lexitally.operators import counts, quality, targets, vocabulary
from lexitally.sources.corpus import read_table
from lexitally.sources.targets import read_target_list


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the article table, whatever their text holds."""
    return counts.row_count(read_table(spark, data_dir, ARTICLES))


ROW_COUNT_SQL = """
SELECT count(*)::BIGINT AS n_rows FROM news_articles
"""


def total_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens over all descriptions."""
    return counts.total_words(articles(spark, data_dir, TEXT), TEXT)


TOTAL_WORDS_SQL = """
SELECT coalesce(sum(len(regexp_extract_all(description, '[A-Za-z0-9]+'))), 0)::BIGINT AS total_words
FROM news_articles
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: occurrences of every word over all descriptions."""
    return counts.word_counts(articles(spark, data_dir, TEXT), TEXT)


WORD_COUNTS_SQL = """
SELECT word, count(*)::BIGINT AS word_count
FROM (SELECT unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM news_articles)
GROUP BY word
"""


def word_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows containing each word (document frequency)."""
    return counts.word_doc_counts(articles(spark, data_dir, TEXT), TEXT)


WORD_DOC_COUNTS_SQL = """
SELECT word, count(*)::BIGINT AS doc_count
FROM (SELECT unnest(list_distinct(regexp_extract_all(description, '[A-Za-z0-9]+'))) AS word FROM news_articles)
GROUP BY word
"""


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word's occurrences and share of all tokens."""
    return counts.word_frequencies(articles(spark, data_dir, TEXT), TEXT)


WORD_FREQUENCIES_SQL = """
WITH c AS (
  SELECT word, count(*)::BIGINT AS word_count
  FROM (SELECT unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM news_articles)
  GROUP BY word)
SELECT word, word_count, word_count / (SELECT sum(word_count) FROM c)::DOUBLE AS share FROM c
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent words, ties by word."""
    return counts.top_words(counts.word_counts(articles(spark, data_dir, TEXT), TEXT), 20)


TOP_WORDS_SQL = """
SELECT word, count(*)::BIGINT AS word_count
FROM (SELECT unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM news_articles)
GROUP BY word
ORDER BY word_count DESC, word
LIMIT 20
"""


def title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary report aimed at the titles."""
    return counts.word_counts(articles(spark, data_dir, "title"), "title")


TITLE_WORD_COUNTS_SQL = """
SELECT word, count(*)::BIGINT AS word_count
FROM (SELECT unnest(regexp_extract_all(title, '[A-Za-z0-9]+')) AS word FROM news_articles)
GROUP BY word
"""


def headline_and_body_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: title, description and combined occurrences."""
    df = articles(spark, data_dir, "title", TEXT)
    return vocabulary.multi_column_word_counts(df, ["title", TEXT], ["title_count", "description_count"])


HEADLINE_AND_BODY_WORD_COUNTS_SQL = """
WITH a AS (
  SELECT unnest(regexp_extract_all(title, '[A-Za-z0-9]+')) AS word, 1 AS t, 0 AS d FROM news_articles
  UNION ALL
  SELECT unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word, 0 AS t, 1 AS d FROM news_articles)
SELECT word, sum(t)::BIGINT AS title_count, sum(d)::BIGINT AS description_count, count(*)::BIGINT AS word_count
FROM a GROUP BY word
"""


def target_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows containing each entry of the ``edge`` target list."""
    wanted = read_target_list(spark, data_dir, "edge")
    return targets.target_counts(articles(spark, data_dir, TEXT), wanted, TEXT, "documents").select("word", "word_count")


TARGET_DOC_COUNTS_SQL = """
WITH t AS (SELECT position, word FROM word_targets WHERE list_name = 'edge'),
d AS (SELECT unnest(list_distinct(regexp_extract_all(description, '[A-Za-z0-9]+'))) AS word FROM news_articles),
c AS (SELECT word, count(*) AS n FROM d GROUP BY word)
SELECT t.word, coalesce(c.n, 0)::BIGINT AS word_count FROM t LEFT JOIN c ON c.word = t.word ORDER BY t.position
"""


def target_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of each entry of the ``edge`` target list."""
    wanted = read_target_list(spark, data_dir, "edge")
    return targets.target_counts(articles(spark, data_dir, TEXT), wanted, TEXT, "occurrences").select("word", "word_count")


TARGET_OCCURRENCES_SQL = """
WITH t AS (SELECT position, word FROM word_targets WHERE list_name = 'edge'),
d AS (SELECT unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM news_articles),
c AS (SELECT word, count(*) AS n FROM d GROUP BY word)
SELECT t.word, coalesce(c.n, 0)::BIGINT AS word_count FROM t LEFT JOIN c ON c.word = t.word ORDER BY t.position
"""


def word_counts_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word per split value."""
    return counts.word_counts(articles(spark, data_dir, "split", TEXT), TEXT, ["split"])


WORD_COUNTS_BY_SPLIT_SQL = """
SELECT split, word, count(*)::BIGINT AS word_count
FROM (SELECT split, unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM news_articles)
GROUP BY split, word
"""


def word_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word per label (null and out-of-range labels are
    groups too)."""
    return counts.word_counts(articles(spark, data_dir, "label", TEXT), TEXT, ["label"])


WORD_COUNTS_BY_LABEL_SQL = """
SELECT label, word, count(*)::BIGINT AS word_count
FROM (SELECT label, unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM news_articles)
GROUP BY label, word
"""


def word_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet; the hot outlet is absorbed by map-side partial counts."""
    return counts.word_counts(articles(spark, data_dir, "source", TEXT), TEXT, ["source"])


WORD_COUNTS_BY_SOURCE_SQL = """
SELECT source, word, count(*)::BIGINT AS word_count
FROM (SELECT source, unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM news_articles)
GROUP BY source, word
"""


def top_words_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent words of each label, ranked, ties by word."""
    by_label = counts.word_counts(articles(spark, data_dir, "label", TEXT), TEXT, ["label"])
    return counts.top_words_by(by_label, ["label"], 20)


TOP_WORDS_BY_LABEL_SQL = """
WITH c AS (
  SELECT label, word, count(*)::BIGINT AS word_count
  FROM (SELECT label, unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM news_articles)
  GROUP BY label, word),
r AS (SELECT label, word, word_count,
             row_number() OVER (PARTITION BY label ORDER BY word_count DESC, word) AS rank FROM c)
SELECT label, rank::INTEGER AS rank, word, word_count FROM r WHERE rank <= 20
"""


def target_doc_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows containing each ``news`` target per label present."""
    wanted = read_target_list(spark, data_dir, "news")
    return targets.target_counts_by(articles(spark, data_dir, "label", TEXT), wanted, ["label"], TEXT)


TARGET_DOC_COUNTS_BY_LABEL_SQL = """
WITH t AS (SELECT position, word FROM word_targets WHERE list_name = 'news'),
l AS (SELECT DISTINCT label FROM news_articles),
d AS (SELECT label, unnest(list_distinct(regexp_extract_all(description, '[A-Za-z0-9]+'))) AS word FROM news_articles),
c AS (SELECT label, word, count(*) AS n FROM d GROUP BY label, word)
SELECT l.label, t.word, coalesce(c.n, 0)::BIGINT AS word_count
FROM l CROSS JOIN t LEFT JOIN c ON c.label IS NOT DISTINCT FROM l.label AND c.word = t.word
"""


def target_occurrences_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split present and ``news`` target entry: total occurrences of the
    word in that split, the documented measure next to the document counts."""
    wanted = read_target_list(spark, data_dir, "news")
    df = articles(spark, data_dir, "split", TEXT)
    return targets.target_counts_by(df, wanted, ["split"], TEXT, measure="occurrences")


TARGET_OCCURRENCES_BY_SPLIT_SQL = """
WITH t AS (SELECT position, word FROM word_targets WHERE list_name = 'news'),
s AS (SELECT DISTINCT split FROM news_articles),
d AS (SELECT split, unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM news_articles),
c AS (SELECT split, word, count(*) AS n FROM d GROUP BY split, word)
SELECT s.split, t.word, coalesce(c.n, 0)::BIGINT AS word_count
FROM s CROSS JOIN t LEFT JOIN c ON c.split = s.split AND c.word = t.word
"""


def daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC publication day; rows without a publication time left out."""
    df = articles(spark, data_dir, "published_at", TEXT).where(F.col("published_at").isNotNull())
    return counts.word_counts(df.select(utc_date("published_at").alias("day"), TEXT), TEXT, ["day"])


DAILY_WORD_COUNTS_SQL = """
SELECT day, word, count(*)::BIGINT AS word_count
FROM (SELECT CAST(timezone('UTC', published_at) AS DATE) AS day,
             unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word
      FROM news_articles WHERE published_at IS NOT NULL)
GROUP BY day, word
"""


def target_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC publication day, rows containing each ``news`` target."""
    wanted = read_target_list(spark, data_dir, "news")
    df = articles(spark, data_dir, "published_at", TEXT).where(F.col("published_at").isNotNull())
    return targets.target_counts_by(df.select(utc_date("published_at").alias("day"), TEXT), wanted, ["day"], TEXT)


TARGET_DAILY_TREND_SQL = """
WITH t AS (SELECT position, word FROM word_targets WHERE list_name = 'news'),
r AS (SELECT CAST(timezone('UTC', published_at) AS DATE) AS day, description
      FROM news_articles WHERE published_at IS NOT NULL),
days AS (SELECT DISTINCT day FROM r),
d AS (SELECT day, unnest(list_distinct(regexp_extract_all(description, '[A-Za-z0-9]+'))) AS word FROM r),
c AS (SELECT day, word, count(*) AS n FROM d GROUP BY day, word)
SELECT days.day, t.word, coalesce(c.n, 0)::BIGINT AS word_count
FROM days CROSS JOIN t LEFT JOIN c ON c.day = days.day AND c.word = t.word
"""


def token_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: rows, token total, shortest, longest and mean description
    length in tokens."""
    return counts.token_count_summary(articles(spark, data_dir, "label", TEXT), TEXT, ["label"])


TOKEN_COUNT_SUMMARY_SQL = """
WITH r AS (SELECT label, coalesce(len(regexp_extract_all(description, '[A-Za-z0-9]+')), 0) AS n FROM news_articles)
SELECT label, count(*)::BIGINT AS n_rows, sum(n)::BIGINT AS total_tokens, min(n)::BIGINT AS min_tokens,
       max(n)::BIGINT AS max_tokens, (sum(n) / count(*))::DOUBLE AS mean_tokens
FROM r GROUP BY label
"""


def held_out_oov_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the ``test`` split that never occur in ``train``."""
    return vocabulary.out_of_vocabulary(articles(spark, data_dir, "split", TEXT), TEXT)


HELD_OUT_OOV_WORDS_SQL = """
WITH w AS (SELECT split, unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word
           FROM news_articles WHERE split IN ('train', 'test'))
SELECT word, (count(*) FILTER (WHERE split = 'test'))::BIGINT AS test_count
FROM w GROUP BY word
HAVING count(*) FILTER (WHERE split = 'train') = 0 AND count(*) FILTER (WHERE split = 'test') > 0
"""


def label_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct articles and share of the split per (split, label)."""
    return quality.label_class_balance(read_table(spark, data_dir, ARTICLES))


LABEL_CLASS_BALANCE_SQL = """
WITH g AS (SELECT split, label, count(*)::BIGINT AS n_rows, count(DISTINCT article_id)::BIGINT AS n_articles
           FROM news_articles GROUP BY split, label)
SELECT split, label, n_rows, n_articles, n_rows / sum(n_rows) OVER (PARTITION BY split) AS share FROM g
"""
