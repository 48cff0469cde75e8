"""Jobs over single rows: the corpus scan and the row-level text operators.

Each job has, beside it, a DuckDB query stating what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs.common import ARTICLES, TEXT, articles
from lexitally.operators import tokens
from lexitally.sources.corpus import read_corpus, read_table


def corpus_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``test`` split of the ``news`` dataset, every column."""
    return read_corpus(spark, data_dir, "news", "test")


CORPUS_SCAN_SQL = """
SELECT * FROM news_articles WHERE split = 'test'
"""


def select_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles served as a corpus: ``(article_id, description)``."""
    return tokens.select_text(read_table(spark, data_dir, ARTICLES), "title", ["article_id"])


SELECT_TEXT_SQL = """
SELECT article_id, title AS description FROM news_articles
"""


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its article key."""
    return tokens.explode_tokens(articles(spark, data_dir, "article_id", TEXT), TEXT, ["article_id"])


EXPLODE_TOKENS_SQL = """
SELECT article_id, unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word
FROM news_articles
"""


def contains_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each article's description holds the token ``the``."""
    return tokens.flag_word(read_table(spark, data_dir, ARTICLES), "the", TEXT, ["article_id"])


CONTAINS_WORD_SQL = """
SELECT article_id,
       coalesce(list_contains(regexp_extract_all(description, '[A-Za-z0-9]+'), 'the'), false) AS has_word
FROM news_articles
"""


def scrub_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions with every non-ASCII-alphanumeric, non-space character
    replaced by a space."""
    return tokens.scrubbed(read_table(spark, data_dir, ARTICLES), TEXT, ["article_id"])


SCRUB_TEXT_SQL = """
SELECT article_id, regexp_replace(description, '[^A-Za-z0-9 \\x09-\\x0D]', ' ', 'g') AS clean_text
FROM news_articles
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each description's ordered token list."""
    return tokens.tokenized(read_table(spark, data_dir, ARTICLES), TEXT, ["article_id"])


TOKENIZE_SQL = """
SELECT article_id, regexp_extract_all(description, '[A-Za-z0-9]+') AS tokens FROM news_articles
"""


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each description's token count."""
    return tokens.with_token_count(read_table(spark, data_dir, ARTICLES), TEXT, ["article_id"])


TOKEN_COUNT_SQL = """
SELECT article_id, coalesce(len(regexp_extract_all(description, '[A-Za-z0-9]+')), 0)::BIGINT AS n_tokens
FROM news_articles
"""
