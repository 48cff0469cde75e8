"""Jobs that find words and phrases standing out in the news.

Each job has, beside it, a DuckDB query stating its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexitally.jobs.common import ARTICLES, TEXT, articles
from lexitally.operators import associations
from lexitally.sources.corpus import read_table
from lexitally.sources.targets import read_target_list


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC publication day, the 20 words whose use rose most against the
    week before."""
    return associations.trending_words(articles(spark, data_dir, "published_at", TEXT), TEXT)


TRENDING_WORDS_SQL = """
WITH t AS (SELECT CAST(timezone('UTC', published_at) AS DATE) AS day,
                  unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word
           FROM news_articles WHERE published_at IS NOT NULL),
c AS (SELECT day, word, count(*)::BIGINT AS n FROM t GROUP BY day, word),
d AS (SELECT day, sum(n)::BIGINT AS tokens FROM c GROUP BY day),
before AS (SELECT a.day, a.tokens, sum(b.tokens)::BIGINT AS tokens_before
           FROM d a JOIN d b ON b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY a.day, a.tokens),
earlier AS (SELECT a.day, a.word, sum(b.n)::BIGINT AS n
            FROM c a JOIN c b ON a.word = b.word AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY a.day, a.word),
e AS (SELECT c.day, c.word, c.n AS word_count,
             (coalesce(earlier.n, 0) * tokens)::DOUBLE / tokens_before AS expected_count
      FROM c JOIN before USING (day) LEFT JOIN earlier ON earlier.day = c.day AND earlier.word = c.word),
s AS (SELECT *, (word_count - expected_count) / sqrt(word_count) AS score FROM e WHERE word_count > expected_count),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY round(ln(score) * 1e10) DESC, word)::INT AS rank FROM s)
SELECT day, rank, word, word_count, expected_count, score FROM r WHERE rank <= 20
"""


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 words that characterize each article best."""
    return associations.article_keywords(read_table(spark, data_dir, ARTICLES), TEXT)


ARTICLE_KEYWORDS_SQL = """
WITH latest AS (SELECT * FROM news_articles
                QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ingested_at DESC) = 1),
t AS (SELECT article_id, unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM latest),
c AS (SELECT article_id, word, count(*)::BIGINT AS term_count FROM t GROUP BY article_id, word),
h AS (SELECT word, count(*) AS holders FROM c GROUP BY word),
s AS (SELECT c.*, term_count * ln(((SELECT count(*) FROM latest) + 1)::DOUBLE / (holders + 1)) AS score
      FROM c JOIN h USING (word)),
r AS (SELECT *, row_number() OVER (
        PARTITION BY article_id
        ORDER BY CASE WHEN score > 0 THEN round(ln(score) * 1e10) END DESC NULLS LAST, word)::INT AS rank FROM s)
SELECT article_id, rank, word, term_count, score FROM r WHERE rank <= 10
"""


def target_related_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ``news`` target, the 20 words that share articles with it most
    beyond chance."""
    return associations.related_words(articles(spark, data_dir, TEXT), read_target_list(spark, data_dir, "news"), TEXT)


TARGET_RELATED_WORDS_SQL = """
WITH a AS (SELECT row_number() OVER () AS id, list_distinct(regexp_extract_all(description, '[A-Za-z0-9]+')) AS words
           FROM news_articles),
w AS (SELECT id, unnest(words) AS word FROM a),
h AS (SELECT word, count(*) AS n FROM w GROUP BY word),
t AS (SELECT DISTINCT word AS target FROM word_targets WHERE list_name = 'news'),
c AS (SELECT target, o.word, count(*)::BIGINT AS rows_together
      FROM t JOIN w ON w.word = target JOIN w o ON o.id = w.id AND o.word <> target GROUP BY target, o.word),
e AS (SELECT c.*, (ht.n * hw.n)::DOUBLE / (SELECT count(*) FROM a) AS expected_rows
      FROM c JOIN h ht ON ht.word = target JOIN h hw ON hw.word = c.word),
s AS (SELECT *, (rows_together - expected_rows) / sqrt(rows_together) AS score FROM e WHERE rows_together > expected_rows),
r AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY round(ln(score) * 1e10) DESC, word)::INT AS rank FROM s)
SELECT target, rank, word, rows_together, expected_rows, score FROM r WHERE rank <= 20
"""


def phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two-word phrase with its occurrences and how far they exceed
    chance."""
    return associations.phrase_counts(articles(spark, data_dir, TEXT), TEXT)


PHRASE_COUNTS_SQL = """
WITH a AS (SELECT regexp_extract_all(description, '[A-Za-z0-9]+') AS w FROM news_articles),
p AS (SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word FROM a WHERE len(w) > 1),
c AS (SELECT first_word, second_word, count(*)::BIGINT AS phrase_count FROM p GROUP BY ALL),
f AS (SELECT first_word, sum(phrase_count)::DOUBLE AS n FROM c GROUP BY ALL),
s AS (SELECT second_word, sum(phrase_count)::DOUBLE AS n FROM c GROUP BY ALL)
SELECT first_word, second_word, phrase_count,
       phrase_count * (SELECT sum(phrase_count) FROM c)::DOUBLE / (f.n * s.n) AS lift
FROM c JOIN f USING (first_word) JOIN s USING (second_word)
"""
