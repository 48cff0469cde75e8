"""The naive Bayes news classifier: training and scoring jobs.

Each job has, beside it, a DuckDB query stating what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.jobs.common import ARTICLES, TEXT, articles
from lexitally.operators import naive_bayes
from lexitally.sources.corpus import read_table, spread
from lexitally.sources.storage import new_work_dir


def label_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label word weights and priors from the labelled train split."""
    train = naive_bayes.training_rows(articles(spark, data_dir, "split", "label", TEXT))
    return naive_bayes.train_weights(train, TEXT)


_WEIGHTS_SQL = """
tr AS (SELECT label, description FROM news_articles WHERE split = 'train' AND label IN (1, 2, 3, 4)),
w AS (SELECT label, unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM tr),
vocab AS (SELECT DISTINCT word FROM w),
v AS (SELECT count(*) AS v FROM vocab),
labels AS (SELECT * FROM (VALUES (1), (2), (3), (4)) AS l(label)),
n AS (SELECT label, word, count(*) AS n FROM w GROUP BY label, word),
tl AS (SELECT label, count(*) AS t FROM w GROUP BY label),
rl AS (SELECT label, count(*) AS r FROM tr GROUP BY label),
total AS (SELECT count(*) AS total FROM tr),
weights AS (
  SELECT labels.label::INTEGER AS label, vocab.word, coalesce(n.n, 0)::BIGINT AS word_count,
         ln((coalesce(n.n, 0) + 1) / (coalesce(tl.t, 0) + v.v)) AS log_prob,
         coalesce(ln(rl.r / total.total), '-infinity'::DOUBLE) AS log_prior
  FROM labels CROSS JOIN vocab CROSS JOIN v CROSS JOIN total
  LEFT JOIN n ON n.label = labels.label AND n.word = vocab.word
  LEFT JOIN tl ON tl.label = labels.label
  LEFT JOIN rl ON rl.label = labels.label)"""

LABEL_WORD_WEIGHTS_SQL = f"""
WITH {_WEIGHTS_SQL}
SELECT * FROM weights
"""


def label_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``train``, store the model, score every ``test`` row."""
    rows = read_table(spark, data_dir, ARTICLES)
    model_path = f"{new_work_dir(spark, 'label-model')}/weights"
    train = naive_bayes.training_rows(spread(rows.select("split", "label", TEXT)))
    naive_bayes.train_weights(train, TEXT).write.parquet(model_path)
    test = rows.where(F.col("split") == "test").select("article_id", "label", TEXT)
    predicted = naive_bayes.predict(spark.read.parquet(model_path), test, TEXT)
    return naive_bayes.score_predictions(predicted)


LABEL_PREDICTIONS_SQL = f"""
WITH {_WEIGHTS_SQL},
te AS (SELECT row_number() OVER () AS rid, article_id, label, description FROM news_articles WHERE split = 'test'),
tw AS (SELECT rid, unnest(regexp_extract_all(description, '[A-Za-z0-9]+')) AS word FROM te),
s AS (SELECT tw.rid, weights.label AS l, sum(weights.log_prob) AS s
      FROM tw JOIN weights ON weights.word = tw.word GROUP BY tw.rid, weights.label),
pri AS (SELECT DISTINCT label AS l, log_prior FROM weights),
sc AS (SELECT te.rid, te.article_id, te.label, pri.l, pri.log_prior + coalesce(s.s, 0) AS score
       FROM te CROSS JOIN pri LEFT JOIN s ON s.rid = te.rid AND s.l = pri.l),
best AS (SELECT rid, max(score) AS m FROM sc GROUP BY rid),
pred AS (SELECT sc.rid, sc.article_id, sc.label,
                min(sc.l) FILTER (WHERE sc.score >= best.m - abs(best.m) * 1e-9) AS predicted
         FROM sc JOIN best USING (rid) GROUP BY sc.rid, sc.article_id, sc.label)
SELECT article_id, label, predicted::INTEGER AS predicted, coalesce(predicted = label, false) AS correct FROM pred
"""
