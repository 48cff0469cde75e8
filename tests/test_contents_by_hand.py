"""Counts of small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lexitally.functions.payload import is_json_object, parse_payload
from lexitally.jobs import articles, counts, reports
from lexitally.operators.counts import row_count, word_counts, word_frequencies
from lexitally.operators.naive_bayes import train_weights


def texts(spark, *rows):
    return spark.createDataFrame([(r,) for r in rows], "description string")


def test_row_count_takes_every_row(spark):
    count = lambda *rows: [tuple(r) for r in row_count(texts(spark, *rows)).collect()]
    assert count("a b", "a b", None, "", "?!") == [(5,)]
    assert count() == [(0,)]


def test_word_counts_and_shares(spark):
    rows = texts(spark, "the The the", "the-end", None, "")
    assert {r["word"]: r["word_count"] for r in word_counts(rows).collect()} == {"the": 3, "The": 1, "end": 1}
    assert {r["word"]: r["share"] for r in word_frequencies(rows).collect()} == {"the": 0.6, "The": 0.2, "end": 0.2}


def test_labels_without_rows_have_no_chance(spark):
    train = spark.createDataFrame([(1, "a b"), (1, "a"), (2, "a"), (9, "z")], "label int, description string")
    found = {(r["label"], r["word"]): (r["word_count"], r["log_prob"], r["log_prior"]) for r in train_weights(train).collect()}
    assert found[1, "a"] == (2, math.log(3 / 5), math.log(2 / 3)) and found[2, "b"] == (0, math.log(1 / 3), math.log(1 / 3))
    assert found[3, "a"] == found[4, "b"] == (0, math.log(1 / 2), -math.inf) and len(found) == 8


def test_text_after_a_payload_makes_it_invalid(spark):
    # Made-up payloads that try to close the list in which they are parsed.
    rows = ['{"label": 1}', '{"label":1}, "end of payload"]', '{"label":1}, "x"', '{"label":1}]', "[1]", "", None]
    df = spark.createDataFrame(list(enumerate(rows)), "n int, payload string").withColumn("parsed", parse_payload("payload"))
    assert [r["n"] for r in df.where(is_json_object("parsed")).orderBy("n").select(F.col("n")).collect()] == [0]


FIRST, SECOND = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
# What each job returns for the articles below: one delivered twice with
# another text, one on the next day, and one without any content.
RESULTS = {
    counts.word_counts_by_split: {("train", "oil", 3), ("train", "price", 2), ("test", "cup", 1), ("test", "final", 1), ("test", "price", 1)},
    counts.word_counts_by_label: {(1, "oil", 3), (1, "price", 2), (2, "cup", 1), (2, "final", 1), (2, "price", 1)},
    counts.word_counts_by_source: {("A", "oil", 3), ("A", "price", 2), ("B", "cup", 1), ("B", "final", 1), ("B", "price", 1)},
    counts.daily_word_counts: {(FIRST, "oil", 3), (FIRST, "price", 2), (SECOND, "cup", 1), (SECOND, "final", 1), (SECOND, "price", 1)},
    counts.top_words_by_label: {(1, 1, "oil", 3), (1, 2, "price", 2), (2, 1, "cup", 1), (2, 2, "final", 1), (2, 3, "price", 1)},
    counts.title_word_counts: {("Oil", 2), ("up", 2), ("Cup", 1), ("price", 1)},
    counts.headline_and_body_word_counts: {
        ("Oil", 2, 0, 2), ("up", 2, 0, 2), ("Cup", 1, 0, 1), ("price", 1, 3, 4), ("oil", 0, 3, 3), ("cup", 0, 1, 1), ("final", 0, 1, 1)},
    counts.token_count_summary: {(1, 2, 5, 2, 3, 2.5), (2, 1, 3, 3, 3, 3.0), (None, 1, 0, 0, 0, 0.0)},
    counts.held_out_oov_words: {("cup", 1), ("final", 1)},
    articles.unique_article_word_counts: {("oil", 1, 1), ("price", 2, 2), ("cup", 1, 1), ("final", 1, 1)},
    articles.article_term_counts: {(1, "oil", 1), (1, "price", 1), (2, "cup", 1), (2, "final", 1), (2, "price", 1)},
    articles.article_vocabulary_size: {(1, 2, 2), (2, 3, 3), (3, 0, 0)},
    counts.label_class_balance: {("train", 1, 2, 1, 1.0), ("test", 2, 1, 1, 0.5), ("test", None, 1, 1, 0.5)},
    reports.vocabulary_growth: {(SECOND, 6, 4, 4, 4), (dt.date(2024, 3, 3), 2, 2, 0, 4)},
}


@pytest.fixture(scope="module")
def few_articles(spark, tmp_path_factory):
    at = lambda day, hour, minute=0: dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)
    rows = [
        (1, "train", 1, "Oil up", "oil oil price", "A", at(1, 23, 50), at(2, 5)),
        (1, "train", 1, "Oil up", "oil, price", "A", at(1, 23, 50), at(3, 5)),
        (2, "test", 2, "Cup price", "cup-final price", "B", at(2, 0, 10), at(2, 5)),
        (3, "test", None, None, None, None, None, at(2, 5)),
    ]
    folder = str(tmp_path_factory.mktemp("few-articles"))
    columns = "article_id long, split string, label int, title string, description string, source string, published_at timestamp, ingested_at timestamp"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/news_articles.parquet")
    return folder


@pytest.mark.parametrize("job", RESULTS, ids=lambda job: job.__name__)
def test_jobs_over_a_few_articles(spark, few_articles, job):
    found = [tuple(row) for row in job(spark, few_articles).collect()]
    assert set(found) == RESULTS[job] and len(found) == len(RESULTS[job])
