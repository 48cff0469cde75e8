"""Words and phrases that stand out, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from lexitally import jobs
from lexitally.operators import associations, sizing
from lexitally.sources import storage

DAY = dt.datetime(2024, 5, 8, 12, tzinfo=dt.timezone.utc)


def test_trending_words_compare_a_day_with_the_week_before(spark):
    rows = [("a b", DAY - dt.timedelta(days=7)), ("a a b z", DAY), ("b", DAY - dt.timedelta(days=8)), ("lost", None), (None, DAY)]
    got = associations.trending_words(spark.createDataFrame(rows, "description string, published_at timestamp")).collect()
    # The day before the week's first has nothing before it; b is used less.
    last = [tuple(r)[1:] for r in got if r["day"] == DAY.date()]
    assert last == [(1, "z", 1, 0.0, 1.0)]
    assert [tuple(r)[1:4] for r in got if r["day"] == DAY.date() - dt.timedelta(days=7)] == [(1, "a", 1)]


def test_keywords_of_the_latest_delivery(spark):
    rows = [(1, DAY, "a a b"), (1, DAY - dt.timedelta(days=1), "old"), (2, DAY, "b"), (3, DAY, None)]
    articles = spark.createDataFrame(rows, "article_id long, ingested_at timestamp, description string")
    got = {(r["article_id"], r["rank"]): (r["word"], r["term_count"], r["score"]) for r in associations.article_keywords(articles).collect()}
    assert got == {
        (1, 1): ("a", 2, pytest.approx(2 * math.log(2))), (1, 2): ("b", 1, pytest.approx(math.log(4 / 3))),
        (2, 1): ("b", 1, pytest.approx(math.log(4 / 3))),
    }


def test_a_task_ranks_a_limited_number_of_words(spark, monkeypatch):
    monkeypatch.setattr(associations, "RANKED_ROWS", 10)
    articles = spark.range(50).selectExpr("id AS article_id", "timestamp'2024-05-08' AS ingested_at", "concat('w', id, ' the x') AS description")
    found = associations.article_keywords(articles, k=1)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["article_id"], r["word"]) for r in found.collect()) == [(i, f"w{i}") for i in range(50)]


@pytest.mark.parametrize("max_targets", [1, 10_000])
def test_related_words_share_rows_beyond_chance(spark, monkeypatch, max_targets):
    monkeypatch.setattr(associations, "MAX_TARGETS", max_targets)
    rows = spark.createDataFrame([("oil price price",), ("oil price",), ("Oil x",), (None,)], "description string")
    got = associations.related_words(rows, ["oil", "absent", None, ""]).collect()
    assert [tuple(r) for r in got] == [("oil", 1, "price", 2, 1.0, pytest.approx(1 / math.sqrt(2)))]


def test_related_words_job_takes_long_target_lists(spark, sf0001, monkeypatch):
    whole = sorted(map(tuple, jobs.target_related_words(spark, sf0001).collect()))
    monkeypatch.setattr(associations, "MAX_TARGETS", 2)
    assert sorted(map(tuple, jobs.target_related_words(spark, sf0001).collect())) == whole
    assert len({row[0] for row in whole}) > 2


@pytest.mark.parametrize("common_words", [1, 4, 3_000])
@pytest.mark.parametrize("frequent_keys", [1, 100_000])
def test_phrases_stay_within_a_text(spark, monkeypatch, frequent_keys, common_words):
    monkeypatch.setattr(sizing, "FREQUENT_KEYS", frequent_keys)
    monkeypatch.setattr(associations, "COMMON_WORDS", common_words)
    rows = spark.createDataFrame([("a b, a b",), ("b c",), ("c",), (None,), ("",)], "description string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in associations.phrase_counts(rows).collect()}
    assert got == {("a", "b"): (2, 2.0), ("b", "a"): (1, 2.0), ("b", "c"): (1, 2.0)}


def test_rare_phrases_are_held_only_in_parts_of_limited_size(spark, monkeypatch):
    plans = {}

    def stored(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return storage.stored(df, name)

    monkeypatch.setattr(associations, "stored", stored)
    monkeypatch.setattr(associations, "COUNTED_ROWS", 10)
    monkeypatch.setattr(associations, "COMMON_WORDS", 4)
    rows = spark.range(50).selectExpr("concat('the the w', id) AS description")
    got = {(r[0], r[1]): r[2] for r in associations.phrase_counts(rows).collect()}
    assert got == {("the", "the"): 50} | {("the", f"w{i}"): 1 for i in range(50)}
    before_shuffle = plans["phrases"].partition("hashpartitioning(phrase")[2].partition(", 16), REPARTITION_BY_NUM")
    assert before_shuffle[1] and "Aggregate" not in before_shuffle[2]


def test_tables_without_rows(spark):
    schema = "article_id long, ingested_at timestamp, published_at timestamp, description string"
    articles = spark.createDataFrame([], schema)
    for result in (
        associations.trending_words(articles), associations.article_keywords(articles),
        associations.related_words(articles, []), associations.phrase_counts(articles),
    ):
        assert result.count() == 0
