"""Physical-plan properties that matter at scale.

Plans are read from ``explain`` output: column pruning in the scan's
``ReadSchema``, pushed filters, partial aggregation before each exchange,
the broadcast of the size-checked target list, the partial top-k before
the exchange of per-group rankings, and no Python evaluation anywhere.
"""

from __future__ import annotations

import re

import pytest

from lexitally.jobs import articles, counts
from lexitally.jobs.common import ARTICLES
from lexitally.operators import targets
from lexitally.operators.counts import word_counts
from lexitally.sources.corpus import read_table
from lexitally.sources.targets import read_target_list


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def no_python(plan: str) -> bool:
    return not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)


def test_word_counts_prunes_columns_and_aggregates_partially(spark, sf001):
    plan = plan_of(counts.word_counts(spark, sf001))
    assert "ReadSchema: struct<description:string>" in plan
    assert "partial_count" in plan
    assert no_python(plan)


def test_target_counts_scan_once_and_broadcast_targets(spark, sf001):
    wanted = read_target_list(spark, sf001, "edge")
    df = targets.target_counts(read_table(spark, sf001, ARTICLES).select("description"), wanted)
    plan = plan_of(df)
    assert plan.count("news_articles.parquet") == 1
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert no_python(plan)


def test_split_filter_is_pushed_into_the_scan(spark, sf001):
    from lexitally.sources.corpus import read_corpus

    plan = plan_of(word_counts(read_corpus(spark, sf001, "news", "test").select("description")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(split,test\)", plan)


def test_per_label_top_words_limit_before_exchange(spark, sf001):
    df = counts.top_words_by_label(spark, sf001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_latest_delivery_is_an_aggregate_not_a_window(spark, sf001):
    plan = plan_of(articles.article_vocabulary_size(spark, sf001))
    assert "max_by" in plan and "Window" not in plan
    # Only the counts are shuffled, not the texts.
    assert re.search(r"partial_max_by\([^\n]*n_tokens", plan) and not re.search(r"partial_max_by\([^\n]*description", plan)


@pytest.mark.parametrize("job", [counts.top_words, counts.word_frequencies, counts.word_counts_by_source])
def test_no_python_in_hot_paths(spark, sf001, job):
    assert no_python(plan_of(job(spark, sf001)))
