"""Sketch estimates within their error bounds, and naive Bayes laws."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexitally.jobs import approx as approx_jobs
from lexitally.jobs import model as model_jobs
from lexitally.operators import naive_bayes
from lexitally.sources.corpus import read_table


@pytest.fixture(scope="module")
def exact(spark, sf001):
    """Exact per-label token lists, computed in Python from the table."""
    import re

    rows = read_table(spark, sf001, "news_articles").select("label", "split", "description").collect()
    return [(r["label"], r["split"], re.findall(r"[A-Za-z0-9]+", r["description"] or "")) for r in rows]


def test_approx_distinct_words_within_five_percent(spark, sf001, exact):
    truth = len({w for _, _, toks in exact for w in toks})
    est = approx_jobs.approx_distinct_words(spark, sf001).first()["distinct_words"]
    assert abs(est - truth) <= 0.05 * truth
    by_label = {r["label"]: r["distinct_words"] for r in approx_jobs.approx_distinct_words_by_label(spark, sf001).collect()}
    for label in {lab for lab, _, _ in exact}:
        t = len({w for lab, _, toks in exact if lab == label for w in toks})
        assert abs(by_label[label] - t) <= 0.05 * t


def test_approx_top_words_within_bounds(spark, sf001, exact):
    counts = Counter(w for _, _, toks in exact for w in toks)
    n = sum(counts.values())
    e = 0.001 * n
    c = sorted(counts.values(), reverse=True)[19]
    got = approx_jobs.approx_top_words(spark, sf001).collect()
    assert len(got) == 20 and len({r["word"] for r in got}) == 20
    for r in got:
        assert abs(r["est_count"] - counts[r["word"]]) <= e
        assert counts[r["word"]] >= c - 2 * e
    listed = {r["word"] for r in got}
    assert all(w in listed for w, k in counts.items() if k > c + 2 * e)


def test_approx_percentiles_rank_error(spark, sf001, exact):
    got = {r["label"]: r for r in approx_jobs.approx_token_count_percentiles(spark, sf001).collect()}
    for label in {lab for lab, _, _ in exact}:
        lengths = sorted(len(toks) for lab, _, toks in exact if lab == label)
        n = len(lengths)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[label][col]
            ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)
        assert got[label]["p50"] <= got[label]["p90"] <= got[label]["p99"]


def test_weights_are_distributions(spark, sf001):
    w = model_jobs.label_word_weights(spark, sf001)
    sums = {r["label"]: r["s"] for r in w.groupBy("label").agg(F.sum(F.exp("log_prob")).alias("s")).collect()}
    assert sorted(sums) == [1, 2, 3, 4]
    assert all(abs(s - 1) < 1e-9 for s in sums.values())
    priors = {r["label"]: r["p"] for r in w.groupBy("label").agg(F.first("log_prior").alias("p")).collect()}
    assert abs(sum(math.exp(p) for p in priors.values()) - 1) < 1e-9


def test_prediction_brute_force(spark):
    # Made-up training and test texts for the test.
    train = spark.createDataFrame(
        [(1, "train", "goal match goal"), (2, "train", "stock market"), (2, "train", "market shares"),
         (3, "train", "chip code"), (4, "train", "vote law")],
        "label int, split string, description string",
    )
    weights = naive_bayes.train_weights(train).cache()
    docs = spark.createDataFrame(
        [(10, 1, "goal goal market"), (11, 2, "market"), (12, None, None), (13, 3, "unknown words"), (13, 3, "unknown words")],
        "article_id long, label int, description string",
    )
    got = sorted(tuple(r) for r in naive_bayes.score_predictions(naive_bayes.predict(weights, docs)).collect())
    table = {(r["label"], r["word"]): r["log_prob"] for r in weights.collect()}
    prior = {r["label"]: r["log_prior"] for r in weights.collect()}

    def best(text):
        words = (text or "").split()
        scores = {l: prior[l] + sum(table.get((l, w), 0.0) for w in words if (l, w) in table) for l in (1, 2, 3, 4)}
        top = max(scores.values())
        return min(l for l, s in scores.items() if s >= top - abs(top) * 1e-9)

    expected = sorted(
        (aid, lab, best(t), best(t) == lab if lab is not None else False)
        for aid, lab, t in [(10, 1, "goal goal market"), (11, 2, "market"), (12, None, None),
                            (13, 3, "unknown words"), (13, 3, "unknown words")]
    )
    assert got == expected
