"""Topics, bursts, misspellings and phrase searches, held against plain
restatements of what they return."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexitally.functions.text import tokenize
from lexitally.operators import sizing
from lexitally.operators.bursts import word_bursts
from lexitally.operators.spelling import spelling_variants
from lexitally.plans import phrase_index
from lexitally.plans.phrase_index import search_phrases, write_phrase_index
from lexitally.plans.vocabulary_sketches import vocabulary_overlap, write_vocabulary_sketches
from lexitally.sources.storage import  new_work_dir
from lexitally.streaming.alerts import read_word_alerts, start_word_arrivals
from lexitally.streaming.sources import read_file_stream

DAY = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def plain_bursts(days: list[tuple[int, int]], articles: int) -> list[tuple[int, int, int, float]]:
    """The best of all ways to call days calm or bursting. Days hold the
    articles with the word and all articles."""
    p = sum(r for r, _ in days) / articles
    if not 0 < p < 0.5:
        return []
    worth = [r * math.log(2) + (d - r) * math.log((1 - 2 * p) / (1 - p)) for r, d in days]
    best = (0.0, 0, ())
    for chosen in itertools.product([0, 1], repeat=len(days)):
        runs = [[k for k, _ in g] for on, g in itertools.groupby(enumerate(chosen), lambda x: x[1]) if on]
        total = sum(worth[k] for run in runs for k in run) - len(runs) * math.log(len(days))
        best = max(best, (total, -sum(chosen), tuple(map(tuple, runs))), key=lambda b: (round(b[0], 9), b[1]))
    return [(run[0], run[-1], sum(days[k][0] for k in run), sum(worth[k] for k in run)) for run in best[2]]


def test_bursts_equal_an_exhaustive_search(spark):
    rng = random.Random(4)
    sizes = [rng.randint(3, 9) for _ in range(11)]
    words = {f"w{i}": [min(d, max(0, rng.choice([-3, -1, 0, 1, 4, 9]))) for d in sizes] for i in range(40)}
    rows = [
        # Every third calendar day has no articles at all.
        (DAY + dt.timedelta(days=day + day // 2), " ".join(w for w, r in words.items() if k < r[day]))
        for day, size in enumerate(sizes) for k in range(size)
    ]
    rows += [(None, "w1 w2")]
    got = {}
    for r in word_bursts(spark.createDataFrame(rows, "published_at timestamp, description string")).collect():
        place = lambda date: next(k for k in range(11) if (DAY + dt.timedelta(days=k + k // 2)).date() == date)
        got.setdefault(r["word"], []).append((place(r["first_day"]), place(r["last_day"]), r["article_count"], pytest.approx(r["strength"])))
    want = {w: found for w, r in words.items() if (found := plain_bursts(list(zip(r, sizes)), sum(sizes)))}
    assert {w: sorted(f, key=lambda x: x[0]) for w, f in got.items()} == want
    assert len(want) > 8 and max(map(len, want.values())) > 1
    assert word_bursts(spark.createDataFrame([], "published_at timestamp, description string")).count() == 0


def test_misspellings_of_short_and_long_words(spark):
    long = "abcdefghijklmnopqrstuvwxyz"
    words = {
        "minister": 40, "Minster": 2, "ministers": 3, "minister5": 1, "mini": 1, "sinistre": 1, "sinister": 40,
        # Two edits of words around the length at which the index changes.
        **{long[:n]: 10 for n in (18, 20, 22, 26)}, "xabcdefghijklmnopqrstuvwxy": 1, "bcdefghijklmnopqrstu": 1, "abcdefghijklmnopqRxx": 1,
    }
    rows = spark.createDataFrame([(" ".join([w] * n),) for w, n in words.items()] + [(None,)], "description string")
    got = {r["word"]: (r["word_count"], r["suggestion"], r["distance"]) for r in spelling_variants(rows).collect()}
    assert got == {
        "minster": (2, "minister", 1), "ministers": (3, "minister", 1), "sinistre": (1, "sinister", 2),
        "xabcdefghijklmnopqrstuvwxy": (1, long, 2), "bcdefghijklmnopqrstu": (1, long[:20], 2), "abcdefghijklmnopqrxx": (1, long[:18], 2),
    }


@pytest.mark.parametrize("named_words", [0, 20_000])
def test_phrases_are_found_from_the_index_alone(spark, monkeypatch, named_words):
    monkeypatch.setattr(phrase_index, "NAMED_WORDS", named_words)
    texts = [(1, "The U.S. vice-president, the the the"), (2, "U S"), (3, "S U"), (4, None), (5, "")]
    path = f"{new_work_dir(spark, 'test-index')}/places"
    write_phrase_index(spark.createDataFrame(texts, "article_id long, description string"), path)
    wanted = [(1, "U.S."), (2, " the  the"), (3, "vice president the"), (4, "president vice"), (5, None), (6, "?"), (7, "the"), (8, "The")]
    found = search_phrases(spark, path, spark.createDataFrame(wanted, "entry int, word string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, 2), (1, 2, 1, 1), (2, 1, 2, 6), (3, 1, 1, 4), (7, 1, 3, 6), (8, 1, 1, 1)]


def test_every_file_of_the_index_is_sorted_and_has_articles_of_its_own(spark, scratch):
    articles = spark.range(60).selectExpr("id AS article_id", "concat('w', id, ' the the') AS description").repartition(3)
    write_phrase_index(articles, f"{scratch}/places")
    words = F.collect_list("word").alias("words")
    files = spark.read.parquet(f"{scratch}/places").groupBy(F.input_file_name().alias("file")).agg(words).collect()
    assert len(files) == 3 and all(f["words"] == sorted(f["words"]) and "the" in f["words"] for f in files)


def test_shared_vocabulary_of_any_period(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    rows = [("a", day(0), "x y"), ("a", day(1), "z z"), ("b", day(0), "y Y"), ("b", day(2), "x"), ("B", day(1), "q"), (None, day(1), "x"), ("c", day(0), None)]
    path = f"{new_work_dir(spark, 'test-sketches')}/days"
    for part in (rows[:3], rows[3:]):
        write_vocabulary_sketches(spark.createDataFrame(part, "source string, ingested_at timestamp, description string"), path)
    found = lambda *period: sorted(map(tuple, vocabulary_overlap(spark, path, *period).collect()))
    assert found() == [("B", "a", 1, 3, 0.0), ("B", "b", 1, 3, 0.0), ("a", "b", 3, 3, 0.5)]
    assert found(None, day(0).date()) == [("a", "b", 2, 2, pytest.approx(1 / 3))]
    assert found(day(2).date()) == []


def plain_alignment(articles, rounds):
    pairs = [(re.findall("[a-z0-9]+", t.lower()), re.findall("[a-z0-9]+", d.lower())) for t, d in articles if t and d]
    p = {(h, w): 1.0 for title, text in pairs for h in title for w in text}
    for _ in range(rounds):
        got, whole = dict.fromkeys(p, 0.0), {}
        for title, text in pairs:
            for h in title:
                all_words = sum(p[h, w] for w in text)
                for w in text:
                    got[h, w] += p[h, w] / all_words
        for (_, w), value in got.items():
            whole[w] = whole.get(w, 0.0) + value
        p = {(h, w): value / whole[w] for (h, w), value in got.items()}
    return p


def test_alerts_are_the_same_for_any_batches_and_restarts(spark, scratch):
    # Made-up arrivals: "storm" is silent for a month, then comes up three times in two days.
    at = lambda days, hours=0: DAY + dt.timedelta(days=days, hours=hours)
    rows = [
        (1, at(0), "calm storm"), (2, at(31), "storm storm"), (3, at(32), "storm"), (4, at(33), "the storm"), (5, at(33, 1), "storm"),
        (4, at(64), "storm"), (6, at(70), "late"), (7, at(70), "late"), (7, at(71), "late"), (8, at(20), "early"), (9, at(20), "early"), (10, at(20), "early"),
        (11, at(100), None),
    ]
    schema = "article_id long, ingested_at timestamp, description string"
    want = [("storm", at(31).replace(tzinfo=None), 3)]
    for name, batches in (("one", [rows]), ("many", [rows[7:], rows[3:7], rows[:3]])):
        landing, store, checkpoint = (f"{scratch}/{name}/{part}" for part in ("landing", "store", "checkpoint"))
        for batch in batches:
            spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(landing)
            # Each start goes on from the checkpoint of the one before.
            start_word_arrivals(read_file_stream(spark, landing, schema), store, checkpoint).awaitTermination()
        assert [tuple(r) for r in read_word_alerts(spark, store).collect()] == want


def plain_alerts(rows, silent_days, within_hours, articles):
    first, arrivals = {}, {}
    for key, at, text in sorted(rows, key=lambda r: r[1]):
        first.setdefault(key, (at, text))
    for at, text in first.values():
        for word in set((text or "").split()):
            arrivals.setdefault(word, []).append(at)
    silence, begun, found = dt.timedelta(days=silent_days), min(r[1] for r in rows), []
    for word, times in arrivals.items():
        for at in sorted(set(times)):
            n = sum(at <= t <= at + dt.timedelta(hours=within_hours) for t in times)
            if n >= articles and at >= begun + silence and not any(at - silence <= t < at for t in times):
                found.append((word, at.replace(tzinfo=None), n))
    return sorted(found)


@pytest.mark.parametrize("silent_days, within_hours, frequent_keys", [(3, 48, 1), (1, 80, 25), (7, 12, 100_000)])
def test_alerts_equal_a_plain_loop_and_move_articles_once(spark, scratch, monkeypatch, silent_days, within_hours, frequent_keys):
    monkeypatch.setattr(sizing, "FREQUENT_KEYS", frequent_keys)
    # Made-up arrivals every few hours, some of them twice, so that many are just as far apart as the limits.
    rng = random.Random(silent_days)
    pick = lambda: " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(0, 3)))
    rows = [(i, DAY + dt.timedelta(hours=12 * rng.randrange(160)), pick() if i % 9 else None) for i in range(150)]
    rows += [(key, at + dt.timedelta(hours=12 * rng.randrange(1, 40)), "late") for key, at, _ in rows[:40]]
    schema = "article_id long, ingested_at timestamp, description string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/landing")
    stream = read_file_stream(spark, f"{scratch}/landing", schema, max_files_per_trigger=1)
    start_word_arrivals(stream, f"{scratch}/store", f"{scratch}/checkpoint").awaitTermination()
    alerts = read_word_alerts(spark, f"{scratch}/store", silent_days, within_hours, 2)
    want = plain_alerts(rows, silent_days, within_hours, 2)
    assert sorted(map(tuple, alerts.collect())) == want and len(want) > 3
    # The articles' words were moved once, when the first arrivals were stored.
    assert "min_by" not in alerts._jdf.queryExecution().executedPlan().toString()
