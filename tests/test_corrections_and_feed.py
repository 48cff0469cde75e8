"""Corrections merge against a brute-force replay, feed parsing, quality checks."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lexitally.operators import quality
from lexitally.plans.current_articles import CurrentArticleStore, current_articles
from lexitally.sources.feed import split_feed

ARTICLE_SCHEMA = (
    "article_id long, split string, label int, title string, description string, "
    "source string, published_at timestamp, ingested_at timestamp"
)
CORRECTION_SCHEMA = (
    "correction_id long, article_id long, revised_at timestamp, op string, title string, description string, label int"
)
T0 = dt.datetime(2024, 1, 1)


def ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def replay(articles, corrections):
    """Brute force: latest delivery per article, then corrections one by
    one in (revised_at, correction_id) order, exact repeats once."""
    base = {}
    for a in articles:
        if a[0] not in base or a[7] > base[a[0]][7]:
            base[a[0]] = a
    current = {k: dict(zip(["article_id", "split", "label", "title", "description", "source", "published_at",
                            "ingested_at"], v), last_revised_at=None) for k, v in base.items()}
    for c in sorted(set(corrections), key=lambda c: (c[2], c[0])):
        cid, aid, rev, op, title, desc, label = c
        if aid not in current:
            continue
        if op == "delete":
            del current[aid]
            continue
        row = current[aid]
        if title is not None:
            row["title"] = title
        if desc is not None:
            row["description"] = desc
        if label is not None:
            row["label"] = label
        row["last_revised_at"] = rev
    return sorted(tuple(r.values()) for r in current.values())


def random_case(seed: int):
    rng = random.Random(seed)
    articles = []
    for aid in range(1, 9):
        for d in range(rng.randint(1, 3)):
            row = (aid, "train", rng.randint(1, 4), f"t{aid}-{d}", f"d{aid}-{d}", "s", ts(0), ts(10 * d))
            articles.append(row)
            if rng.random() < 0.3:
                articles.append(row)  # an exact redelivery
    corrections = []
    for cid in range(1, 40):
        aid = rng.randint(1, 10)  # 9 and 10 are unknown articles
        op = "delete" if rng.random() < 0.1 else "update"
        vals = (None, None, None) if op == "delete" else (
            rng.choice([None, f"T{cid}", ""]), rng.choice([None, f"D{cid}"]), rng.choice([None, rng.randint(0, 5)]))
        c = (cid, aid, ts(rng.randint(0, 5)), op, *vals)  # frequent revised_at ties
        corrections.append(c)
        if rng.random() < 0.2:
            corrections.append(c)  # an exact repeat
    return articles, corrections


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("seed", range(6))
def test_corrections_match_sequential_replay(spark, seed):
    articles, corrections = random_case(seed)
    a = spark.createDataFrame(articles, ARTICLE_SCHEMA)
    c = spark.createDataFrame(corrections, CORRECTION_SCHEMA)
    assert rows_of(current_articles(a, c)) == replay(articles, corrections)


def test_out_of_order_batches_and_reapplication(spark, scratch):
    articles, corrections = random_case(11)
    a = spark.createDataFrame(articles, ARTICLE_SCHEMA)
    store = CurrentArticleStore(spark, f"{scratch}/store")
    store.initialize(a)
    shuffled = corrections[:]
    random.Random(3).shuffle(shuffled)
    for chunk in (shuffled[:10], shuffled[10:25], shuffled[25:], shuffled[:10]):
        store.apply(spark.createDataFrame(chunk, CORRECTION_SCHEMA))
    assert rows_of(store.read()) == replay(articles, corrections)


# Made-up feed payloads for the test: valid objects, wrong value types,
# truncated or non-object JSON, NULL and empty payloads.
FEED_ROWS = [
    (1, 7, '{"label": 3, "title": "A", "description": "caf\\u00e9 x", "split": "test", "published": "2024-04-07T16:30:39Z"}'),
    (2, 7, '{"label": "3", "title": 5, "description": null, "published": "2024-04-07T18:30:39+02:00", "tags": [1]}'),
    (3, 7, '{"label": 9, "description": "café x", "meta": {"a": 1}, "published": "junk"}'),
    (4, 8, '{"label": 2, "title": "cut'),
    (5, 8, ""),
    (6, 8, None),
    (7, 8, "[1, 2]"),
    (8, 9, '"text"'),
    (9, 9, '{"label": 3.0, "label2": 1}'),
]


def test_feed_parsing_types_and_quarantine(spark):
    df = spark.createDataFrame(
        [(r, b, T0, p) for r, b, p in FEED_ROWS], "record_id long, batch_id long, received_at timestamp, payload string"
    )
    parsed, bad = split_feed(df)
    got = {r["record_id"]: r for r in parsed.collect()}
    assert sorted(got) == [1, 2, 3, 9]
    assert got[1]["label"] == 3 and got[1]["title"] == "A" and got[1]["split"] == "test"
    assert got[1]["description"] == got[3]["description"] == "café x"  # escaped and raw é agree
    assert got[1]["published_at"] == dt.datetime(2024, 4, 7, 16, 30, 39)
    assert got[2]["label"] is None and got[2]["title"] is None and got[2]["description"] is None
    assert got[2]["published_at"] == dt.datetime(2024, 4, 7, 16, 30, 39)
    assert got[3]["label"] == 9 and got[3]["published_at"] is None
    assert got[9]["label"] is None
    reasons = {r["record_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {4: "invalid_json", 5: "invalid_json", 6: "null_payload", 7: "not_an_object", 8: "not_an_object"}
    assert parsed.count() + bad.count() == df.count()
    batches = {r["batch_id"]: r for r in quality.feed_batch_quality(df).collect()}
    assert (batches[7]["n_parsed"], batches[7]["n_quarantined"], batches[7]["n_no_text"]) == (3, 0, 1)
    assert (batches[8]["n_records"], batches[8]["n_parsed"]) == (4, 0)


def test_validate_articles_first_failing_reason(spark):
    rows = [
        (1, "train", 1, None, None, None, None, T0),
        (2, "train", 1, None, " ?! ", None, None, T0),
        (3, "dev", 1, None, "ok", None, None, T0),
        (4, "test", 7, None, "ok", None, None, T0),
        (5, "test", None, None, "ok", None, None, T0),
        (6, "test", 4, None, "ok", None, None, T0),
        (7, "Test", None, None, None, None, None, T0),
    ]
    df = spark.createDataFrame(rows, ARTICLE_SCHEMA)
    got = {r["article_id"]: (r["valid"], r["reason"]) for r in quality.validate_articles(df).collect()}
    assert got == {1: (False, "null_text"), 2: (False, "no_tokens"), 3: (False, "bad_split"),
                   4: (False, "bad_label"), 5: (False, "bad_label"), 6: (True, None), 7: (False, "null_text")}


def test_redelivery_audit_compares_content_exactly(spark):
    rows = [
        (1, "train", 1, "A", None, "s", None, ts(0)),
        (1, "train", 1, "A", None, "s", None, ts(5)),
        (2, "train", 1, "A", "x", "s", None, ts(0)),
        (2, "train", 1, "A", "x ", "s", None, ts(9)),
        (3, "train", 1, "A", "x", "s", None, ts(0)),
    ]
    got = {r["article_id"]: (r["deliveries"], r["content_changed"], r["last_ingested_at"])
           for r in quality.redelivery_audit(spark.createDataFrame(rows, ARTICLE_SCHEMA)).collect()}
    assert got == {1: (2, False, ts(5)), 2: (2, True, ts(9))}


def test_late_arrival_truncates_toward_zero(spark):
    pub = dt.datetime(2024, 5, 1, 12)
    rows = [
        (1, "t", 1, None, None, None, pub, pub + dt.timedelta(days=1)),
        (2, "t", 1, None, None, None, pub, pub - dt.timedelta(seconds=1.5)),
        (3, "t", 1, None, None, None, None, pub),
        (4, "t", 1, None, None, None, dt.datetime(2024, 5, 2, 0, 0, 1), pub - dt.timedelta(seconds=2.7)),
    ]
    got = {r["day"]: tuple(r)[1:] for r in quality.late_arrival_report(spark.createDataFrame(rows, ARTICLE_SCHEMA)).collect()}
    assert got == {dt.date(2024, 5, 1): (2, 1, 1, 86400), dt.date(2024, 5, 2): (1, 0, 1, -43203)}


def test_read_records_with_declared_schema(spark, scratch):
    from lexitally.sources.feed import read_records

    path = f"{scratch}/records.jsonl"
    # Made-up JSON Lines records for the test; the third line is truncated.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"label": 1, "description": "caf\\u00e9 x", "extra": [1]}\n')
        fh.write('{"label": 2, "description": null}\n')
        fh.write('{"label": 3, "descr\n')
    schema = "label int, description string, _corrupt_record string"
    rows = sorted((tuple(r) for r in read_records(spark, path, schema).collect()), key=repr)
    assert rows == sorted([(1, "café x", None), (2, None, None), (None, None, '{"label": 3, "descr')], key=repr)


def test_corpus_in_another_format(spark, scratch):
    from lexitally.operators.counts import word_counts
    from lexitally.sources.corpus import CorpusSpec, read_corpus

    spark.createDataFrame([("test", "a b a"), ("train", "c")], "split string, body string").write.json(
        f"{scratch}/posts.json"
    )
    spec = CorpusSpec(name="posts", table="posts", text_column="body", format="json")
    df = read_corpus(spark, scratch, spec, "test")
    assert sorted(tuple(r) for r in word_counts(df, spec.text_column).collect()) == [("a", 2), ("b", 1)]


def test_corpus_from_the_catalog(spark):
    from lexitally.sources.corpus import CorpusSpec, read_corpus

    spark.createDataFrame([("test", "x y"), ("train", "z")], "split string, body string").createOrReplaceTempView(
        "posts_view"
    )
    spec = CorpusSpec(name="posts", table="posts_view", text_column="body", catalog=True)
    assert [tuple(r) for r in read_corpus(spark, None, spec, "test").collect()] == [("test", "x y")]
