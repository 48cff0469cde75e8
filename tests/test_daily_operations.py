"""Late rows, empty splits, awkward payloads and failed reruns, with results
worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lexitally.functions.timefns import parse_iso_timestamp
from lexitally.operators.naive_bayes import predict, train_weights
from lexitally.operators.targets import target_counts
from lexitally.plans.incremental import VocabularyStore
from lexitally.plans.outlets import read_outlet_snapshots, run_outlet_reports
from lexitally.plans.reports import run_reports, run_vocabulary_report
from lexitally.sources.feed import classify_records
from lexitally.sources.snapshots import read_dated_snapshots, write_snapshot

ARTICLES = "description string, ingested_at timestamp"
DAY = dt.datetime(2024, 5, 1, 9, tzinfo=dt.timezone.utc)


def test_rows_arriving_on_a_merged_day_are_counted(spark, scratch):
    store = VocabularyStore(spark, f"{scratch}/store")
    morning = [("a b", DAY), ("x", DAY - dt.timedelta(days=1))]
    assert len(store.catch_up(spark.createDataFrame(morning, ARTICLES))) == 2
    later = spark.createDataFrame([*morning, ("a z", DAY.replace(hour=15))], ARTICLES)
    assert store.merge_next_day(later) == DAY.date()
    assert {r["word"]: r["word_count"] for r in store.counts().collect()} == {"a": 2, "b": 1, "z": 1, "x": 1}
    version = store.table.current_version()
    assert store.merge_next_day(later) is None and store.table.current_version() == version


@pytest.mark.parametrize("texts, rows", [([], 0), ([None, "--", ""], 3)])
def test_vocabulary_report_of_a_split_without_words(spark, scratch, texts, rows):
    articles = [(t, "test") for t in texts] + [("word", "train")]
    spark.createDataFrame(articles, "description string, split string").write.parquet(f"{scratch}/in/news_articles.parquet")
    run = run_vocabulary_report(spark, f"{scratch}/in", f"{scratch}/out", run_date="2024-05-01")
    assert (run.rows_in_split, run.top, spark.read.parquet(run.path).count()) == (rows, [], 0)


def test_reading_snapshots_where_there_are_none(spark, scratch):
    assert read_dated_snapshots(spark, scratch, "word_count_all").columns == ["snapshot_date", "word", "word_count"]


def test_both_reports_agree_on_occurrences(spark, scratch):
    spark.createDataFrame([("to be or not to be", "test")], "description string, split string").write.parquet(f"{scratch}/in/news_articles.parquet")
    paths = run_reports(spark, f"{scratch}/in", f"{scratch}/out", targets=["be", "is", "be"], measure="occurrences")
    assert sorted(map(tuple, spark.read.parquet(paths["targets"]).collect())) == [("be", 2), ("be", 2), ("is", 0)]
    with pytest.raises(TypeError):
        run_reports(spark, f"{scratch}/in", f"{scratch}/out", targets=spark.createDataFrame([(1, 5)], "position int, word int"))


def test_a_failing_rerun_leaves_the_snapshot(spark, scratch):
    good = spark.createDataFrame([("a", 1)], "word string, word_count long")
    path = write_snapshot(good, scratch, run_date="2024-05-01")
    with pytest.raises(Exception, match="broken"):
        write_snapshot(good.withColumn("word", F.raise_error(F.lit("broken")).cast("string")), scratch, run_date="2024-05-01")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("a", 1)]


# Made-up payloads with text after the JSON value, and whether they are valid.
PAYLOADS = {
    '{"label": 1}': True, ' {"label": 1}\n': True, "{}": True, '{"label": 1}{"a": 2}': False, '{"label": 1}]': False,
    '{"label": 1}, 0': False, '{"label": 1} x': False, '{"label": ': False, "[1]": False, "": False, "3": False,
}


def test_payloads_with_trailing_text_are_quarantined(spark):
    rows = [(i, 0, DAY, payload) for i, payload in enumerate(PAYLOADS)]
    records = spark.createDataFrame(rows, "record_id long, batch_id long, received_at timestamp, payload string")
    assert {r["payload"]: r["parsed"] for r in classify_records(records).collect()} == PAYLOADS


def test_short_forms_of_iso_times(spark):
    texts = ["2024-04-07", "2024-04-07T16:30", "2024-04-07T16:30+02:00", "2024-04-07T16:30:05Z", "2024-04"]
    micros = F.unix_micros(parse_iso_timestamp("t"))
    day = 1712448000
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(micros / 1_000_000).collect()]
    assert found == [day, day + 59400, day + 52200, day + 59405, None]


def test_outlets_have_snapshots_of_their_own(spark, scratch):
    rows = [("Wire", "a a"), ("wire", "a"), ("Wire ", "b"), (None, "c"), ("", "c"), ("Quiet", None)]
    corpus = spark.createDataFrame(rows, "source string, description string")
    for _ in range(2):
        paths = run_outlet_reports(spark, corpus, scratch, run_date="2024-05-01")
    expected = {("Wire", "a", 2), ("wire", "a", 1), ("Wire ", "b", 1), (None, "c", 1), ("", "c", 1)}
    assert len(paths) == 5 and set(map(tuple, read_outlet_snapshots(spark, list(paths.values())).collect())) == expected


def test_target_counts_are_merged_by_many_tasks(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counted = target_counts(spark.createDataFrame([("a b a",)], "description string"), ["a", "c"])
        assert "Coalesce 1" not in counted._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_predictions_agree_with_and_without_broadcast(spark, scratch):
    train = [(1, "the war the vote"), (2, "the match the goal"), (3, "the bank"), (4, "the chip")]
    train_weights(spark.createDataFrame(train, "label int, description string")).write.parquet(f"{scratch}/model")
    docs = [(i, 1 + i % 4, "the " * 50 + ["vote", "goal", "bank", "chip"][i % 4]) for i in range(200)] + [(200, 1, None)]
    docs = spark.createDataFrame(docs, "article_id long, label int, description string")
    weights = spark.read.parquet(f"{scratch}/model")
    found = [sorted(map(tuple, predict(weights, docs, broadcast_rows=n).collect()), key=str) for n in (0, 1000)]
    assert found[0] == found[1] and len(found[0]) == 201
