"""Stored tables across runs: cumulative merges, backfills and streams that
stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lexitally.operators.counts import word_counts
from lexitally.plans.backfill import backfill_daily_snapshots
from lexitally.plans.incremental import VocabularyStore
from lexitally.sources.snapshots import read_dated_snapshots
from lexitally.sources.storage import StoredTable
from lexitally.streaming import queries
from lexitally.streaming.sources import read_file_stream

SCHEMA = "article_id long, split string, ingested_at timestamp, description string"


def day(d: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 3, d, hour)


ROWS = [
    (1, "test", day(1), "the cat the"),
    (2, "test", day(1, 23), "a Cat"),
    (3, "train", day(2), None),
    (4, "test", day(3), "the dog"),
    (4, "test", day(3), "the dog"),
    (5, "test", day(5), "?!"),
    (6, "train", day(5, 1), "new words here"),
]


def one_pass(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    per_row = df.select(F.to_date("ingested_at").alias("d"), F.explode(F.regexp_extract_all("description", F.lit("[A-Za-z0-9]+"), 0)).alias("word"))
    return sorted(tuple(r) for r in per_row.groupBy("word").agg(F.count(F.lit(1)), F.min("d"), F.max("d")).collect())


def test_daily_merges_equal_one_pass_and_reruns_add_nothing(spark, scratch):
    corpus = spark.createDataFrame(ROWS, SCHEMA)
    store = VocabularyStore(spark, f"{scratch}/store")
    merged = []
    while (d := store.merge_next_day(corpus)) is not None:
        merged.append(d)
    assert merged == [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3), dt.date(2024, 3, 5)]
    expected = one_pass(spark, ROWS)
    assert sorted(tuple(r) for r in store.counts().collect()) == expected
    version = store.table.current_version()
    assert store.catch_up(corpus) == []
    assert store.table.current_version() == version

    other = VocabularyStore(spark, f"{scratch}/other")
    other.catch_up(corpus, through=dt.date(2024, 3, 2))
    other.catch_up(corpus)
    assert sorted(tuple(r) for r in other.counts().collect()) == expected


def test_uncommitted_version_is_invisible(spark, scratch):
    table = StoredTable(spark, f"{scratch}/t")
    table.commit({"data": spark.createDataFrame([(1,)], "x int")})
    spark.createDataFrame([(2,)], "x int").write.parquet(f"{scratch}/t/v00000002/data")  # a crashed run
    assert table.current_version() == 1
    assert [r["x"] for r in table.read().collect()] == [1]
    assert table.commit({"data": spark.createDataFrame([(3,)], "x int")}) == 3
    assert [r["x"] for r in table.read().collect()] == [3]


def test_retention_removes_only_own_older_versions(spark, scratch):
    root = f"{scratch}/kept"
    StoredTable(spark, root).commit({"data": spark.createDataFrame([(0,)], "x int")})  # an earlier run
    table = StoredTable(spark, root, keep=2)
    for x in (1, 2, 3, 4):
        table.commit({"data": spark.createDataFrame([(x,)], "x int")})
    assert sorted(os.listdir(root)) == ["v00000001", "v00000004", "v00000005"]
    assert [r["x"] for r in table.read().collect()] == [4]


def test_backfill_writes_one_snapshot_per_day_and_reruns_replace(spark, scratch):
    corpus = spark.createDataFrame(ROWS, SCHEMA).where("split = 'test'")
    out = os.path.join(scratch, "snaps")
    paths = backfill_daily_snapshots(spark, corpus, out)
    assert [os.path.basename(p) for p in paths] == [
        "word_count_all_20240301.parquet", "word_count_all_20240303.parquet", "word_count_all_20240305.parquet"]
    first = sorted(tuple(r) for r in read_dated_snapshots(spark, out, "word_count_all").collect())
    assert (dt.date(2024, 3, 3), "the", 2) in first
    assert spark.read.parquet(paths[2]).count() == 0
    backfill_daily_snapshots(spark, corpus, out)
    assert sorted(tuple(r) for r in read_dated_snapshots(spark, out, "word_count_all").collect()) == first


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_replayed_batch_changes_nothing(spark, scratch):
    table = StoredTable(spark, f"{scratch}/u")
    from lexitally.streaming.sinks import upsert_by_key

    batch = spark.createDataFrame([("a", 2), ("b", 1)], "word string, word_count long")
    upsert_by_key(table, batch, ["word"])
    upsert_by_key(table, spark.createDataFrame([("a", 5)], "word string, word_count long"), ["word"])
    before = sorted(tuple(r) for r in table.read().collect())
    upsert_by_key(table, spark.createDataFrame([("a", 5)], "word string, word_count long"), ["word"])
    assert sorted(tuple(r) for r in table.read().collect()) == before == [("a", 5), ("b", 1)]


FEED_SCHEMA = "record_id long, batch_id long, received_at timestamp, payload string"
# Made-up feed payloads for the test, one of them truncated.
FEED = [
    (1, 1, day(1), '{"label": 1, "title": "a", "description": "x y"}'),
    (2, 1, day(1), '{"label": "2", "description": 5}'),
    (3, 2, day(2), '{"label": 3, "description": "cut'),
    (4, 2, day(2), None),
    (5, 3, day(3), '{"label": 4, "split": "test", "published": "2024-03-03T10:00:00Z"}'),
]


def test_feed_ingest_is_exactly_once_across_restarts(spark, scratch):
    from lexitally.sources.feed import split_feed

    landing = os.path.join(scratch, "feed")
    schema = spark.createDataFrame([], FEED_SCHEMA).schema

    def land(rows, name):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))

    def run():
        stream = read_file_stream(spark, f"{landing}/*", schema, max_files_per_trigger=1)
        q = queries.start_records_ingest(stream, f"{scratch}/parsed", f"{scratch}/bad", f"{scratch}/ck")
        q.awaitTermination()
        assert q.exception() is None

    land(FEED[:2], "a")
    run()
    land(FEED[2:], "b")
    run()
    run()
    parsed, bad = split_feed(spark.createDataFrame(FEED, FEED_SCHEMA))
    assert rows_sorted(queries.read_ingested(spark, f"{scratch}/parsed")) == rows_sorted(parsed)
    assert rows_sorted(queries.read_ingested(spark, f"{scratch}/bad", quarantine=True)) == rows_sorted(bad)


def test_corrections_stream_applies_late_arrivals_in_revision_order(spark, scratch):
    from lexitally.plans.current_articles import CurrentArticleStore, current_articles

    articles = spark.createDataFrame(
        [(1, "test", 1, "t1", "d1", "s", day(1), day(1)), (2, "test", 2, "t2", "d2", "s", day(1), day(1))],
        "article_id long, split string, label int, title string, description string, source string, "
        "published_at timestamp, ingested_at timestamp",
    )
    schema = "correction_id long, article_id long, revised_at timestamp, op string, title string, description string, label int"
    newer = [(2, 1, day(5), "update", "new", None, None), (3, 2, day(6), "delete", None, None, None)]
    older = [(1, 1, day(4), "update", "old", "older text", 3), (4, 9, day(4), "update", "x", None, None)]
    landing = os.path.join(scratch, "corrections")
    store = CurrentArticleStore(spark, f"{scratch}/current")
    store.initialize(articles)
    stream_schema = spark.createDataFrame([], schema).schema

    def run():
        stream = read_file_stream(spark, f"{landing}/*", stream_schema, max_files_per_trigger=1)
        q = queries.start_corrections_upsert(stream, store, f"{scratch}/ck")
        q.awaitTermination()
        assert q.exception() is None

    spark.createDataFrame(newer, schema).coalesce(1).write.parquet(os.path.join(landing, "a"))
    run()
    spark.createDataFrame(older, schema).coalesce(1).write.parquet(os.path.join(landing, "b"))
    run()
    expected = current_articles(articles, spark.createDataFrame(newer + older, schema))
    assert rows_sorted(store.read()) == rows_sorted(expected)
    assert [(r["title"], r["description"], r["label"]) for r in store.read().collect()] == [("new", "older text", 3)]


def rows_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
