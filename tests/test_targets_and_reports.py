"""Target counts, dated snapshots and the daily reports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lexitally.operators import targets
from lexitally.plans import reports
from lexitally.sources.corpus import CorpusSpec, read_corpus, resolve_dataset
from lexitally.sources.snapshots import snapshot_path, write_snapshot
from lexitally.sources.targets import targets_from_words

ROWS = ["the the the", "The THE the", "Asia's vice-president", None, "the\tpresident\nAsia", ""]


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame([(t,) for t in ROWS], "description string")


def counted(df, wanted, measure="documents"):
    return [(r["word"], r["word_count"]) for r in targets.target_counts(df, wanted, "description", measure).collect()]


def test_empty_corpus_gives_zero_per_target(spark):
    empty = spark.createDataFrame([], "description string")
    assert counted(empty, targets_from_words(spark, ["a", "b"])) == [("a", 0), ("b", 0)]


def test_empty_target_list_gives_no_rows(spark, corpus):
    assert counted(corpus, targets_from_words(spark, [])) == []


def test_duplicate_targets_each_get_a_row(spark, corpus):
    assert counted(corpus, targets_from_words(spark, ["the", "the"])) == [("the", 3), ("the", 3)]


def test_unmatchable_targets_count_zero(spark, corpus):
    wanted = targets_from_words(spark, ["U.S.", "Asia's", "", None, " the", "it's \\ 'quoted'"])
    assert [c for _, c in counted(corpus, wanted)] == [0, 0, 0, 0, 0, 0]


def test_non_string_target_raises(spark):
    with pytest.raises(TypeError):
        targets_from_words(spark, ["the", True])
    with pytest.raises(TypeError):
        targets_from_words(spark, "the")


def test_large_target_list_without_broadcast_agrees(spark, corpus):
    wanted = targets_from_words(spark, ["the", "Asia", "president", "nope"])
    small = targets.target_counts(corpus, wanted, "description", "documents", broadcast_rows=1)
    big = targets.target_counts(corpus, wanted, "description", "documents")
    assert small.collect() == big.collect()


def test_grouped_targets_fill_zero_for_every_group(spark):
    df = spark.createDataFrame([(1, "the x"), (2, "y"), (None, "the the")], "label int, description string")
    out = targets.target_counts_by(df, targets_from_words(spark, ["the", "zzz"]), ["label"])
    got = sorted((r["label"] if r["label"] is not None else -1, r["word"], r["word_count"]) for r in out.collect())
    assert got == [(-1, "the", 1), (-1, "zzz", 0), (1, "the", 1), (1, "zzz", 0), (2, "the", 0), (2, "zzz", 0)]


def test_long_target_list_grid_by_buckets_agrees(spark, monkeypatch):
    df = spark.createDataFrame([(1, "the x"), (2, "y"), (None, "the the")], "label int, description string")
    wanted = targets_from_words(spark, ["the", "zzz", "the", None, "y"])
    short = sorted((tuple(r) for r in targets.target_counts_by(df, wanted, ["label"]).collect()), key=repr)
    monkeypatch.setattr(targets, "MAX_GRID_TARGETS", 2)
    long = sorted((tuple(r) for r in targets.target_counts_by(df, wanted, ["label"]).collect()), key=repr)
    assert short == long
    assert len(long) == 3 * 5


def test_snapshot_path_and_overwrite(spark, scratch):
    day = dt.date(2024, 3, 1)
    a = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k long, v string")
    b = spark.createDataFrame([(9, "z")], "k long, v string")
    path = write_snapshot(a, scratch, "word_count", day)
    assert path == os.path.join(scratch, "word_count_20240301.parquet")
    other = write_snapshot(a, scratch, "word_count", dt.date(2024, 3, 2))
    other_prefix = write_snapshot(a, scratch, "word_count_all", day)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (1, "a"), (2, None)]
    write_snapshot(b, scratch, "word_count", day)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(9, "z")]
    assert spark.read.parquet(other).count() == 3
    assert spark.read.parquet(other_prefix).count() == 3
    assert snapshot_path(scratch, "p", "2024-12-31", "%d-%m-%Y").endswith("p_31-12-2024.parquet")


def test_unknown_dataset_raises(spark, sf0001, scratch):
    with pytest.raises(ValueError):
        resolve_dataset("nope")
    with pytest.raises(ValueError):
        read_corpus(spark, sf0001, "nope")
    with pytest.raises(ValueError):
        reports.run_target_report(spark, sf0001, scratch, "nope")


def test_corpus_scan_splits_partition_the_table(spark, sf0001):
    whole = read_corpus(spark, sf0001, "news", None)
    train = read_corpus(spark, sf0001, "news", "train")
    test = read_corpus(spark, sf0001, "news", "test")
    assert train.count() + test.count() == whole.count()
    assert read_corpus(spark, sf0001, "news", "TEST").count() == 0
    assert read_corpus(spark, sf0001, "news", "test").columns == whole.columns


def _fixture_spec(spark, scratch):
    rows = [("test", "the president said the"), ("test", "Asia"), ("train", "the the the"), ("test", None)]
    path = os.path.join(scratch, "corpus.parquet")
    spark.createDataFrame(rows, "split string, description string").write.parquet(path)
    return CorpusSpec(name="fixture", table="corpus", path=path)


def test_target_report_writes_dated_snapshot(spark, scratch):
    spec = _fixture_spec(spark, scratch)
    out = os.path.join(scratch, "out")
    path = reports.run_target_report(spark, None, out, spec, ["president", "the", "Asia", "nope"], run_date=dt.date(2025, 3, 1))
    assert path.endswith("word_count_20250301.parquet")
    got = {r["word"]: r["word_count"] for r in spark.read.parquet(path).collect()}
    assert got == {"president": 1, "the": 1, "Asia": 1, "nope": 0}
    with pytest.raises(TypeError):
        reports.run_target_report(spark, None, out, spec, ["the", 3])


def test_target_report_defaults_to_the_configured_words(spark, scratch):
    spec = _fixture_spec(spark, scratch)
    path = reports.run_target_report(spark, None, os.path.join(scratch, "out"), spec, run_date="2025-03-02")
    assert [(r["word"], r["word_count"]) for r in spark.read.parquet(path).collect()] == [
        ("president", 1), ("the", 1), ("Asia", 1)]


def test_vocabulary_report_records_rows_and_preview(spark, scratch):
    spec = _fixture_spec(spark, scratch)
    run = reports.run_vocabulary_report(spark, None, os.path.join(scratch, "out"), spec, run_date="2025-03-01")
    assert run.path.endswith("word_count_all_20250301.parquet")
    assert run.rows_in_split == 3
    assert [(r["word"], r["word_count"]) for r in run.top][:1] == [("the", 2)]
    total = spark.read.parquet(run.path).agg(F.sum("word_count")).first()[0]
    assert total == 5


def test_both_reports_share_one_date(spark, scratch):
    spec = _fixture_spec(spark, scratch)
    out = os.path.join(scratch, "out")
    paths = reports.run_reports(spark, None, out, spec, ["the", "Asia"], run_date=dt.date(2025, 1, 2))
    assert paths["targets"].endswith("word_count_20250102.parquet")
    assert paths["all"].endswith("word_count_all_20250102.parquet")
    assert {r["word"]: r["word_count"] for r in spark.read.parquet(paths["targets"]).collect()} == {"the": 1, "Asia": 1}


def test_command_line_writes_snapshots(spark, sf0001, scratch):
    from lexitally.__main__ import main

    out = os.path.join(scratch, "cli")
    assert main(["process_data", "--source-dir", sf0001, "--out", out, "--run-date", "2025-02-03"]) == 0
    assert main(["process_data_all", "--source-dir", sf0001, "--out", out, "--run-date", "2025-02-03"]) == 0
    got = {r["word"]: r["word_count"] for r in spark.read.parquet(f"{out}/word_count_20250203.parquet").collect()}
    assert set(got) == {"president", "the", "Asia"}
    assert spark.read.parquet(f"{out}/word_count_all_20250203.parquet").count() > 0
    occ_out = os.path.join(scratch, "cli-occ")
    assert main(["process_data", "--source-dir", sf0001, "--out", occ_out, "--run-date", "2025-02-03",
                 "--measure", "occurrences", "--targets", "the", "the"]) == 0
    occ = [r["word_count"] for r in spark.read.parquet(f"{occ_out}/word_count_20250203.parquet").collect()]
    assert occ[0] == occ[1] >= got["the"]
    with pytest.raises(ValueError):
        main(["process_data", "--source-dir", sf0001, "--out", out, "--dataset", "nope"])


def test_both_reports_fail_as_a_whole(spark, scratch, monkeypatch):
    spec = _fixture_spec(spark, scratch)
    out = os.path.join(scratch, "out")
    day = dt.date(2025, 1, 3)
    before = write_snapshot(spark.createDataFrame([("old", 7)], "word string, word_count long"), out, "word_count", day)

    def failing_counts(df, text_col="description", by=()):
        return df.select(F.raise_error(F.lit("counting failed")).cast("string").alias("word"),
                         F.lit(1).cast("long").alias("word_count"))

    monkeypatch.setattr(reports, "word_counts", failing_counts)
    with pytest.raises(Exception, match="counting failed"):
        reports.run_reports(spark, None, out, spec, ["the"], run_date=day)
    assert [tuple(r) for r in spark.read.parquet(before).collect()] == [("old", 7)]
    assert not os.path.exists(os.path.join(out, "word_count_all_20250103.parquet"))
