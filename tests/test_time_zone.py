"""Day buckets are UTC calendar days whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from lexitally.functions.timefns import parse_iso_timestamp, utc_date
from lexitally.jobs import articles as article_jobs
from lexitally.jobs import counts as count_jobs
from lexitally.jobs import reports as report_jobs


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def zone(spark):
    """Run a test under a session time zone far from UTC, then restore it."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "job",
    [count_jobs.daily_word_counts, count_jobs.target_daily_trend, article_jobs.late_arrival_report,
     report_jobs.vocabulary_growth],
)
def test_day_reports_ignore_session_zone(spark, sf0001, job):
    in_utc = rows_of(job(spark, sf0001))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        elsewhere = rows_of(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_utc == elsewhere


def test_utc_date_and_iso_parsing(spark, zone):
    df = spark.createDataFrame(
        [("2024-03-01T23:30:00Z",), ("2024-03-01T23:30:00+02:00",), ("2024-03-01 23:30:00",), ("junk",), (None,)],
        "t string",
    )
    got = [(r["d"]) for r in df.select(utc_date(parse_iso_timestamp("t")).alias("d")).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None]
