"""Periods in which a word is in the news far more than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import tokenize
from lexitally.functions.timefns import utc_date
from lexitally.operators.tokens import WORD

_RUN = "struct<first_day:date,last_day:date,article_count:bigint,strength:double>"
_PATH = f"struct<total:double,days:bigint,runs:array<{_RUN}>>"


def _better(a: Column, b: Column) -> Column:
    """The path with the higher total, or else with fewer bursting days."""
    return F.when((a["total"] > b["total"]) | ((a["total"] == b["total"]) & (a["days"] <= b["days"])), a).otherwise(b)


def _path(total: Column, days: Column, runs: Column) -> Column:
    return F.struct(total.alias("total"), days.cast("long").alias("days"), runs.alias("runs")).cast(_PATH)


def word_bursts(articles: DataFrame, text_col: str = "description", at: str = "published_at") -> DataFrame:
    """Unbroken runs of days on which a word bursts: ``(word, first_day,
    last_day, article_count, strength)``.

    A calm word is expected in the share of articles that it has overall, a
    bursting one in twice that share. Each article of a day adds to the
    evidence for a burst if it has the word and takes from it otherwise. Days
    are called calm or bursting so that the evidence of all bursting days, less
    the logarithm of the number of days for every run, is greatest; of equal
    choices, the one with fewer bursting days. ``strength`` is a run's evidence.
    A word in half of all articles or more never bursts.

    Each row is an article. Days are the UTC dates that have any; rows without
    a time are left out. The best choice is found in one pass over a word's
    days, of which there are no more than in the calendar.
    """
    dated = articles.where(F.col(at).isNotNull()).select(utc_date(at).alias("day"), F.array_distinct(tokenize(text_col)).alias("words"))
    order = Window.orderBy("day")
    days = dated.groupBy("day").agg(F.count("*").alias("d")).select(
        "day", "d", F.row_number().over(order).alias("number"), F.sum("d").over(order).alias("upto"))
    total = days.agg(F.struct(F.sum("d").alias("articles"), F.count("*").alias("days"))).first()[0]
    n_articles, new_run = total["articles"] or 1, F.log(F.lit(float(total["days"] or 1)))

    per_day = dated.select("day", F.explode("words").alias(WORD)).groupBy(WORD, "day").agg(F.count("*").alias("r"))
    series = (
        per_day.join(F.broadcast(days), "day").groupBy(WORD)
        .agg(F.sort_array(F.collect_list(F.struct("day", "r", "d", "number", "upto"))).alias("series"), F.sum("r").alias("n"))
        # Rarer words never make up for the cost of a run.
        .where((F.col("n") * F.log(F.lit(2.0)) > new_run) & (2 * F.col("n") < n_articles))
        .withColumn("without", F.log((1 - 2 * F.col("n") / n_articles) / (1 - F.col("n") / n_articles)))
    )

    def after(state: Column, day: Column) -> Column:
        """The best paths after a further day with the word, calm and bursting."""
        calm, burst = _better(state["calm"], state["burst"]), state["burst"]
        evidence = day["r"] * F.log(F.lit(2.0)) + (day["d"] - day["r"]) * F.col("without")
        # Days in between have articles, none with the word.
        last = F.element_at(burst["runs"], -1)
        between = (day["upto"] - day["d"] - state["upto"]) * F.col("without")
        run = lambda first, count, strength: F.array(F.struct(first.alias("first_day"), day["day"].alias("last_day"), count.alias("article_count"), strength.alias("strength")).cast(_RUN))
        longer = F.concat(F.slice(burst["runs"], F.lit(1), F.greatest(F.size(burst["runs"]) - 1, F.lit(0))),
                          run(last["first_day"], last["article_count"] + day["r"], last["strength"] + between + evidence))
        going_on = _path(burst["total"] + between + evidence, burst["days"] + day["number"] - state["number"], longer)
        starting = _path(calm["total"] - new_run + evidence, calm["days"] + 1, F.concat(calm["runs"], run(day["day"], day["r"], evidence)))
        return F.struct(
            calm.alias("calm"), F.when(F.size(burst["runs"]) > 0, _better(going_on, starting)).otherwise(starting).alias("burst"),
            day["number"].cast("long").alias("number"), day["upto"].cast("long").alias("upto"))

    none = F.array().cast(f"array<{_RUN}>")
    start = F.struct(
        _path(F.lit(0.0), F.lit(0), none).alias("calm"), _path(F.lit(float("-inf")), F.lit(0), none).alias("burst"),
        F.lit(0).cast("long").alias("number"), F.lit(0).cast("long").alias("upto"))
    best = F.aggregate("series", start, after, lambda state: _better(state["calm"], state["burst"])["runs"])
    return series.select(WORD, F.inline(best))
