"""Applying the corrections feed to articles.

A correction is an ``update`` (replace title, description and label by its
non-NULL values) or a ``delete``, applied per article in ``revised_at``
order, ties by ``correction_id``. Applied in that order, the outcome has a
closed form that does not depend on the order corrections arrive in:

* an article with any ``delete`` is gone (updates after a delete find
  nothing to update, and nothing is ever inserted);
* otherwise each field holds the value of the latest update that set it,
  else the base value; ``last_revised_at`` is the latest update time.

So the corrections of each article reduce to a *state* with ``max``-style
aggregates: one partial aggregation per map task, then one shuffle, however
many corrections a single article gets. Duplicated corrections do not change
a maximum, so exact repeats count once without a separate de-duplication,
and merging a state twice changes nothing. Each corrected field keeps its
revision stamp ``(revised_at, correction_id)`` so that a later merge only
overrides it with a newer revision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRECTED_FIELDS = ("title", "description", "label")
STATE_COLUMNS = ("article_id", "deleted", "title_rev", "description_rev", "label_rev", "last_revised_at")


def _stamped(field: str) -> Column:
    is_update = F.col("op") == F.lit("update")
    value = F.struct(
        F.col("revised_at").alias("revised_at"),
        F.col("correction_id").alias("correction_id"),
        F.col(field).alias("value"),
    )
    return F.max(F.when(is_update & F.col(field).isNotNull(), value)).alias(f"{field}_rev")


def correction_state(corrections: DataFrame) -> DataFrame:
    """Reduce corrections to one state row per article:
    ``(article_id, deleted, title_rev, description_rev, label_rev,
    last_revised_at)``; each ``*_rev`` is the latest
    ``(revised_at, correction_id, value)`` that set the field."""
    return corrections.groupBy("article_id").agg(
        F.coalesce(F.max(F.col("op") == F.lit("delete")), F.lit(False)).alias("deleted"),
        *[_stamped(f) for f in CORRECTED_FIELDS],
        F.max(F.when(F.col("op") == F.lit("update"), F.col("revised_at"))).alias("last_revised_at"),
    )


def merge_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two correction states as if their corrections were one feed."""
    both = a.unionByName(b)
    return both.groupBy("article_id").agg(
        F.max("deleted").alias("deleted"),
        *[F.max(f"{f}_rev").alias(f"{f}_rev") for f in CORRECTED_FIELDS],
        F.max("last_revised_at").alias("last_revised_at"),
    )


def with_revision_columns(articles: DataFrame) -> DataFrame:
    """Base articles as a current table: no field corrected yet."""
    rev_type = {
        "title": "struct<revised_at:timestamp,correction_id:bigint,value:string>",
        "description": "struct<revised_at:timestamp,correction_id:bigint,value:string>",
        "label": "struct<revised_at:timestamp,correction_id:bigint,value:int>",
    }
    present = [f for f in CORRECTED_FIELDS if f in articles.columns]
    return articles.select(
        *articles.columns,
        *[F.lit(None).cast(rev_type[f]).alias(f"{f}_rev") for f in present],
        F.lit(None).cast("timestamp").alias("last_revised_at"),
    )


def apply_state(current: DataFrame, state: DataFrame) -> DataFrame:
    """Apply a correction state to a current table (with revision columns).

    Deleted articles drop out; a field changes only where the state holds a
    newer revision than the table; unknown articles are ignored. Applying
    the same state again returns the same table.
    """
    s = state.select(
        "article_id",
        F.col("deleted").alias("_deleted"),
        *[F.col(f"{f}_rev").alias(f"_{f}_rev") for f in CORRECTED_FIELDS],
        F.col("last_revised_at").alias("_last_revised_at"),
    )
    joined = current.join(s, "article_id", "left").where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    out = []
    for c in current.columns:
        if c in CORRECTED_FIELDS:
            new, old = F.col(f"_{c}_rev"), F.col(f"{c}_rev")
            newer = new.isNotNull() & (old.isNull() | (new > old))
            out.append(F.when(newer, new["value"]).otherwise(F.col(c)).alias(c))
        elif c.endswith("_rev") and c[: -len("_rev")] in CORRECTED_FIELDS:
            out.append(F.greatest(F.col(c), F.col(f"_{c}")).alias(c))
        elif c == "last_revised_at":
            out.append(F.greatest(F.col(c), F.col("_last_revised_at")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def without_revision_columns(current: DataFrame) -> DataFrame:
    """The published view of a current table."""
    return current.drop(*[f"{f}_rev" for f in CORRECTED_FIELDS if f"{f}_rev" in current.columns])


def unknown_corrections(corrections: DataFrame, articles: DataFrame) -> DataFrame:
    """Corrections whose ``article_id`` is not among ``articles``."""
    return corrections.join(articles.select("article_id").distinct(), "article_id", "left_anti")
