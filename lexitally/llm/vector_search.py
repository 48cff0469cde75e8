"""Exact search for the vectors with the greatest inner product.

Vectors are dealt to shards, and each shard's are arranged in a ball tree. No
inner product with a vector in a ball exceeds ``q.centre + |q| * radius``, so a
search visits balls in the order of that bound and stops at the first that
cannot reach the current k-th best score.

Queries travel to the shards, as they are few against the vectors. They do so
in waves, each over several times as many shards as all before. After every
wave, a query's k-th best score from all shards so far is where its searches of
the next wave start, so most of them end at the root.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lexitally.sources.storage import stored

LEAF = 128
SHARD_ROWS = 20_000
# How many times as many shards a query has seen after each wave.
WAVE = 8
# The score to start from when none is known.
LOWEST = -(2**63)


def fixed_point(vector: Column | str, factor: int = 1024) -> Column:
    """Components as whole numbers, ``floor(factor * x)``. Null for a vector
    that is null or has a null or non-finite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))


@dataclass
class Ball:
    """Some vectors' centre and radius; their row numbers, or two halves."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    halves: list[Ball] = field(default_factory=list)


def ball_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Arrange vectors in balls, halved between two far points until small."""
    rows = np.arange(len(vectors)) if rows is None else rows
    points = vectors[rows].astype(float)
    centre = points.mean(axis=0)
    distance = np.linalg.norm(points - centre, axis=1)
    ball = Ball(centre, float(distance.max()), rows)
    if len(rows) > LEAF and ball.radius > 0:
        one = points[distance.argmax()]
        other = points[np.linalg.norm(points - one, axis=1).argmax()]
        order = np.argsort(points @ (other - one), kind="stable")
        ball.halves = [ball_tree(vectors, rows[half]) for half in np.array_split(order, 2)]
    return ball


def search(tree: Ball, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int, floor: int) -> list[tuple[int, int]]:
    """The ``k`` best ``(score, -id)`` of a tree that are at least ``floor``,
    without the query's own id."""
    length = float(np.linalg.norm(query.astype(float)))

    def bound(ball: Ball) -> float:
        # A little more than exact, against rounding.
        highest = float(ball.centre @ query) + length * ball.radius
        return highest + 1e-9 * (abs(highest) + length * float(np.linalg.norm(ball.centre))) + 1e-6

    best: list[tuple[int, int]] = []
    balls = [(-bound(tree), 0, tree)]
    count = 1
    while balls:
        highest, _, ball = heapq.heappop(balls)
        if -highest < max(floor, best[0][0] if len(best) == k else floor):
            break
        if ball.halves:
            for half in ball.halves:
                heapq.heappush(balls, (-bound(half), count, half))
                count += 1
            continue
        scores = vectors[ball.rows] @ query
        for i in np.flatnonzero(scores >= max(floor, best[0][0] if len(best) == k else floor)):
            if ids[ball.rows[i]] != own:
                found = (int(scores[i]), -int(ids[ball.rows[i]]))
                if len(best) < k:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)
    return best


def _stack(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one width: continued by zeros, or cut."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector[:width]
    return out


def _searched(k: int):
    """Search shards whose rows arrive in order, vectors before queries. A task
    holds one shard at a time, and its queries only as they pass."""

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, parts, tree = None, [], None
        for batch in batches:
            out = []
            for (at, asking), rows in batch.groupby(["shard", "asking"]):
                if at != shard:
                    shard, parts, tree = at, [], None
                if not asking:
                    parts.append(rows[["id", "vector"]])
                    continue
                if not parts:
                    continue
                if tree is None:
                    held = pd.concat(parts)
                    vectors, ids = _stack(held["vector"], int(held["vector"].str.len().max())), held["id"].to_numpy()
                    tree = ball_tree(vectors)
                for query, own, number, floor in zip(_stack(rows["vector"], vectors.shape[1]), rows["id"], rows["number"], rows["floor"]):
                    out += [(number, own, -i, score) for score, i in search(tree, vectors, ids, query, own, k, floor)]
            yield pd.DataFrame(out, columns=["number", "query_id", "vec_id", "score"], dtype="int64")

    return searched


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query:
    ``(query_id, rank, vec_id, score)``, ranks from 1.

    Both tables have an ``id`` and a ``vector`` of whole numbers, such as
    :func:`fixed_point` gives; other columns are ignored. A query is not its own
    result. Equal scores go by the smaller id; there are fewer results if there
    are fewer vectors. Shorter vectors count as continued by zeros. Rows with a
    null id or vector take no part. Repeated rows of ``vectors`` are results of
    their own. So are repeated queries, and queries that share an id but not the
    vector: each has its own ``k`` results.
    """
    valid = "id is not null and vector is not null"
    # Rows are told apart by a number of their own, as ids may repeat.
    vectors, queries = (
        stored(t.where(valid).select(F.col("id").cast("long"), "vector", F.monotonically_increasing_id().alias("number")), name)
        for t, name in ((vectors, "vectors"), (queries, "queries")))
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    home = F.pmod(F.xxhash64("number"), F.lit(shards))
    placed = vectors.select(home.alias("shard"), F.lit(False).alias("asking"), "id", "vector", "number", F.lit(LOWEST).alias("floor"))
    order = W.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    best, seen = None, 0
    while seen < shards:
        upto = min(shards, seen * WAVE or 1)
        asked = queries.withColumn("floor", F.lit(LOWEST))
        if best is not None:
            floors = best.where(F.col("rank") == k).select("number", F.col("score").alias("floor"))
            asked = queries.join(floors, "number", "left").fillna(LOWEST, ["floor"])
        next_shards = F.explode(F.sequence(F.lit(seen), F.lit(upto - 1)))
        asked = asked.select("*", next_shards.alias("step")).select(
            F.pmod(home + F.col("step"), F.lit(shards)).alias("shard"), F.lit(True).alias("asking"), "id", "vector", "number", "floor")
        in_order = placed.unionByName(asked).repartition("shard").sortWithinPartitions("shard", "asking")
        found = in_order.mapInPandas(_searched(k), "number long, query_id long, vec_id long, score long")
        if best is not None:
            found = found.unionByName(best.drop("rank"))
        best = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best-so-far")
        seen = upto
    return best.select("query_id", "rank", "vec_id", "score")
