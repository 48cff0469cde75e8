"""Moving a sharded collection to shards of other capacities.

A minimum-cost flow from the old shards' sizes to the new capacities says how
many bytes to move between which shards, so that as few as possible move. The
documents of an old shard are laid out in a fixed order, large ones first, and
the flow's amounts are cut from that line: first what stays, then what leaves.
Only shards that gain or lose documents have their files rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lexitally.sources.storage import stored

# Parts into which the documents of one shard and size class are split, so
# that no task has to order a whole shard.
PARTS = 64


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """How much to send from each source to each sink so that all of the
    supply arrives at the least total cost. Capacities must add up to it.

    Repeatedly sends as much as fits along the cheapest path on which further
    goods can travel, which may take back what was sent before.
    """
    m, n = len(supply), len(capacity)
    sent = [[0] * n for _ in range(m)]
    left, room = list(supply), list(capacity)
    while any(left):
        # Cheapest way to every sink: straight, or by displacing other goods.
        source_cost = [0 if left[i] else float("inf") for i in range(m)]
        sink_cost, via, back = [float("inf")] * n, [-1] * n, [-1] * m
        for _ in range(m + n):
            for i in range(m):
                for j in range(n):
                    if source_cost[i] + cost[i][j] < sink_cost[j]:
                        sink_cost[j], via[j] = source_cost[i] + cost[i][j], i
                    if sent[i][j] and sink_cost[j] - cost[i][j] < source_cost[i]:
                        source_cost[i], back[i] = sink_cost[j] - cost[i][j], j
        j = end = min((j for j in range(n) if room[j]), key=sink_cost.__getitem__)
        path = []
        while True:
            i = via[j]
            path.append((i, j, 1))
            if back[i] < 0:
                break
            j = back[i]
            path.append((i, j, -1))
        amount = min([left[i], room[end], *(sent[a][b] for a, b, sign in path if sign < 0)])
        for a, b, sign in path:
            sent[a][b] += sign * amount
        left[i] -= amount
        room[end] -= amount
    return sent


def _numbered_before(df: DataFrame, by: list[str], blocks: list[str], value: Column, name: str) -> DataFrame:
    """For every block, the sum of ``value`` over the blocks before it."""
    order = W.partitionBy(*by).orderBy(*blocks).rowsBetween(W.unboundedPreceding, -1)
    totals = df.groupBy(*by, *blocks).agg(value.alias("total"))
    return totals.select(*by, *blocks, F.coalesce(F.sum("total").over(order), F.lit(0)).alias(name))


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name`` that holds a different number in every
    row. It serves as the id where ids may be null or repeated.

    ``docs`` must be a plain read of files: rows of a file get the same numbers
    each time it is read, so no copy of the texts has to be stored."""
    return docs.withColumn(name, F.monotonically_increasing_id())


def reshard(docs: DataFrame, old_shard: Column, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents to ``shards`` shards of equal size in bytes, moving as
    few bytes as possible: ``(doc_id, size, old_shard, shard, slot)``.

    ``size`` is the text's length in UTF-8 plus one, so null and empty texts
    have size 1. ``slot`` numbers a shard's documents from 0 without gaps.
    Shards differ by less than a few documents. ``old_shard`` gives the present shard
    as a number from 0; null means 0. Ids must be unique and not null for
    :func:`rewrite_shards`; :func:`numbered` gives such. Documents with equal texts may part. An empty table gives an empty result.
    """
    facts = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
            F.coalesce(old_shard, F.lit(0)).cast("int").alias("old_shard"))
        .withColumn("smallness", -F.floor(F.log2("size")))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")),
        "document-sizes",
    )
    old = {r["old_shard"]: r["size"] for r in facts.groupBy("old_shard").agg(F.sum("size").alias("size")).collect()}
    total, sources = sum(old.values()), max([*old, 0]) + 1
    supply = [old.get(i, 0) for i in range(sources)]
    capacity = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    moved = cheapest_flow(supply, capacity, [[int(i != j) for j in range(shards)] for i in range(sources)])
    cuts, spark = [], docs.sparkSession
    for i, row in enumerate(moved):
        at = 0
        for j in sorted(range(shards), key=lambda j: (j != i, j)):
            if row[j]:
                cuts.append((i, at, at + row[j], j))
                at += row[j]
    cuts = spark.createDataFrame(cuts, "old_shard int, low long, high long, shard int")

    blocks = ["smallness", "part"]
    before = _numbered_before(facts, ["old_shard"], blocks, F.sum("size"), "bytes_before")
    order = W.partitionBy("old_shard", *blocks).orderBy(F.desc("size"), "doc_id")
    middle = F.col("bytes_before") + F.sum("size").over(order.rowsBetween(W.unboundedPreceding, 0)) - F.floor((F.col("size") + 1) / 2)
    dealt = stored(
        facts.join(F.broadcast(before), ["old_shard", *blocks]).withColumn("middle", middle)
        .join(F.broadcast(cuts), "old_shard").where("middle >= low and middle < high")
        .select("doc_id", "size", "old_shard", "shard", *blocks),
        "dealt-documents",
    )
    blocks = ["old_shard", *blocks]
    before = _numbered_before(dealt, ["shard"], blocks, F.count("*"), "rows_before")
    number = F.row_number().over(W.partitionBy("shard", *blocks).orderBy("doc_id")) - 1
    return dealt.join(F.broadcast(before), ["shard", *blocks]).select(
        "doc_id", "size", "old_shard", "shard", (F.col("rows_before") + number).cast("long").alias("slot"))


def rewrite_shards(docs: DataFrame, dealt: DataFrame, path: str, id_col: str = "doc_id") -> list[int]:
    """Write the documents of every shard that gained or lost any to
    ``path/shard=<n>``, with their slots, and return these shards' numbers.
    Files of other shards stay valid."""
    moves = dealt.where("old_shard <> shard").select(F.explode(F.array("old_shard", "shard")).alias("shard")).distinct()
    affected = sorted(r["shard"] for r in moves.collect())
    placed = dealt.where(F.col("shard").isin(affected)).select(F.col("doc_id").alias(id_col), "shard", "slot")
    # The texts are shuffled whatever the number of rows, so that cost grows evenly.
    docs.drop("shard", "slot").join(placed.hint("merge"), id_col).write.partitionBy("shard").parquet(path)
    return affected
