"""Resharding and vector search, held against exhaustive computation."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from lexitally.llm import vector_search
from lexitally.llm.components import connected_components
from lexitally.llm.queries import resharded_documents
from lexitally.llm.resharding import cheapest_flow, reshard, rewrite_shards
from lexitally.llm.vector_search import fixed_point, top_inner_products


def test_flow_is_the_cheapest():
    rng = random.Random(1)
    for _ in range(20):
        supply = [rng.randint(0, 3) for _ in range(3)]
        capacity = [sum(supply) // 2, sum(supply) - sum(supply) // 2]
        cost = [[rng.randint(0, 5) for _ in capacity] for _ in supply]
        sent = cheapest_flow(supply, capacity, cost)
        assert [sum(row) for row in sent] == supply and [sum(col) for col in zip(*sent)] == capacity
        choices = [x for x in itertools.product(*[range(s + 1) for s in supply]) if sum(x) == capacity[0]]
        best = min(sum(a * c[0] + (s - a) * c[1] for a, s, c in zip(x, supply, cost)) for x in choices)
        assert sum(n * c for row, costs in zip(sent, cost) for n, c in zip(row, costs)) == best


def test_shards_are_equal_and_little_moves(spark, scratch):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randint(0, 500), i % 10 // 4) for i in range(2000)] + [(5000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old int")
    dealt = reshard(docs, F.col("old"), shards=4).cache()
    found = dealt.collect()
    sizes = np.bincount([r["shard"] for r in found], [r["size"] for r in found])
    assert len(found) == len(rows) and sizes.max() - sizes.min() < 1500
    for shard in range(4):
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in found)))
    old = np.bincount([r["old_shard"] for r in found], [r["size"] for r in found], minlength=4)
    moved = sum(r["size"] for r in found if r["old_shard"] != r["shard"])
    assert moved <= np.maximum(old - sizes.mean(), 0).sum() + 1500
    affected = rewrite_shards(docs, dealt, f"{scratch}/shards")
    written = spark.read.parquet(f"{scratch}/shards")
    assert affected == [0, 1, 2, 3] and written.count() == len(rows)
    assert reshard(docs.limit(0), F.col("old"), shards=4).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_keep_their_place(spark, scratch):
    rows = [(None if i % 3 == 0 else i // 4, f"text {i}", f"source {i % 7}") for i in range(300)] + [(1, "same", "a")] * 3
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    found = resharded_documents(spark, scratch).collect()
    count = lambda pairs: sorted(pairs, key=str)
    assert count((r["doc_id"], r["text_crc32"]) for r in found) == count((i, zlib.crc32(text.encode())) for i, text, _ in rows)
    assert len({(r["shard"], r["slot"]) for r in found}) == len(rows)


def test_repeated_queries_have_all_their_results(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 20)
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(100)], "id long, vector array<long>")
    asked = vectors.where("id = 7")
    found = top_inner_products(vectors, asked.union(asked), k=5).collect()
    assert sorted((r["rank"], r["vec_id"]) for r in found) == [(rank, 100 - rank) for rank in range(1, 6) for _ in range(2)]


def test_search_equals_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "WAVE", 3)
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.3, (1000, 8)).round(2)
    vectors[500:520] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [None] * 8), (2002, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "id long, embedding array<double>").select("id", fixed_point("embedding").alias("vector"))
    found = top_inner_products(table, table.where("id % 20 = 0"), k=5).orderBy("query_id", "rank").collect()
    whole = np.floor(1024 * vectors).astype(int)
    expected = []
    for q in range(0, 1000, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(1000), -scores)) if i != q][:5]
        expected += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    assert [tuple(r) for r in found] == expected
    assert top_inner_products(table.limit(0), table, k=5).count() == 0


def test_search_of_vectors_of_several_lengths_and_of_other_columns(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 2)
    rows = [(1, [1], 0, "a"), (1, [1], 0, "b"), (2, [0, 5], 0, "c"), (3, [2, 1, 9], 0, "d"), (4, [], 0, "e")]
    table = spark.createDataFrame(rows, "id long, vector array<long>, number int, shard string")
    found = top_inner_products(table, table.where("id = 3"), k=4).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(3, 1, 2, 5), (3, 2, 1, 2), (3, 3, 1, 2), (3, 4, 4, 0)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (7, 6)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 140)}
