"""Groups of documents whose sets of word shingles are alike.

Documents walk down a number of independent random trees. At every level a
tree branches by one minwise token of the document's shingle set, so two sets
of similarity ``s`` stay together with probability ``s`` a level. The documents
of a small node are compared with each other by sketch, and promising pairs on
their full sets. The first three levels are taken at once, as no node is small
before. With 20 trees, the chance that two documents just at the threshold of
0.8 part in all of them is below one in a million.

A node that is still crowded is first dealt into parts that share some
documents, which joins large groups at little cost. What is left to find are
links of the documents outside the node's largest group. Where they are few,
they meet all others of the node, part by part, and no pair is lost. Where they
are many, the node branches further, by one token or two in turn. That way a
pair just at the threshold still meets below with a probability of about 0.6,
however deep the tree, so that one in some two thousand is missed over all
trees. Pages that only share boilerplate part within a few levels.

Only groups are wanted, not all pairs in them. Each document first tests its
best partner, which joins most groups. Documents that still have similar ones
outside their group are then compared exactly within their nodes, and each node
reports no more links than it takes to connect its documents. Documents with
equal sets are one document throughout.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.common import small
from lexitally.llm.components import connected_components
from lexitally.sources.storage import stored

TREES = 20
LEVELS = 3
# Minwise tokens of a sketch, kept as 16 bits each. Every tree has its own.
TOKENS = 64
FACTORS, OFFSETS = np.random.default_rng(5).integers(1, 2**32, (2, TOKENS, 1), dtype=np.uint32) | np.uint32(1)
# Largest node whose documents are compared with each other at once, and how
# many documents the parts of a larger one share, about. A long document takes
# one more place for each so many shingles.
NODE_SIZE = 1500
SHARED = 16
LONG = 10_000
# A crowded node branches while the documents outside its largest group fill
# more parts than this, down to the deepest level.
OUTER_PARTS = 8
DEEPEST = 40
# Documents whose shingles a task holds at a time, and shingles of a node that
# are compared at a time.
PART = 1000
SHINGLE_BLOCK = 1024


def _least_agreeing(threshold: float) -> int:
    """Agreeing tokens from which a pair is tested on its full sets: five
    standard deviations below what a pair at the threshold has."""
    return int(TOKENS * threshold - 5 * (TOKENS * threshold * (1 - threshold)) ** 0.5)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words of a text. Words
    are separated by ASCII white space and compared without regard to the case
    of A to Z. A text with fewer words has all of them as its one shingle."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _sketch(shingles: np.ndarray) -> bytes:
    """The minwise tokens of a shingle set."""
    low = (shingles ^ (shingles >> np.uint64(29))).astype(np.uint32)
    least = np.full(TOKENS, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 4096):
        x = low[start : start + 4096] * FACTORS + OFFSETS
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x2C1B3C6D)
        x ^= x >> np.uint32(13)
        np.minimum(least, x.min(axis=1), out=least)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype("<u2").tobytes()


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (batch.iloc[at : at + PART] for batch in batches for at in range(0, len(batch), PART))


def _profiles(size: int):
    def profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in _parts(batches):
            rows = []
            for text in docs["text"]:
                shingles = shingle_set(text, size)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), _sketch(shingles) if len(shingles) else b""))
            yield pd.DataFrame({"doc_id": docs["doc_id"]}).join(pd.DataFrame(rows, columns=["n_shingles", "key", "sketch"], index=docs.index))

    return profiles


def _part(parts: Column) -> Column:
    """The part, of so many, that a document belongs to."""
    return F.pmod(F.xxhash64("id", F.lit(1)), parts)


def _parts_of(n: Column) -> Column:
    """How many parts ``n`` documents make, two of which fit a node."""
    return F.ceil(n * 2.2 / NODE_SIZE)


def _nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tree nodes with at least two sets: those to compare, with crowded ones
    dealt into parts, as rows ``(node, id)``, and the crowded ones whole, as
    rows ``(node, id, places)``."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    path = F.substring(F.col("sketch"), F.col("tree") * (2 * LEVELS) + 1, F.lit(2 * LEVELS))
    places = F.expr(f"1 + n_shingles div {LONG}").alias("places")
    keyed = sets.select("id", "sketch", places, tree).select("id", "places", F.xxhash64("tree", path).alias("node"))
    sizes = stored(keyed.groupBy("node").agg(F.count("*").alias("sets"), F.sum("places").alias("n")).where("sets > 1").drop("sets"), "node-sizes")
    ready = keyed.join(small(sizes.where(F.col("n") <= NODE_SIZE).select("node")), "node")
    crowded = stored(keyed.join(small(sizes.where(F.col("n") > NODE_SIZE)), "node"), "crowded-nodes")
    parts = _parts_of(F.col("n"))
    shared = F.pmod(F.xxhash64("id"), F.floor(F.col("n") / SHARED)) == 0
    part = F.explode(F.when(shared, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(_part(parts))))
    dealt = crowded.select("node", "id", part.alias("part")).select(F.xxhash64("node", "part").alias("node"), "id")
    return ready.select("node", "id").unionByName(dealt), crowded.select("node", "id", "places")


def _branched(nodes: DataFrame) -> DataFrame:
    """The nodes one level below ``nodes (node, sketch, ...)``. Every node picks
    the tokens by which its documents branch: one, or two in every other node."""
    token = lambda k: F.pmod(F.xxhash64("node", F.lit(k)), F.lit(TOKENS)).cast("int")
    twice = F.pmod(F.xxhash64("node", F.lit(-1)), F.lit(2)) == 0
    below = nodes.withColumn("token", F.explode(F.when(twice, F.array_distinct(F.array(token(0), token(1)))).otherwise(F.array(token(0)))))
    value = F.substring(F.col("sketch"), F.col("token") * 2 + 1, F.lit(2))
    return below.withColumn("node", F.xxhash64("node", "token", value)).drop("token", "sketch")


def _facing(placed: DataFrame, largest: DataFrame) -> DataFrame:
    """Nodes ``(node, id)`` in which each set outside the largest group of a
    crowded node meets every other set of that node."""
    upto = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    pair = lambda a, b, kind: F.struct(a.alias("a"), b.alias("b"), F.lit(kind).alias("kind"))
    inner, outer = _part(F.col("inner")), _part(F.col("outer"))
    with_inner = F.transform(upto("inner"), lambda part: pair(outer, part, 0))
    with_outer = F.transform(F.filter(upto("outer"), lambda part: part != outer), lambda part: pair(F.least(outer, part), F.greatest(outer, part), 1))
    meets = F.when(F.col("component") == F.col("largest"), F.transform(upto("outer"), lambda part: pair(part, inner, 0))).otherwise(F.concat(with_inner, with_outer))
    dealt = placed.join(small(largest), "node").select("node", "id", F.explode(meets).alias("meets"))
    return dealt.select(F.xxhash64("node", "meets.a", "meets.b", "meets.kind").alias("node"), "id")


def _remaining(crowded: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Nodes ``(node, id)`` for what is left to find in crowded ones: links
    between sets that are not in one group yet."""
    placed = crowded.join(small(groups), "id")
    found = []
    for level in itertools.count(LEVELS):
        counts = placed.groupBy("node", "component").agg(F.sum("places").alias("n"))
        largest = counts.groupBy("node").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.max("n").alias("inside"), F.sum("n").alias("n"))
        parts = largest.where("n > inside").select("node", "largest", _parts_of(F.col("inside")).alias("inner"), _parts_of(F.col("n") - F.col("inside")).alias("outer"))
        parts = stored(parts, "crowded-parts")
        many = parts.where(F.col("outer") > (OUTER_PARTS if level < DEEPEST else 2**62)).select("node")
        if many.isEmpty():
            return reduce(DataFrame.unionByName, [*found, _facing(placed, parts)])
        found.append(_facing(placed, parts.join(small(many), "node", "left_anti")))
        placed = stored(_branched(placed.join(small(many), "node").join(sets.select("id", "sketch"), "id")), "crowded-groups")


def _similar(nodes: pd.DataFrame, threshold: float) -> Iterator[tuple[int, np.ndarray, int, np.ndarray, np.ndarray]]:
    """For each set that has any: its node, the node's ids, its place among
    them, and the places of sets with a similar sketch in other groups with
    the number of agreeing tokens."""
    least = _least_agreeing(threshold)
    for node, ids, sizes, groups, sketches in zip(*(nodes[c] for c in ("node", "id", "n_shingles", "component", "sketch"))):
        ids, sizes, groups = (np.asarray(x, np.int64) for x in (ids, sizes, groups))
        if (groups == groups[0]).all():
            continue
        tokens = np.frombuffer(b"".join(sketches), "<u2").reshape(-1, TOKENS)
        for i in range(len(ids)):
            agreeing = (tokens == tokens[i]).sum(axis=1)
            fits = np.minimum(sizes, sizes[i]) >= threshold * np.maximum(sizes, sizes[i]) - 1e-6
            others = np.flatnonzero((agreeing >= least) & fits & (groups != groups[i]))
            if len(others):
                yield node, ids, i, others, agreeing[others]


def _best_partners(threshold: float):
    def best_partners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for nodes in batches:
            rows = [(ids[i], ids[others[agreeing.argmax()]], agreeing.max()) for _, ids, i, others, agreeing in _similar(nodes, threshold)]
            yield pd.DataFrame(rows, columns=["id", "partner", "agreeing"], dtype="int64")

    return best_partners


def _unsettled(threshold: float):
    def unsettled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for nodes in batches:
            yield pd.DataFrame([(node, ids[i]) for node, ids, i, _, _ in _similar(nodes, threshold)], columns=["node", "id"], dtype="int64")

    return unsettled


def node_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever sets of a node are similar, directly or
    through others; at most one less than there are sets."""
    sizes, owner = np.array([len(s) for s in sets]), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Common shingles of all pairs at once: a product of the table that says
    # which set holds which shingle, taken a block of shingles at a time.
    common = np.flatnonzero(holders[shingle] > 1)
    common = common[np.argsort(shingle[common], kind="stable")]
    column = np.unique(shingle[common], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, SHINGLE_BLOCK):
        block = slice(*np.searchsorted(column, [first, first + SHINGLE_BLOCK]))
        holds = np.zeros((len(sets), SHINGLE_BLOCK), np.float32)
        holds[owner[common[block]], column[block] - first] = 1
        shared += holds @ holds.T
    seen, links = np.zeros(len(sets), bool), []
    for i in range(len(sets)):
        reached = [] if seen[i] else [i]
        seen[i] = True
        while reached:
            at = reached.pop()
            both = shared[at].astype(np.int64)
            new = np.flatnonzero((100 * both >= percent * (sizes[at] + sizes - both)) & ~seen)
            seen[new] = True
            links += [(at, int(k)) for k in new]
            reached += new.tolist()
    return links


def _links_in_nodes(percent: int):
    # Read straight from Arrow's memory, as nodes hold many full sets.
    def links_in_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes in batches:
            for members, shingles in zip(nodes.column("id"), nodes.column("shingles")):
                ids = members.values.to_numpy()
                links = np.array(node_links([np.frombuffer(s.as_buffer(), np.uint64) for s in shingles.values], percent), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(ids[links[:, 0]]), pa.array(ids[links[:, 1]])], ["a", "b"])

    return links_in_nodes


def _linked(percent: int):
    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            keep = []
            for left, right in zip(pairs["left"], pairs["right"]):
                left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield pairs.loc[keep, ["a", "b"]]

    return linked


def _full_sets(size: int):
    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs in _parts(batches):
            yield pd.DataFrame({"id": docs["doc_id"], "shingles": [shingle_set(t, size).tobytes() for t in docs["text"]]})

    return full_sets


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups (id, component)`` after joining those that ``links`` connect."""
    sized = small(groups)
    of = lambda side: sized.select(F.col("id").alias(side), F.col("component").alias(f"{side}_group"))
    between = links.join(of("a"), "a").join(of("b"), "b").select(F.col("a_group").alias("a"), F.col("b_group").alias("b")).distinct()
    into = connected_components(stored(between, "links")).select(F.col("id").alias("component"), F.col("component").alias("into"))
    return groups.join(into, "component", "left").select("id", F.coalesce("into", "component").alias("component"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents linked by a similarity of ``percent`` or more:
    ``(doc_id, n_shingles, component_id, kept)``.

    Similarity is the number of common shingles over that of all shingles of
    both. A group holds whatever is linked directly or through others; it is
    named by its smallest id, and that document is the one to keep.

    Null texts and texts without words have no shingles and are linked with
    nothing. Rows that repeat an id count as one document. Rows without an id
    stay on their own unless their words equal another's. Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profiles = stored(texts.mapInPandas(_profiles(size), "doc_id long, n_shingles long, key binary, sketch binary"), "shingle-sketches")
    sets = stored(
        profiles.where("n_shingles > 0 and doc_id is not null")
        .groupBy("key").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "shingle-sets",
    )
    nodes, crowded = _nodes(sets)

    def with_sketches(nodes: DataFrame) -> DataFrame:
        return stored(nodes.join(sets, "id").select("node", "id", "n_shingles", "sketch"), "tree-nodes")

    def members(nodes: DataFrame, groups: DataFrame) -> DataFrame:
        known = nodes.join(small(groups), "id").groupBy("node").agg(F.collect_list(F.struct("id", "n_shingles", "component", "sketch")).alias("m"))
        return known.select("node", "m.id", "m.n_shingles", "m.component", "m.sketch")

    def full_sets(ids: DataFrame) -> DataFrame:
        wanted = texts.join(small(ids.select(F.col("id").alias("doc_id")).distinct()), "doc_id", "left_semi")
        return stored(wanted.mapInPandas(_full_sets(size), "id long, shingles binary"), "full-sets")

    def settled(nodes: DataFrame, groups: DataFrame) -> DataFrame:
        """``groups`` after joining all that have similar sets in a node."""
        unsettled = stored(members(nodes, groups).mapInPandas(_unsettled(threshold), "node long, id long"), "unsettled")
        together = unsettled.join(full_sets(unsettled), "id").groupBy("node").agg(F.collect_list(F.struct("id", "shingles")).alias("m"))
        links = together.select("m.id", "m.shingles").mapInArrow(_links_in_nodes(percent), "a long, b long")
        return stored(_joined(groups, links), "components")

    threshold = 0.01 * percent
    nodes = with_sketches(nodes)
    groups = stored(nodes.select("id", F.col("id").alias("component")).distinct(), "components")
    best = members(nodes, groups).mapInPandas(_best_partners(threshold), "id long, partner long, agreeing long")
    best = best.groupBy("id").agg(F.max_by("partner", F.struct("agreeing", "partner")).alias("partner"))
    pairs = stored(best.select(F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b")).distinct(), "pairs")
    full = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")))
    links = (
        pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(full.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        .mapInPandas(_linked(percent), "a long, b long")
    )
    groups = settled(nodes, stored(_joined(groups, links), "components"))
    if not crowded.isEmpty():
        groups = settled(with_sketches(_remaining(crowded, groups, sets)), groups)
    named = sets.join(groups, "id", "left").select("key", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return (
        profiles.select("doc_id", "n_shingles", "key").join(named, "key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates. Takes the
    options of :func:`near_duplicate_groups`."""
    groups = near_duplicate_groups(docs, id_col, **options)
    dropped = stored(groups.where("not kept and doc_id is not null").select(F.col("doc_id").alias(id_col)).distinct(), "near-duplicates")
    return docs.join(small(dropped, 2_000_000), id_col, "left_anti")
