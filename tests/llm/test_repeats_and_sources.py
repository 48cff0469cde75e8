"""Copied passages, periodic runs and source divergence, held against plain
restatements of what they return."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from lexitally.llm import copied_passages
from lexitally.llm.copied_passages import without_copied_passages
from lexitally.llm.periodic_runs import periodic_runs, runs_of
from lexitally.llm.source_divergence import source_divergence

# A table with columns of its own for names that the operators use inside.
DOCS = "doc_id long, text string, lang string, source string, found int, runs string, bucket string, term string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, 1, "x", "x", "x") for i, t, lang, source in rows], DOCS)


def vocabulary(rng, words):
    return " ".join(rng.choice("abcdefghijklmnop") + rng.choice("äbc") for _ in range(words))


def plain_rest(texts, window):
    first = {}
    runs = {i: [tuple(t.split()[k : k + window]) for k in range(len(t.split()) - window + 1)] for i, t in texts.items()}
    for i in sorted(texts):
        for run in runs[i]:
            first.setdefault(run, i)
    rest = {}
    for i, text in texts.items():
        gone = {w for k, run in enumerate(runs[i]) if first[run] < i for w in range(k, k + window)}
        rest[i] = ([w for k, w in enumerate(text.split()) if k not in gone], len(gone))
    return rest


@pytest.mark.parametrize("crowd, portion", [(8, 12_000_000), (1, 400)])
def test_copied_passages_equal_a_plain_search(spark, monkeypatch, crowd, portion):
    monkeypatch.setattr(copied_passages, "CROWD", crowd)
    monkeypatch.setattr(copied_passages, "PORTION", portion)
    rng = random.Random(3)
    shared = [vocabulary(rng, n) for n in (9, 10, 11, 30)]
    texts = {}
    for i in range(80):
        parts = [rng.choice(shared) if rng.random() < 0.5 else vocabulary(rng, rng.randint(0, 12)) for _ in range(4)]
        texts[i] = "\n".join(parts) if i % 9 else texts.get(i - 3, "")
    got = without_copied_passages(documents(spark, [(i, t, "en", "a") for i, t in texts.items()]), window=10).collect()
    want = plain_rest(texts, 10)
    assert {r["doc_id"]: (r["text"].split(), r["n_removed"]) for r in got} == want
    assert sum(n for _, n in want.values()) > 100


def test_copied_passages_of_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    rows = [(None, text), (1, None), (2, ""), (3, text), (3, text), (4, " " + text), (5, "x " * 30_000), (6, "one  two")]
    got = without_copied_passages(documents(spark, [(i, t, None, None) for i, t in rows])).collect()
    assert sorted((r["doc_id"], r["text"].strip(), r["n_words"], r["n_removed"]) for r in got) == [
        (1, "", 0, 0), (2, "", 0, 0), (3, text, 60, 0), (3, text, 60, 0), (4, "", 60, 60), (5, ("x " * 30_000).strip(), 30_000, 0), (6, "one  two", 2, 0)]
    assert without_copied_passages(documents(spark, [])).count() == 0


def plain_runs(words, min_words=6):
    """All runs, by trying every period from every place."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        for start in range(len(words) - q):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[start : end + q]
            before = start and words[start - 1] == words[start - 1 + q]
            shorter = any(run[r:] == run[:-r] for r in range(1, q))
            if len(run) >= max(min_words, 4 * q) and not before and not shorter:
                found.append((start, len(run), q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_search():
    rng, n_runs = random.Random(1), 0
    for _ in range(400):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += [rng.randrange(3) for _ in range(rng.randint(1, 9))] * rng.randint(1, 7)
        want = plain_runs(words)
        n_runs += len(want)
        assert runs_of(np.array(words, np.int64)) == want
    assert n_runs > 300
    # Fibonacci words are as repetitive as a text can be without a fourth power.
    a, b = [0], [0, 1]
    while len(b) < 300:
        a, b = b, b + a
    assert runs_of(np.array(b, np.int64)) == plain_runs(b)


def test_periodic_runs_of_odd_rows(spark):
    rows = [(None, "a " * 6), (1, None), (2, " \n"), (3, "z a b\ta b a  b a b a c"), (3, "a a a a a"), (4, "long " * 60_000)]
    got = periodic_runs(documents(spark, [(i, t, None, None) for i, t in rows])).collect()
    assert sorted(((r["doc_id"] or 0, r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in got), key=str) == [
        (0, 6, [(0, 6, 1)], "a"), (1, 0, [], ""), (2, 0, [], ""), (3, 11, [(1, 9, 2)], "z a b c"), (3, 5, [], "a a a a a"),
        (4, 60_000, [(0, 60_000, 1)], "long")]
    assert periodic_runs(documents(spark, [])).count() == 0


def plain_divergence(rows, min_docs, top):
    groups, holders = {}, {}
    for _, text, lang, source in rows:
        words = [w for w in (text or "").lower().split() if w.isalpha()]
        groups.setdefault((lang or "", source or ""), Counter()).update(words)
        holders.setdefault(lang or "", Counter()).update(set(words))
    found = []
    for lang, held in holders.items():
        kept = [w for w, n in held.items() if n >= min_docs]
        counts = {s: {w: c[w] for w in kept} for (of, s), c in groups.items() if of == lang}
        share = lambda c: {w: 1 + 10**9 * (c[w] + 5) // (sum(c.values()) + 5 * len(kept)) for w in kept}
        whole = share({w: sum(c[w] for c in counts.values()) for w in kept})
        shares = {s: share(c) for s, c in counts.items()}
        for s, p in shares.items():
            pairs = [(-sum(abs(p[w] - q[w]) for w in kept), o) for o, q in shares.items() if o != s]
            terms = [(whole[w] - p[w], w) for w in kept if counts[s][w] and p[w] > whole[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, s, part, item, -value, rank + 1) for rank, (value, item) in enumerate(items)]
    return sorted(found)


def test_source_divergence_equals_a_plain_sum(spark):
    rng = random.Random(5)
    rows = [(i, vocabulary(rng, rng.randint(0, 25)), rng.choice("de"), rng.choice("abcdefg")) for i in range(150)]
    # A language whose words are all rare, and rows without one value or more.
    rows += [(200, "rare", "x", "a"), (201, None, "x", "b"), (202, "AB ab", None, None), (None, "ab Ab", None, "c"), (203, "ab", "d", None)]
    got = sorted(map(tuple, source_divergence(documents(spark, rows), min_docs=2, top_terms=7).collect()))
    assert got == plain_divergence(rows, 2, 7)
    assert {r[2] for r in got} == {"pair", "term"} and ("x", "a", "pair", "b", 0, 1) in got
    assert source_divergence(documents(spark, [])).count() == 0
