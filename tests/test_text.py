"""Token semantics on hand-built rows, including the awkward ones."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from lexitally.functions.text import contains_word, scrub_text, token_count, tokenize, word_places
from lexitally.operators import counts, targets, tokens
from lexitally.operators.vocabulary import article_term_counts
from lexitally.sources.targets import targets_from_words

# Edge rows: case, punctuation, digits, underscores, control characters,
# non-ASCII letters, emoji, HTML entities, empty, punctuation-only and NULL.
EDGE_TEXTS = [
    "the the the",
    "The THE the",
    "Asia's vice-president",
    "U.S. 3.5% a_b",
    "the\tpresident\nAsia",
    "café naïve 中文",
    "",
    "?! --",
    None,
    "  Asian  presidents ",
    "AT&amp;T #39;s a\\b",
    "a\x0bb c\U0001F600d",
]

EXPECTED_TOKENS = [
    ["the", "the", "the"],
    ["The", "THE", "the"],
    ["Asia", "s", "vice", "president"],
    ["U", "S", "3", "5", "a", "b"],
    ["the", "president", "Asia"],
    ["caf", "na", "ve"],
    [],
    [],
    None,
    ["Asian", "presidents"],
    ["AT", "amp", "T", "39", "s", "a", "b"],
    ["a", "b", "c", "d"],
]


def python_tokens(text):
    """Brute-force tokenizer: maximal runs of ASCII letters and digits."""
    return None if text is None else re.findall(r"[A-Za-z0-9]+", text)


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(i, t) for i, t in enumerate(EDGE_TEXTS)]
    return spark.createDataFrame(rows, "id long, text string")


def test_tokenize_matches_expected_and_brute_force(edge):
    got = {r["id"]: r["tokens"] for r in edge.select("id", tokenize("text").alias("tokens")).collect()}
    for i, text in enumerate(EDGE_TEXTS):
        assert got[i] == EXPECTED_TOKENS[i], text
        assert got[i] == python_tokens(text)


def test_edge_fixture_totals(edge):
    assert counts.total_words(edge, "text").first()["total_words"] == 35
    assert counts.word_counts(edge, "text").count() == 24


def test_token_count_is_zero_for_null_and_empty(edge):
    got = {r["id"]: r["n"] for r in edge.select("id", token_count("text").alias("n")).collect()}
    assert got[8] == 0 and got[6] == 0 and got[7] == 0
    assert got[0] == 3 and got[10] == 7


def test_scrub_text_keeps_length_and_whitespace(edge):
    rows = edge.select("id", "text", scrub_text("text").alias("clean")).collect()
    for r in rows:
        if r["text"] is None:
            assert r["clean"] is None
            continue
        assert len(r["clean"]) == len(r["text"])
        expected = re.sub(r"[^A-Za-z0-9 \t\n\x0b\x0c\r]", " ", r["text"])
        assert r["clean"] == expected
    by_id = {r["id"]: r["clean"] for r in rows}
    assert by_id[4] == "the\tpresident\nAsia"
    assert by_id[11] == "a\x0bb c d"


def test_contains_word_is_exact_and_never_null(edge):
    got = {r["id"]: r["has"] for r in edge.select("id", contains_word("text", "the").alias("has")).collect()}
    assert got[0] is True and got[1] is True and got[4] is True
    assert got[8] is False  # NULL text
    assert got[9] is False and got[2] is False
    for word in ["", "U.S.", " the", "Asia's"]:
        assert edge.where(contains_word("text", word)).count() == 0


def test_contains_word_underscore_separates(spark):
    df = spark.createDataFrame([("the_x",), ("theory them",), ("The",)], "text string")
    got = [r["has"] for r in df.select(contains_word("text", "the").alias("has")).collect()]
    assert got == [True, False, False]


def test_select_text_keeps_rows_and_rejects_missing_column(spark):
    df = spark.createDataFrame([(1, None), (1, " x "), (2, "y")], "k long, title string")
    out = tokens.select_text(df, "title", ["k"])
    assert out.columns == ["k", "description"]
    assert [tuple(r) for r in out.collect()] == [(1, None), (1, " x "), (2, "y")]
    with pytest.raises(ValueError):
        tokens.select_text(df, "body", ["k"])


def test_explode_tokens_keeps_key_and_repeats(edge):
    rows = tokens.explode_tokens(edge, "text", ["id"]).collect()
    assert len(rows) == 35
    assert sum(1 for r in rows if r["id"] == 0) == 3
    assert all(r["word"] for r in rows)


def test_documents_versus_occurrences(spark, edge):
    wanted = targets_from_words(spark, ["president", "the", "Asia"])
    docs = {r["word"]: r["word_count"] for r in targets.target_counts(edge, wanted, "text", "documents").collect()}
    occ = {r["word"]: r["word_count"] for r in targets.target_counts(edge, wanted, "text", "occurrences").collect()}
    assert docs == {"president": 2, "the": 3, "Asia": 2}
    assert occ == {"president": 2, "the": 5, "Asia": 2}


def test_words_repeated_within_and_across_rows(spark):
    texts = ["red fish, blue fish; RED fish", None, "one fish (blue)", "- - -"]
    df = spark.createDataFrame([(t,) for t in texts], "description string")
    vocab = {r["word"]: r["word_count"] for r in counts.word_counts(df).collect()}
    assert vocab == {"fish": 4, "blue": 2, "red": 1, "RED": 1, "one": 1}
    top = counts.top_words(counts.word_counts(df), 3).collect()
    assert [(r["word"], r["word_count"]) for r in top] == [("fish", 4), ("blue", 2), ("RED", 1)]


def test_null_word_literal_never_matches(edge):
    assert edge.where(F.array_contains(tokenize("text"), F.lit(None).cast("string"))).count() == 0


def test_counts_accept_token_lists(spark, edge):
    tokenized = edge.select("id", tokenize("text").alias("tokens"))
    assert sorted(counts.word_counts(tokenized, "tokens").collect()) == sorted(counts.word_counts(edge, "text").collect())
    assert counts.total_words(tokenized, "tokens").first()[0] == 35
    wanted = targets_from_words(spark, ["the", "Asia"])
    assert targets.target_counts(tokenized, wanted, "tokens").collect() == targets.target_counts(edge, wanted, "text").collect()


def test_places_of_words_in_a_row(spark):
    rows = spark.createDataFrame([(1, "b a b a-b"), (2, ""), (3, None), (4, "x")], "id int, text string")
    found = {r["id"]: r["places"] for r in rows.select("id", word_places(tokenize("text")).alias("places")).collect()}
    assert found == {1: [("a", [2, 4]), ("b", [1, 3, 5])], 2: [], 3: None, 4: [("x", [1])]}


def test_words_of_an_article_are_counted_in_its_row(spark):
    articles = spark.createDataFrame([(i, f"w{i} the the") for i in range(5)], "article_id long, description string")
    counted = article_term_counts(articles)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "HashAggregate" not in plan
    assert sorted(map(tuple, counted.collect())) == sorted([(i, f"w{i}", 1) for i in range(5)] + [(i, "the", 2) for i in range(5)])
