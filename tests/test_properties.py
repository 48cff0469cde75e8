"""Laws of the counts on generated text, against a brute-force tokenizer.

Each example builds one DataFrame of generated rows, so a handful of
examples covers thousands of texts with a few Spark jobs.
"""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexitally.functions.text import contains_word, token_count, tokenize
from lexitally.operators import counts, targets

# Characters the generated texts are drawn from: letters and digits, case
# variants, every kind of separator, control white space, non-ASCII letters,
# CJK, an emoji and a backslash.
ALPHABET = list("abcTheTHE019 _-.'&;#\t\n\r\x0b\x0c") + ["é", "ï", "中", "\U0001F600", "\\"]

texts = st.lists(
    st.one_of(st.none(), st.text(alphabet=st.sampled_from(ALPHABET), max_size=40)),
    min_size=1,
    max_size=300,
)
words = st.lists(st.sampled_from(["the", "The", "THE", "a", "b", "0", "e_", "", "caf", " the", None]), max_size=6)


def brute_tokens(text):
    return [] if text is None else re.findall(r"[A-Za-z0-9]+", text)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=texts, wanted=words)
def test_counts_obey_their_laws(spark, rows, wanted):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "id long, description string")

    got = {r["id"]: r["t"] for r in df.select("id", tokenize("description").alias("t")).collect()}
    for i, t in enumerate(rows):
        assert got[i] == (None if t is None else brute_tokens(t))

    expected = Counter(w for t in rows for w in brute_tokens(t))
    vocab = {r["word"]: r["word_count"] for r in counts.word_counts(df).collect()}
    assert vocab == dict(expected)
    total = counts.total_words(df).first()["total_words"]
    assert total == sum(expected.values()) == sum(vocab.values())
    assert df.agg(F.sum(token_count("description"))).first()[0] == total

    shuffled = {r["word"]: r["word_count"] for r in counts.word_counts(df.repartition(7)).collect()}
    assert shuffled == vocab

    docs = {r["word"]: r["doc_count"] for r in counts.word_doc_counts(df).collect()}
    assert docs.keys() == vocab.keys()
    assert all(1 <= docs[w] <= vocab[w] for w in vocab)
    both = {r["word"]: (r["word_count"], r["doc_count"]) for r in counts.word_and_doc_counts(df).collect()}
    assert both == {w: (vocab[w], docs[w]) for w in vocab}

    by_doc = [(r["word"], r["word_count"]) for r in targets.target_counts(df, wanted, measure="documents").collect()]
    by_occ = [(r["word"], r["word_count"]) for r in targets.target_counts(df, wanted, measure="occurrences").collect()]
    assert [w for w, _ in by_doc] == wanted == [w for w, _ in by_occ]
    for (w, d), (_, o) in zip(by_doc, by_occ):
        assert d <= o
        assert o == vocab.get(w, 0)
        assert d == (df.where(contains_word("description", w)).count() if w is not None else 0)

    top = [(r["word"], r["word_count"]) for r in counts.top_words(counts.word_counts(df), 5).collect()]
    assert top == sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
