"""Telling which language a document is written in.

A text is the average of the embeddings of its subwords, which are runs of two
to four bytes of its lower-case words, hashed into a fixed number of buckets.
A linear softmax over that average gives the languages' probabilities. Both
layers are trained by stochastic gradient descent on a bounded sample of
labelled documents. A part of the sample is held back to scale the scores, and
to find the score below which a text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.common import sampled_texts

BUCKETS = 1 << 15
DIMENSIONS = 16
RUNS = (2, 3, 4)
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
# Bytes of other ASCII characters than letters separate words.
_BYTES = np.array([b if chr(b).isalpha() or b >= 128 else 32 for b in range(256)], np.uint32)


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter of any alphabet; ``½`` and ``²`` are none."""
    return any(found[0].isalpha() for found in _LETTER.finditer(text or ""))


def subwords(text: str) -> np.ndarray:
    """The bucket of every subword of a text."""
    found = _BYTES[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    out, run = [], found[:-1]
    for length in range(2, max(RUNS) + 1):
        run = run[: len(found) - length + 1] * np.uint32(257) + found[length - 1 :]
        out.append((run * np.uint32(2654435761) >> np.uint32(7)) % np.uint32(BUCKETS))
    return np.concatenate(out)


@dataclass
class LanguageModel:
    """``scores`` holds each bucket's contribution to each language's score."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    scale: float = 1.0
    least_score: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        return self.scores[subwords(text)].mean(axis=0) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a
        text without letters."""
        if not has_letter(text):
            return UNKNOWN, 0.0
        p = _softmax(self.scale * self.logits(text)[None])[0]
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 5, rate: float = 0.5, rejected_share: float = 0.001) -> LanguageModel:
    """Fit a model to labelled texts. Every tenth text is held back for
    calibration. ``rejected_share`` is the share of correctly labelled texts
    that may fall below the score for rejection."""
    rng = np.random.default_rng(0)
    languages = sorted(set(labels))
    target = np.array([languages.index(label) for label in labels])
    features = [np.unique(subwords(t), return_counts=True) for t in texts]
    order = rng.permutation(len(texts))
    held, fit = (order[::10], order[np.arange(len(order)) % 10 > 0]) if len(texts) >= 50 else (order, order)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(fit):
            buckets, counts = features[i]
            share = counts / counts.sum()
            average = share @ embeddings[buckets]
            error = _softmax((average @ weights + bias)[None])[0]
            error[target[i]] -= 1
            embeddings[buckets] -= step * 20 * share[:, None] * (weights @ error)
            weights -= step * np.outer(average, error)
            bias -= 0.01 * step * error
    model = LanguageModel(languages, (embeddings @ weights).astype(np.float32), bias.astype(np.float32))

    logits = np.stack([model.logits(texts[i]) for i in held])
    loss = lambda scale: -np.log(_softmax(scale * logits)[np.arange(len(held)), target[held]] + 1e-9).mean()
    model.scale = float(min(2.0 ** np.arange(-3, 4), key=loss))
    best = _softmax(model.scale * logits)
    right = best.argmax(axis=1) == target[held]
    if right.any():
        # Texts in two languages score low but are no noise: only scores near
        # those of a blind guess count against a text.
        model.least_score = min(float(np.quantile(best.max(axis=1)[right], rejected_share)), 1.5 / len(languages))
    return model


def held_out(id_col: str = "doc_id"):
    """Whether a document belongs to the fifth that is never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 1000
) -> DataFrame:
    """``docs`` with the columns ``held_out``, ``lang_pred``, ``score`` and
    ``lang_rejected``; columns of these names are replaced.

    The model learns from at most ``per_language`` labelled documents of each
    language, none of them held out, and reads nothing but their texts. It is
    sent to every task. ``lang_pred`` is ``und`` for null texts and texts
    without a letter; these are rejected, as are texts whose score is below
    any to be expected. Repeated rows get equal results. Without labelled
    documents, every language is ``und`` and nothing but texts without letters
    is rejected.
    """
    labelled = docs.where(~held_out(id_col) & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sample = sampled_texts(labelled, id_col, [text_col, lang_col], per_language, by=lang_col)
    texts, labels = [r[0] for r in sample], [r[1] for r in sample]
    model = docs.sparkSession.sparkContext.broadcast(train(texts, labels) if texts else None)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                lettered = has_letter(text)
                lang, score = model.value.predict(text) if model.value else (UNKNOWN, 0.0)
                rows.append((lang, score, not lettered or bool(model.value) and score < model.value.least_score))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

    kept = [c for c in docs.columns if c not in ("held_out", "lang_pred", "score", "lang_rejected")]
    return (
        docs.select(*kept, held_out(id_col).alias("held_out"), predict(F.col(text_col)).alias("prediction_"))
        .select(*kept, "held_out", "prediction_.lang_pred", "prediction_.score", F.col("prediction_.rejected").alias("lang_rejected"))
    )
