"""Finding passwords, keys and tokens in documents.

Rules find secrets by their form. A small convolutional network reads every
other long string of letters and digits, whole and with what surrounds it, and
adds those that look like the secrets the rules have found. It learns from all
such findings, however rare they are, against every different long word of all
other text. These strings are dealt at random into parts of bounded size, which
are learnt side by side; the network is the mean of what the parts have learnt.
As a string that no rule matches may still be a secret, no network judges
strings that it was taught to be harmless: there are two, each taught half of
the other words, and each judges the other's half. The score from which one
reports is the one that finds a given share of all secrets held back from training.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.common import portions
from lexitally.sources.storage import stored

# What the rules look for, the part that must have a least length, and that
# length. The kinds' order is that of spans that begin together.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
RULES = {
    "assign": (ASSIGN, 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]{14,}"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
MODEL = "model"
# Words that stand in every assignment, to pass over other texts quickly.
_NAMES = ("password", "passwd", "secret", "token", "api")
# Strings the network reads: long, with a digit and a letter.
_CANDIDATE, _DIGIT, _LETTER = re.compile(r"[A-Za-z0-9+/_=-]{16,}"), re.compile("[0-9]"), re.compile("[A-Za-z]")
LONG_WORD = 8
# White space by code point; the last place stands for all that follow.
_SPACES = np.array([chr(c).isspace() for c in range(0x3002)])

BEFORE, INSIDE, AFTER = 16, 40, 8
LENGTH = BEFORE + INSIDE + AFTER
WIDTH, FILTERS = 3, 16
# Share of the secrets that the network has to find.
RECALL = 0.98
# Error below which a string leaves the filters as they are.
CERTAIN = 0.01
# Strings scored at a time.
ROWS = 1000
# Fewest steps of training, so that a few examples are learnt as well.
STEPS = 500
# Strings learnt in one part, secrets among them at least (all, if there are
# fewer), and how often the parts' networks are joined.
PART, PART_SECRETS, ROUNDS = 50_000, 1000, 2
# Characters that are searched for words at a time, and words a task holds
# before it passes the different ones on.
SEARCHED, HELD_WORDS = 500_000, 300_000

Span = tuple[str, int, int]


def rule_spans(text: str) -> list[Span]:
    """Secrets found by the rules, as ``(kind, start, end)`` in characters."""
    lower, found = text.lower(), []
    for kind, (pattern, group, least) in RULES.items():
        if kind != "assign" or any(name in lower for name in _NAMES):
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda span: span[1])


def _candidates(text: str, spans: list[Span]) -> list[Span]:
    """Strings for the network to judge: those that touch none of ``spans``."""
    mixed = (m for m in _CANDIDATE.finditer(text) if _DIGIT.search(m[0]) and _LETTER.search(m[0]))
    return [(MODEL, *m.span()) for m in mixed if not any(a < m.end() and m.start() < b for _, a, b in spans)]


def _windows(start: int, end: int) -> list[tuple[int, int]]:
    """Overlapping pieces of a string that the network can read whole."""
    last = max(start, end - INSIDE)
    return [(at, min(end, at + INSIDE)) for at in [*range(start, last, INSIDE // 2), last]]


def _characters(text: str, start: int, end: int) -> bytes:
    """A string and what surrounds it as bytes of a fixed length, with all
    beyond ASCII alike. The string comes first, then what follows it, then what
    precedes it, so that equal strings are neighbours when sorted."""
    parts = text[start : min(end, start + INSIDE)].ljust(INSIDE), text[end : end + AFTER].ljust(AFTER), text[max(0, start - BEFORE) : start].rjust(BEFORE)
    return np.minimum(np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32), 127).astype(np.uint8).tobytes()


def _rows(characters: Iterable[bytes]) -> np.ndarray:
    """Such bytes as rows in the order of the text."""
    return np.roll(np.frombuffer(b"".join(characters), np.uint8).reshape(-1, LENGTH), BEFORE, axis=1)


def _half(text: str, start: int, end: int) -> int:
    """Which network was taught a string."""
    return zlib.crc32(_characters(text, start, end)[:INSIDE]) % 2


def _long_words(texts: list[str], spans: list[list[Span]]) -> np.ndarray:
    """What ``_characters`` gives for each long word that no span touches."""
    gap = " " * BEFORE
    codes = np.frombuffer((gap + gap.join(texts) + " " * LENGTH).encode("utf-32-le"), np.uint32)
    edges = np.flatnonzero(np.diff(~_SPACES[np.minimum(codes, len(_SPACES) - 1)])) + 1
    starts, ends = edges[::2], edges[1::2]
    chosen, at = ends - starts >= LONG_WORD, BEFORE
    for text, found in zip(texts, spans):
        for _, start, end in found:
            chosen[np.searchsorted(ends, at + start, "right") : np.searchsorted(starts, at + end)] = False
        at += len(text) + BEFORE
    starts, ends = starts[chosen, None], ends[chosen, None]
    plain, inside = np.minimum(codes, 127).astype(np.uint8), starts + np.arange(INSIDE)
    return np.hstack([np.where(inside < ends, plain[inside], ord(" ")).astype(np.uint8), plain[ends + np.arange(AFTER)], plain[starts + np.arange(-BEFORE, 0)]])


@dataclass
class SecretModel:
    """A convolution over characters, the greatest value of each filter, and
    a logistic layer."""

    filters: np.ndarray
    weights: np.ndarray
    least_score: float = 0.5

    def _values(self, rows: np.ndarray) -> np.ndarray:
        """What each filter makes of each place: (place, row, filter)."""
        places, columns = rows.shape[1] - WIDTH + 1, rows.T.astype(np.intp)
        values = self.filters[0].take(columns[:places], axis=0)
        for k in range(1, WIDTH):
            values += self.filters[k].take(columns[k : k + places], axis=0)
        return values

    def _score(self, top: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(top @ self.weights[:-1] + self.weights[-1], -30, 30)))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        parts = [rows[at : at + ROWS] for at in range(0, max(len(rows), 1), ROWS)]
        return np.concatenate([self._score(np.maximum(self._values(part).max(axis=0), 0)) for part in parts])

    def highest_score(self, text: str, start: int, end: int) -> float:
        """The score of the part of a string that looks most like a secret."""
        return float(self.scores(_rows(_characters(text, *window) for window in _windows(start, end))).max())

    def learn(self, rows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        values = self._values(rows)
        top = np.maximum(values.max(axis=0), 0)
        error = (self._score(top) - labels) / len(rows)
        # Strings that are known for certain would not move the filters.
        unsure = np.flatnonzero(np.abs(error) * len(rows) > CERTAIN)
        into_top = np.outer(error[unsure], self.weights[:-1]) * (top[unsure] > 0)
        self.weights -= rate * np.append(top.T @ error, error.sum())
        if len(unsure):
            at = values[:, unsure].argmax(axis=0)
            for k in range(WIDTH):
                used = np.take_along_axis(rows[unsure], at + k, axis=1).astype(np.intp) * FILTERS + np.arange(FILTERS)
                self.filters[k] -= rate * np.bincount(used.ravel(), into_top.ravel(), self.filters[k].size).reshape(-1, FILTERS)


def new_model() -> SecretModel:
    """A model that has learnt nothing yet."""
    rng = np.random.default_rng(0)
    return SecretModel(rng.normal(0, 0.1, (WIDTH, 128, FILTERS)).astype(np.float32), rng.normal(0, 0.3, FILTERS + 1))


def train(rows: np.ndarray, labels: np.ndarray, start: SecretModel | None = None, recall: float = RECALL, batch: int = 128) -> SecretModel:
    """Fit a model to labelled strings, going on from ``start``. Rare secrets
    are repeated until they make up a fifth. The least score is the one that
    ``recall`` of the secrets reach."""
    start = start or new_model()
    model = SecretModel(start.filters.copy(), start.weights.copy())
    secrets, others = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    fit = np.concatenate([np.resize(secrets, max(len(secrets), len(others) // 4)) if len(secrets) else secrets, others])
    rng = np.random.default_rng(0)
    for _ in range(max(1, STEPS * batch // max(len(fit), batch))):
        fit = rng.permutation(fit)
        for i in range(0, len(fit), batch):
            model.learn(rows[fit[i : i + batch]], labels[fit[i : i + batch]], rate=0.5)
    if len(secrets):
        model.least_score = float(np.quantile(model.scores(rows[secrets]), 1 - recall))
    return model


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All that the rules find in texts, and every different other string that
    the network may have to judge or that is a long word. Of the surroundings of
    equal ones, the first in the order of bytes are kept."""
    secrets: set[bytes] = set()
    words: list[np.ndarray] = []

    def found() -> pd.DataFrame:
        rows = np.sort(np.concatenate([np.empty((0, LENGTH), np.uint8), *words]).view(f"S{LENGTH}")[:, 0])
        strings = rows.view(np.uint8).reshape(-1, LENGTH)[:, :INSIDE]
        different = np.append(True, (strings[1:] != strings[:-1]).any(axis=1))[: len(rows)]
        characters = [*secrets, *rows[different].view(f"V{LENGTH}").tolist()]
        labels = np.arange(len(characters)) < len(secrets)
        secrets.clear()
        words.clear()
        return pd.DataFrame({"label": labels.astype(int), "characters": characters})

    for part in portions(batches, SEARCHED):
        texts = part["text"].tolist()
        spans = [rule_spans(text) for text in texts]
        secrets.update(_characters(text, start, end) for text, own in zip(texts, spans) for _, start, end in own)
        judged = [_candidates(text, own) for text, own in zip(texts, spans)]
        words.append(_long_words(texts, [own + more for own, more in zip(spans, judged)]))
        rows = b"".join(_characters(text, start, end) for text, more in zip(texts, judged) for _, start, end in more)
        words.append(np.frombuffer(rows, np.uint8).reshape(-1, LENGTH))
        if len(secrets) + sum(map(len, words)) > HELD_WORDS:
            yield found()
    yield found()


def labelled_strings(docs: DataFrame, text_col: str) -> DataFrame:
    """``(label, characters)``: every different secret that the rules find in
    ``docs``, with label 1, and every different other long word, with label 0."""
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    string = F.when(F.col("label") == 1, F.col("characters")).otherwise(F.substring("characters", 1, INSIDE))
    return (
        texts.mapInPandas(_examples, "label int, characters binary")
        .groupBy("label", F.xxhash64(string).alias("string")).agg(F.min("characters").alias("characters")).drop("string")
    )


def learnt(examples: DataFrame, recall: float = RECALL) -> list[SecretModel]:
    """The two models that labelled strings teach; none without secrets."""
    held = (F.col("label") == 1) & (F.pmod(F.xxhash64("characters"), F.lit(5)) == 0)
    examples = examples.withColumn("held", held)
    counts = {(r["label"], r["held"]): r["count"] for r in examples.groupBy("label", "held").count().collect()}
    secrets = counts.get((1, False), 0) or counts.get((1, True), 0)
    if not secrets:
        return []
    judged = examples.where("held" if (1, True) in counts else "label = 1")
    fit = examples.where("not held" if (1, False) in counts else "true")

    # Each part gets its share of one half of the words, and enough secrets to
    # tell them apart. Even parts teach the first model, odd ones the second.
    parts = -(-sum(counts.values()) // (2 * PART))
    copies = min(parts, -(-PART_SECRETS * parts // secrets))
    half = F.crc32(F.substring("characters", 1, INSIDE)) % 2
    copy = F.explode(F.when(F.col("label") == 1, F.sequence(F.lit(0), F.lit(2 * copies - 1)).cast("array<long>")).otherwise(F.array(half)))
    place = F.pmod(F.xxhash64("characters", F.lit(1)) + F.floor(F.col("copy") / 2), F.lit(parts))
    dealt = fit.select("label", "characters", copy.alias("copy")).withColumn("part", 2 * place + F.col("copy") % 2)

    models = [new_model(), new_model()]
    for _ in range(ROUNDS):
        starts = models

        def part_learnt(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
            part, half = part.sort_values("characters"), int(key[0]) % 2
            model = train(_rows(part["characters"]), part["label"].to_numpy(), starts[half])
            values = np.concatenate([model.filters.ravel(), model.weights])
            return pd.DataFrame({"half": half, "place": np.arange(len(values)), "value": values})

        means = dealt.groupBy("part").applyInPandas(part_learnt, "half int, place int, value double").groupBy("half", "place").agg(F.round(F.avg("value"), 9).alias("value"))
        values = np.array([r["value"] for r in stored(means, "secret-models", keep_shuffles=False).orderBy("half", "place").collect()]).reshape(2, -1)
        models = [SecretModel(v[: -FILTERS - 1].reshape(WIDTH, -1, FILTERS).astype(np.float32), v[-FILTERS - 1 :]) for v in values]

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = _rows(batch["characters"])
            yield pd.DataFrame({f"score{k}": np.floor(model.scores(rows) * 1e6) / 1e6 for k, model in enumerate(models)})

    scores = judged.select("characters").mapInPandas(scored, "score0 double, score1 double")
    least = scores.agg(*[F.percentile(c, F.lit(1 - recall)) for c in scores.columns]).first()
    return [SecretModel(model.filters, model.weights, score) for model, score in zip(models, least)]


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for every row: the secrets in its text, each with
    its ``kind``, its ``start`` and ``end`` in characters, and a ``score``
    (1 for what a rule has found), in the order of their starts.

    The network learns from what the rules find in all documents and from all
    other long words; if the rules find nothing, it adds nothing. Null and empty
    texts hold no secrets.
    Repeated rows get equal results. Other columns are ignored.
    """
    examples = stored(labelled_strings(docs, text_col), "secret-examples", keep_shuffles=False)
    models = docs.sparkSession.sparkContext.broadcast(learnt(examples))

    def scan(text: str) -> list[tuple]:
        spans = rule_spans(text)
        found = [(kind, start, end, 1.0) for kind, start, end in spans]
        for _, start, end in _candidates(text, spans) if models.value else []:
            model = models.value[1 - _half(text, start, end)]
            if (score := model.highest_score(text, start, end)) >= model.least_score:
                found.append((MODEL, start, end, score))
        return sorted(found, key=lambda span: span[1])

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [scan(text or "") for text in batch["text"]]
            columns = {name: [[span[i] for span in spans] for spans in found] for i, name in enumerate(("kind", "start", "end", "score"))}
            yield pd.DataFrame({"doc_id": batch["doc_id"], **columns})

    return (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .mapInPandas(scanned, "doc_id long, kind array<string>, start array<long>, end array<long>, score array<double>")
        .select("doc_id", F.arrays_zip("kind", "start", "end", "score").alias("spans"))
    )
