"""Multinomial naive Bayes over word counts, as Spark aggregations.

Training counts every (label, word) pair with one aggregation holding a
conditional count per label, so each vocabulary word is one row carrying its
four counts; unpivoting that row gives one weight per label and word,
including zero counts, without joining labels against the vocabulary. The
vocabulary size and per-label totals are scalar subqueries or a four-row
table, so the whole model is one lazy plan.

Scoring joins each document's tokens with the per-word weights and sums per
document. The weight table grows with the vocabulary, so it is broadcast
only after a size check; otherwise tokens are first reduced to
``(document, word, count)`` and the join shuffles. The weights are then stored
one row per word beforehand: with nothing but a scan on that side, adaptive
execution can split the partitions of very frequent words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import tokenize
from lexitally.operators.sizing import DEFAULT_BROADCAST_ROWS, fits
from lexitally.operators.tokens import WORD
from lexitally.sources.storage import new_work_dir

LABELS = (1, 2, 3, 4)

# Scores closer than this, relative to their size, count as tied; ties go
# to the smallest label.
TIE_TOLERANCE = 1e-9


def _label_col(label: int) -> str:
    return f"n_{label}"


def training_rows(articles: DataFrame, split_col: str = "split", train_split: str = "train") -> DataFrame:
    """Rows of the training split whose label is one of :data:`LABELS`."""
    return articles.where((F.col(split_col) == train_split) & F.col("label").isin(*LABELS))


def train_weights(train: DataFrame, text_col: str = "description") -> DataFrame:
    """Per label and training word: ``(label, word, word_count, log_prob,
    log_prior)`` with Laplace smoothing,
    ``log_prob = ln((n(l, w) + 1) / (T(l) + V))`` and
    ``log_prior = ln(rows(l) / rows)``, negative infinity for a label without
    rows. Rows whose label is not one of
    :data:`LABELS` are ignored, which also bounds the broadcast table of
    priors to four rows."""
    train = train.where(F.col("label").isin(*LABELS))
    tokens = train.select("label", F.explode(tokenize(text_col)).alias(WORD))
    # One aggregation with a conditional count per label (a pivot would add
    # a second aggregation and shuffle).
    wide = tokens.groupBy(WORD).agg(
        *[F.count(F.when(F.col("label") == l, 1)).alias(_label_col(l)) for l in LABELS]
    )
    # One scalar subquery: [V, T(1), ..., T(4)].
    totals = wide.agg(F.array(F.count(F.lit(1)), *[F.sum(_label_col(l)) for l in LABELS])).scalar()
    vocab_size = totals[0]
    label_tokens = {l: totals[i + 1] for i, l in enumerate(LABELS)}
    total_rows = train.agg(F.count(F.lit(1))).scalar()
    priors = F.broadcast(
        train.groupBy("label").agg(F.ln(F.count(F.lit(1)) / total_rows).alias("log_prior"))
    )

    stack = ", ".join(f"{l}, {_label_col(l)}" for l in LABELS)
    long = wide.select(WORD, F.expr(f"stack({len(LABELS)}, {stack}) AS (label, word_count)"))
    denom = F.when(F.col("label") == LABELS[0], label_tokens[LABELS[0]])
    for l in LABELS[1:]:
        denom = denom.when(F.col("label") == l, label_tokens[l])
    weights = long.select(
        F.col("label").cast("int").alias("label"),
        WORD,
        F.col("word_count"),
        F.ln((F.col("word_count") + 1) / (denom + vocab_size)).alias("log_prob"),
    )
    log_prior = F.coalesce("log_prior", F.lit(float("-inf"))).alias("log_prior")
    return weights.join(priors, "label", "left").select("label", WORD, "word_count", "log_prob", log_prior)


def predict(
    weights: DataFrame,
    docs: DataFrame,
    text_col: str = "description",
    keep: tuple[str, ...] = ("article_id", "label"),
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Score every row of ``docs`` and pick the best label:
    ``(*keep, predicted)``; repeated rows are scored separately.

    ``score(l) = log_prior(l) + sum over tokens in the training vocabulary
    of log_prob(l, w)``; other tokens are ignored and token-free text scores
    by the prior alone. ``weights`` should be a stored model table: it is
    read once for the per-word weights and once for the four priors.
    """
    per_word = weights.groupBy(WORD).agg(
        *[F.max(F.when(F.col("label") == l, F.col("log_prob"))).alias(f"lp_{l}") for l in LABELS]
    )
    # One prior per label: four numbers, read once.
    priors = {r["label"]: r["p"] for r in weights.groupBy("label").agg(F.max("log_prior").alias("p")).collect()}
    prior_row = [F.lit(priors.get(l)).cast("double") for l in LABELS]

    # A row id taken straight after the scan, before any shuffle, so a
    # recomputed task assigns the same ids.
    rows = docs.select(F.monotonically_increasing_id().alias("_doc"), *keep, text_col)
    tokens = rows.select("_doc", *keep, F.explode_outer(tokenize(text_col)).alias(WORD))
    # Size check on the long weight table (one row per label and word), so
    # the pivot is not computed once for the check and again for the join.
    if fits(weights, len(LABELS) * broadcast_rows):
        per_doc_word = tokens.select("*", F.lit(1).alias("_c"))
        lookup = F.broadcast(per_word)
    else:
        per_doc_word = tokens.groupBy("_doc", *keep, WORD).agg(F.count(F.lit(1)).alias("_c"))
        path = new_work_dir(docs.sparkSession, "word-weights")
        per_word.write.parquet(path)
        lookup = docs.sparkSession.read.parquet(path)
    joined = per_doc_word.join(lookup, WORD, "left")
    sums = joined.groupBy("_doc", *keep).agg(
        *[F.sum(F.col("_c") * F.col(f"lp_{l}")).alias(f"_s{l}") for l in LABELS]
    )
    scores = [
        (prior_row[i] + F.coalesce(F.col(f"_s{l}"), F.lit(0.0))).alias(f"_score{l}") for i, l in enumerate(LABELS)
    ]
    scored = sums.select(*keep, *scores)
    best = F.greatest(*[F.col(f"_score{l}") for l in LABELS])
    tol = F.abs(best) * F.lit(TIE_TOLERANCE)
    predicted = F.when(F.col(f"_score{LABELS[0]}") >= best - tol, F.lit(LABELS[0]))
    for l in LABELS[1:]:
        predicted = predicted.when(F.col(f"_score{l}") >= best - tol, F.lit(l))
    return scored.select(*keep, predicted.cast("int").alias("predicted"))


def score_predictions(predictions: DataFrame) -> DataFrame:
    """Add ``correct``: predicted equals the given label (false for NULL)."""
    correct = F.coalesce(F.col("predicted") == F.col("label"), F.lit(False))
    return predictions.select("*", correct.alias("correct"))

