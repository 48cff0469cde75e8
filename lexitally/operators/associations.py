"""Words that stand out: against the week before, against other articles, or
beside other words.

Rankings compare scores by their logarithm to ten decimal places, so words
whose scores differ only by rounding errors are ordered by the word itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import tokenize
from lexitally.functions.timefns import utc_date
from lexitally.operators.counts import word_counts, word_doc_counts
from lexitally.operators.dedup import latest_by_key
from lexitally.operators.sizing import broadcast_if_fits, fits, join_word_totals
from lexitally.operators.tokens import WORD
from lexitally.operators.vocabulary import article_term_counts
from lexitally.sources.storage import stored

# Most target words that are looked up in every row at once; rows are joined
# with a longer list.
MAX_TARGETS = 10_000
# Words of articles that a task ranks, about.
RANKED_ROWS = 1_000_000
# Occurrences of phrases that a task counts, about.
COUNTED_ROWS = 1_000_000
# A word is common if it makes up more than one in so many tokens.
COMMON_WORDS = 3_000


def _best(scored: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` rows of the highest ``score`` per ``by``, with their ``rank``."""
    order = Window.partitionBy(by).orderBy(F.rint(F.ln("score") * 1e10).desc_nulls_last(), WORD)
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _beyond(count: str, expected: str) -> Column:
    """How far a count exceeds its expectation, in units of its own spread."""
    return (F.col(count) - F.col(expected)) / F.sqrt(count)


def trending_words(articles: DataFrame, text_col: str = "description", at: str = "published_at", k: int = 20) -> DataFrame:
    """Per UTC day, the ``k`` words whose use rose most against the seven days
    before: ``(day, rank, word, word_count, expected_count, score)``.

    A word is expected as often as in those days, in proportion to the day's
    tokens. Rows without a time are left out, and so are days after a week
    without tokens. Windows hold one row per calendar day, of each word or of
    the whole corpus.
    """
    dated = articles.where(F.col(at).isNotNull()).select(utc_date(at).alias("day"), text_col)
    per_day = word_counts(dated, text_col, ["day"])
    week = Window.orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    days = per_day.groupBy("day").agg(F.sum("word_count").alias("tokens"))
    days = days.withColumn("tokens_before", F.sum("tokens").over(week)).where("tokens_before > 0")
    before = F.coalesce(F.sum("word_count").over(week.partitionBy(WORD)), F.lit(0))
    expected = F.col("before").cast("double") * F.col("tokens") / F.col("tokens_before")
    risen = (
        per_day.withColumn("before", before).join(F.broadcast(days), "day")
        .withColumn("expected_count", expected).where("word_count > expected_count")
        .withColumn("score", _beyond("word_count", "expected_count"))
    )
    return _best(risen, "day", k).select("day", "rank", WORD, "word_count", "expected_count", "score")


def article_keywords(articles: DataFrame, text_col: str = "description", key: str = "article_id", k: int = 10) -> DataFrame:
    """The ``k`` words that characterize each article's latest delivery, being
    frequent in it and rare in others: ``(key, rank, word, term_count, score)``.

    Articles without tokens count as articles but give no rows.
    """
    latest = latest_by_key(articles.select(key, "ingested_at", text_col), key)
    terms = stored(article_term_counts(latest, text_col, key), "article-terms")
    n_articles = articles.select(key).distinct().count()
    holders = stored(terms.groupBy(WORD).agg(F.count(F.lit(1)).alias("holders")), "word-holders")
    rarity = F.ln(F.lit(n_articles + 1) / (F.col("holders") + 1))
    scored = join_word_totals(terms, holders, WORD, "holders").withColumn("score", F.col("term_count") * rarity)
    # Ranking sorts a task's rows, so their number is limited.
    parts = terms.count() // RANKED_ROWS + 1
    return _best(scored.repartition(parts, key), key, k).select(key, "rank", WORD, "term_count", "score")


def related_words(articles: DataFrame, targets: DataFrame | Sequence[str], text_col: str = "description", k: int = 20) -> DataFrame:
    """Per target word, the ``k`` words that share rows with it most beyond
    chance: ``(target, rank, word, rows_together, expected_rows, score)``.

    ``targets`` are words, or a table of them in a column ``word``; a list of
    any length will do. A word counts once a row. Targets that are no token of
    any row give no rows.
    """
    if not isinstance(targets, DataFrame):
        targets = articles.sparkSession.createDataFrame([(t,) for t in targets], f"{WORD} string")
    wanted = targets.where(F.col(WORD).isNotNull()).select(F.col(WORD).alias("target")).distinct()
    n_rows = articles.count()
    holders = stored(word_doc_counts(articles, text_col), "word-rows")
    rows = articles.select(F.array_distinct(tokenize(text_col)).alias("words"))
    if not fits(wanted, MAX_TARGETS):
        listed = broadcast_if_fits(wanted)[0]
        rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "row-words")
        found = rows.select("row", F.explode("words").alias("target")).join(listed, "target").join(rows, "row")
        of_targets = holders.withColumnRenamed(WORD, "target").join(listed, "target")
    else:
        wanted = sorted(r["target"] for r in wanted.collect())
        literal = F.array_intersect("words", F.lit(wanted).cast("array<string>"))
        found = rows.select(F.explode(literal).alias("target"), "words")
        of_targets = holders.where(F.col(WORD).isin(wanted)).withColumnRenamed(WORD, "target")
    together = (
        found.select("target", F.explode("words").alias(WORD))
        .where(F.col(WORD) != F.col("target")).groupBy("target", WORD).agg(F.count(F.lit(1)).alias("rows_together"))
    )
    of_targets = of_targets.select("target", F.col("doc_count").alias("target_rows"))
    scored = (
        together.join(broadcast_if_fits(of_targets)[0], "target").join(holders, WORD)
        .withColumn("expected_rows", F.col("target_rows").cast("double") * F.col("doc_count") / F.lit(n_rows))
        .where("rows_together > expected_rows")
        .withColumn("score", _beyond("rows_together", "expected_rows"))
    )
    return _best(scored, "target", k).select("target", "rank", WORD, "rows_together", "expected_rows", "score")


def phrase_counts(articles: DataFrame, text_col: str = "description") -> DataFrame:
    """Every two words that follow each other in a text:
    ``(first_word, second_word, phrase_count, lift)``.

    ``lift`` is the count over the one to expect if first and second words met
    by chance. Phrases overlap and never join two rows.

    Most phrases are rare: a task that added them up before the shuffle would
    hold nearly each one it meets. So only phrases of two common words, of which
    there are few, are added up there. The others are counted after the shuffle,
    in as many parts as the number of tokens asks for.
    """
    words = stored(word_counts(articles, text_col), "word-counts")
    tokens = words.agg(F.sum("word_count")).first()[0] or 0
    common = [r[WORD] for r in words.where(F.col("word_count") > tokens / COMMON_WORDS).collect()]
    tokenized = articles.select(tokenize(text_col).alias("words"))
    length = F.greatest(F.size("words") - 1, F.lit(0))
    following = F.arrays_zip(F.slice("words", 1, length).alias("first_word"), F.slice("words", 2, length).alias("second_word"))
    # No token has a space, and one text takes less room than two.
    phrase = F.concat_ws(" ", "first_word", "second_word").alias("phrase")
    often = F.col("first_word").isin(common) & F.col("second_word").isin(common)
    places = tokenized.select(F.inline(following)).select(phrase, often.alias("often"))
    rare = places.where("NOT often").select("phrase").repartition(tokens // COUNTED_ROWS + 1, "phrase")
    both = [rows.groupBy("phrase").agg(F.count(F.lit(1)).alias("phrase_count")) for rows in (places.where("often"), rare)]
    first, second = (F.substring_index("phrase", " ", i).alias(name) for i, name in ((1, "first_word"), (-1, "second_word")))
    counted = both[0].unionByName(both[1]).select(first, second, "phrase_count")
    phrases = counted = stored(counted, "phrases")
    for side in ("first", "second"):
        totals = counted.groupBy(f"{side}_word").agg(F.sum("phrase_count").alias(f"{side}_total"))
        phrases = join_word_totals(phrases, stored(totals, f"{side}-words"), f"{side}_word", f"{side}_total")
    whole = counted.agg(F.sum("phrase_count")).first()[0] or 0
    lift = F.col("phrase_count") * F.lit(float(whole)) / (F.col("first_total").cast("double") * F.col("second_total"))
    return phrases.select("first_word", "second_word", "phrase_count", lift.alias("lift"))
