"""The two daily reports and their combinations.

* **Target report** (``word_count_<date>.parquet``): for each entry of a
  target list, the number of rows of one split whose text contains it.
* **Vocabulary report** (``word_count_all_<date>.parquet``): occurrences of
  every distinct word in one split.

Each report is one lazy plan with a single scan of the corpus (text and
split columns only) and a single write. The rows of the split are
counted from the split column alone, and the top words preview is read back
from the written snapshot rather than recomputed.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StringType

from lexitally.functions.text import tokenize
from lexitally.operators.counts import top_words, word_counts
from lexitally.operators.targets import target_counts
from lexitally.sources.corpus import CorpusSpec, read_corpus, resolve_dataset, spread
from lexitally.sources.snapshots import publish_snapshot, read_snapshot, snapshot_path, stage_snapshot, write_snapshot
from lexitally.sources.targets import DEFAULT_TARGET_WORDS, read_target_list, targets_from_words

log = logging.getLogger(__name__)

TARGET_PREFIX = "word_count"
VOCABULARY_PREFIX = "word_count_all"


@dataclass
class VocabularyRun:
    """What a vocabulary report run produced."""

    path: str
    rows_in_split: int
    top: list


def _spec(dataset: str | CorpusSpec) -> CorpusSpec:
    return dataset if isinstance(dataset, CorpusSpec) else resolve_dataset(dataset)


def resolve_targets(
    spark: SparkSession, source_dir: str | None, spec: CorpusSpec, targets: Sequence[str | None] | DataFrame | None
) -> DataFrame:
    """The target table for a report: an explicit list (type-checked), a
    DataFrame with ``position`` and ``word``, the dataset's configured list
    read from ``word_targets`` in ``source_dir``, or, with neither, the
    default list ``president``, ``the``, ``Asia``."""
    if targets is None:
        if source_dir is None:
            return targets_from_words(spark, DEFAULT_TARGET_WORDS)
        return read_target_list(spark, source_dir, spec.target_list)
    if isinstance(targets, DataFrame):
        if not isinstance(targets.schema["word"].dataType, StringType | NullType):
            raise TypeError(f"target words must be strings, not {targets.schema['word'].dataType.simpleString()}")
        return targets.select("position", "word")
    return targets_from_words(spark, targets)


def target_report(
    corpus: DataFrame, targets: DataFrame, text_col: str = "description", measure: str = "documents"
) -> DataFrame:
    """The target report's rows: ``(word, word_count)`` per list entry."""
    return target_counts(spread(corpus.select(text_col)), targets, text_col, measure).select("word", "word_count")


def run_target_report(
    spark: SparkSession,
    source_dir: str | None,
    out_dir: str,
    dataset: str | CorpusSpec = "news",
    targets: Sequence[str | None] | DataFrame | None = None,
    split: str | None = "test",
    text_col: str | None = None,
    run_date: dt.date | str | None = None,
    measure: str = "documents",
) -> str:
    """Count the target list over one split and save it as
    ``<out_dir>/word_count_<YYYYMMDD>.parquet``; return that path.

    An unknown dataset raises ``ValueError`` and a non-string target entry
    raises ``TypeError``, both before any data is read.
    """
    spec = _spec(dataset)
    wanted = resolve_targets(spark, source_dir, spec, targets)
    corpus = read_corpus(spark, source_dir, spec, split)
    rows = target_report(corpus, wanted, text_col or spec.text_column, measure)
    path = write_snapshot(rows, out_dir, TARGET_PREFIX, run_date)
    log.info("saved target counts to %s", path)
    return path


def run_vocabulary_report(
    spark: SparkSession,
    source_dir: str | None,
    out_dir: str,
    dataset: str | CorpusSpec = "news",
    split: str | None = "test",
    text_col: str | None = None,
    run_date: dt.date | str | None = None,
    preview: int = 20,
) -> VocabularyRun:
    """Count every word of one split and save it as
    ``<out_dir>/word_count_all_<YYYYMMDD>.parquet``.

    Returns the path, the split's row count and
    the ``preview`` most frequent words read back from the snapshot.
    """
    spec = _spec(dataset)
    text = text_col or spec.text_column
    corpus = read_corpus(spark, source_dir, spec, split)
    path = write_snapshot(word_counts(spread(corpus.select(text)), text), out_dir, VOCABULARY_PREFIX, run_date)
    rows = corpus.count()
    top = top_words(read_snapshot(spark, path), preview).collect() if preview else []
    log.info("saved %d-row split's word counts to %s; top words: %s", rows, path,
             [(r["word"], r["word_count"]) for r in top])
    return VocabularyRun(path=path, rows_in_split=rows, top=top)


def snapshot_preview(spark: SparkSession, path: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of a vocabulary snapshot with their rank:
    ``(rank, word, word_count)``, ties by word. Reads the snapshot only."""
    top = top_words(read_snapshot(spark, path), k)
    return top.select(F.row_number().over(_preview_order()).cast("int").alias("rank"), "word", "word_count")


def _preview_order():
    # Ranks the k rows of the preview only.
    return Window.orderBy(F.col("word_count").desc(), F.col("word").asc())


def run_reports(
    spark: SparkSession,
    source_dir: str | None,
    out_dir: str,
    dataset: str | CorpusSpec = "news",
    targets: Sequence[str | None] | DataFrame | None = None,
    split: str | None = "test",
    text_col: str | None = None,
    run_date: dt.date | str | None = None,
    measure: str = "documents",
) -> dict[str, str]:
    """Both reports for one dataset and run date, as one job.

    The split is scanned and tokenized once; its token lists are kept
    (memory and disk) for both reports. Both results are staged before either
    snapshot is replaced, so a failure while counting leaves both snapshots of
    that date as they were; any failure raises, and success is only returned
    once both snapshots are written. With ``measure="occurrences"`` a target
    has the same count in both.
    """
    spec = _spec(dataset)
    text = text_col or spec.text_column
    wanted = resolve_targets(spark, source_dir, spec, targets)
    run_date = run_date or dt.datetime.now().date()
    corpus = spread(read_corpus(spark, source_dir, spec, split).select(text))
    tokens = corpus.select(tokenize(text).alias("tokens")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged = {
            TARGET_PREFIX: stage_snapshot(target_counts(tokens, wanted, "tokens", measure).select("word", "word_count"), out_dir),
            VOCABULARY_PREFIX: stage_snapshot(word_counts(tokens, "tokens"), out_dir),
        }
    finally:
        tokens.unpersist()
    done = {prefix: publish_snapshot(spark, folder, snapshot_path(out_dir, prefix, run_date)) for prefix, folder in staged.items()}
    paths = {"targets": done[TARGET_PREFIX], "all": done[VOCABULARY_PREFIX]}
    log.info("saved both reports: %s", paths)
    return paths


def list_target_reports(corpus: DataFrame, target_lists: DataFrame, text_col: str = "description") -> DataFrame:
    """Every entry of every target list with the number of rows containing
    its word: ``(list_name, position, word, word_count)``. Each distinct
    word is counted once, whichever lists hold it."""
    counted = target_counts(spread(corpus.select(text_col)), target_lists.select("list_name", "position", "word"), text_col)
    return counted.select("list_name", "position", "word", "word_count")
