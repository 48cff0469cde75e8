"""Word-frequency analytics on Spark.

Scan a text corpus, tokenize a text column into maximal runs of ASCII
letters and digits, count every word or a list of target words, rank the
most frequent words and save the results as date-stamped Parquet snapshots,
in batch or as a stream. Every operator is a composition of Spark's
built-in DataFrame expressions, so the work runs on the executors.

The most used entry points are re-exported here; the subpackages hold the
rest (see the README's layout table).
"""

from lexitally.functions.text import contains_word, scrub_text, token_count, tokenize
from lexitally.operators.counts import top_words, total_words, word_counts, word_doc_counts
from lexitally.operators.targets import target_counts
from lexitally.plans.reports import run_reports, run_target_report, run_vocabulary_report
from lexitally.sources.corpus import CorpusSpec, read_corpus
from lexitally.sources.snapshots import write_snapshot

__version__ = "0.1.0"

__all__ = [
    "CorpusSpec",
    "contains_word",
    "read_corpus",
    "run_reports",
    "run_target_report",
    "run_vocabulary_report",
    "scrub_text",
    "target_counts",
    "token_count",
    "tokenize",
    "top_words",
    "total_words",
    "word_counts",
    "word_doc_counts",
    "write_snapshot",
]
