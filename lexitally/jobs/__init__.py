"""Ready-to-run jobs over a folder of tables.

Each job takes a session and the folder holding the tables
(``news_articles``, ``word_targets``, ``feed_records``,
``article_corrections``, each stored as ``<name>.parquet``) and returns a
DataFrame. Jobs that save snapshots or keep stored tables write them under a
fresh folder beneath the session's checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.

The defaults are the news corpus's configuration: text column
``description``, split ``test`` for the daily reports, and target list
``news`` (``edge``, which holds the awkward entries, for the standalone
target counts).
"""

from lexitally.jobs.approx import (
    approx_distinct_words,
    approx_distinct_words_by_label,
    approx_token_count_percentiles,
    approx_top_words,
)
from lexitally.jobs.articles import (
    article_term_counts,
    article_vocabulary_size,
    corrected_articles,
    corrected_word_counts,
    late_arrival_report,
    redelivery_audit,
    unique_article_word_counts,
    validate_articles,
)
from lexitally.jobs.associations import article_keywords, phrase_counts, target_related_words, trending_words
from lexitally.jobs.counts import (
    daily_word_counts,
    headline_and_body_word_counts,
    held_out_oov_words,
    label_class_balance,
    row_count,
    target_daily_trend,
    target_doc_counts,
    target_doc_counts_by_label,
    target_occurrences,
    target_occurrences_by_split,
    title_word_counts,
    token_count_summary,
    top_words,
    top_words_by_label,
    total_words,
    word_counts,
    word_counts_by_label,
    word_counts_by_source,
    word_counts_by_split,
    word_doc_counts,
    word_frequencies,
)
from lexitally.jobs.feed import feed_batch_quality, records_scan, records_vocabulary_report
from lexitally.jobs.model import label_predictions, label_word_weights
from lexitally.jobs.reports import (
    both_reports,
    daily_vocabulary_snapshots,
    dated_parquet_sink,
    incremental_vocabulary_merge,
    list_target_reports,
    snapshot_diff,
    target_report,
    vocabulary_growth,
    vocabulary_report,
    vocabulary_report_preview,
)
from lexitally.jobs.text import contains_word, corpus_scan, explode_tokens, scrub_text, select_text, token_count, tokenize

__all__ = [
    "approx_distinct_words",
    "approx_distinct_words_by_label",
    "approx_token_count_percentiles",
    "approx_top_words",
    "article_keywords",
    "article_term_counts",
    "article_vocabulary_size",
    "both_reports",
    "contains_word",
    "corpus_scan",
    "corrected_articles",
    "corrected_word_counts",
    "daily_vocabulary_snapshots",
    "daily_word_counts",
    "dated_parquet_sink",
    "explode_tokens",
    "feed_batch_quality",
    "headline_and_body_word_counts",
    "held_out_oov_words",
    "incremental_vocabulary_merge",
    "label_class_balance",
    "label_predictions",
    "label_word_weights",
    "late_arrival_report",
    "list_target_reports",
    "phrase_counts",
    "records_scan",
    "records_vocabulary_report",
    "redelivery_audit",
    "row_count",
    "scrub_text",
    "select_text",
    "snapshot_diff",
    "target_daily_trend",
    "target_doc_counts",
    "target_doc_counts_by_label",
    "target_occurrences",
    "target_occurrences_by_split",
    "target_related_words",
    "target_report",
    "title_word_counts",
    "token_count",
    "token_count_summary",
    "tokenize",
    "top_words",
    "top_words_by_label",
    "total_words",
    "trending_words",
    "unique_article_word_counts",
    "validate_articles",
    "vocabulary_growth",
    "vocabulary_report",
    "vocabulary_report_preview",
    "word_counts",
    "word_counts_by_label",
    "word_counts_by_source",
    "word_counts_by_split",
    "word_doc_counts",
    "word_frequencies",
]
