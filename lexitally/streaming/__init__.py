"""Structured Streaming versions of the word statistics and article merges:
running word and target counts, top words, feed ingest, corrections upsert
and latest-delivery de-duplication, each restartable from its checkpoint."""
