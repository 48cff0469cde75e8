"""Scans, stores and sinks: corpora, target lists, the JSON feed, dated
snapshots and versioned stored tables."""
