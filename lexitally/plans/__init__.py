"""End-to-end jobs that read, compute and write: the daily reports, stored
tables merged run after run, backfills and quarantine routing."""
