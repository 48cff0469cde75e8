"""Idempotent micro-batch sinks for ``foreachBatch``.

A micro-batch can be delivered twice: if a query stops after its sink wrote
but before the checkpoint recorded the batch, the restarted query replays
it with the same batch id and the same rows. Every sink here therefore
produces the same stored result whether a batch is applied once or twice:

* :func:`upsert_by_key` replaces rows by key with values that already
  include everything up to this batch (running aggregates from the state
  store), so reapplying writes the same values;
* :func:`append_epoch` writes a batch to a folder named after its batch
  id, replacing that folder on a replay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lexitally.sources.storage import StoredTable


def upsert_by_key(table: StoredTable, updates: DataFrame, key: Sequence[str], part: str = "data") -> int | None:
    """Replace or insert ``updates`` by ``key`` in the stored table and
    commit a new version; ``None`` when the batch is empty."""
    if updates.isEmpty():
        return None
    current = table.read(part)
    if current is None:
        merged = updates
    else:
        kept = current.join(updates.select(*key), list(key), "left_anti")
        merged = kept.unionByName(updates.select(*current.columns))
    return table.commit({part: merged})


def append_epoch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one micro-batch under ``<root>/batch=<id>``; a replay of the
    same batch replaces exactly that folder."""
    path = f"{root.rstrip('/')}/batch={int(batch_id)}"
    # Only this query writes batch folders under its root; a replayed batch
    # replaces the output its own earlier attempt left for the same id.
    df.write.mode("overwrite").parquet(path)
    return path
