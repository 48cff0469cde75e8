"""Shared folders, file-system checks and versioned stored tables.

Jobs that keep state between runs (cumulative vocabularies, current-article
tables, streaming sinks) write under a folder every executor can reach. The
default is the session's ``spark.checkpoint.dir``, which a cluster points at
shared storage. File-system calls go through Hadoop's ``FileSystem`` so the
same code works for local paths, HDFS and object stores.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PART_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
FIRST_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Up to so many parts, a task writes a shuffle's rows without holding them.
STREAMED_PARTS = 200


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a fresh temporary
    folder; on a cluster the setting is required, because a machine-local
    folder is not visible to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lexitally-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, keep_shuffles: bool = True) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so that
    later steps neither recompute it nor depend on a lost executor.

    Spark frees the disk space of shuffles only when the driver happens to
    collect its garbage; without ``keep_shuffles``, as soon as ``df`` is written.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    if not keep_shuffles:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_parts(spark: SparkSession, size: int) -> Iterator[None]:
    """Queries that run inside read shuffles in parts of ``size`` bytes at most, about.

    This is for rows that take far more memory after the shuffle than in it.
    Spark first deals the rows to many parts and then joins small ones, so it
    costs no further shuffle. Data that would fill more than ``STREAMED_PARTS``
    parts needs a larger ``spark.sql.shuffle.partitions``.
    """
    before = {name: spark.conf.get(name, None) for name in (PART_SIZE, FIRST_PARTS)}
    usual = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(PART_SIZE))
    parts = int(before[FIRST_PARTS] or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(PART_SIZE, str(min(size, usual)))
    spark.conf.set(FIRST_PARTS, str(max(parts, STREAMED_PARTS)))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


_HADOOP: dict[int, tuple] = {}


def _fs(spark: SparkSession, path: str):
    """Hadoop ``FileSystem`` and ``Path`` for ``path``. The JVM handles are
    looked up once per SparkContext, since each lookup is a round trip."""
    sc = spark.sparkContext
    handles = _HADOOP.get(id(sc))
    if handles is None or handles[0] is not sc:
        handles = (sc, sc._jvm.org.apache.hadoop.fs.Path, sc._jsc.hadoopConfiguration())
        _HADOOP[id(sc)] = handles
    _, path_class, conf = handles
    p = path_class(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_size(spark: SparkSession, path: str) -> int:
    """Bytes in a file, or in all files under a folder."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it is absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file, e.g. a commit marker."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` (same file system), whose parent folders are
    made if missing; false if it did not move."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


class StoredTable:
    """A table kept as numbered, immutable versions under one folder.

    Each commit writes ``v<N>/<part>/`` for every part (for example the data
    and a ledger of what has been merged into it) and then a ``_COMMITTED``
    marker. Readers only see the highest version that has a marker, so a job
    that dies half-way leaves the previous version current, and a merge can
    read version N while it writes N+1 without overwriting its own input.

    Earlier versions stay in place as the table's history, except that a
    table opened with ``keep`` removes versions that this same object
    committed once ``keep`` newer ones exist, so a long-running stream does
    not pile up one version per micro-batch. Versions written by other runs
    are never removed.
    """

    MARKER = "_COMMITTED"
    _VERSION = re.compile(r"^v(\d{8})$")

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._own: list[int] = []

    def _versions(self) -> list[int]:
        found = []
        for name in list_names(self.spark, self.root):
            m = self._VERSION.match(name)
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def _dir(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def current_version(self) -> int | None:
        """The highest committed version; checks markers from the newest
        version down, so it usually costs one lookup."""
        for v in reversed(self._versions()):
            if path_exists(self.spark, f"{self._dir(v)}/{self.MARKER}"):
                return v
        return None

    def read(self, part: str = "data", version: int | None = None) -> DataFrame | None:
        v = self.current_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(f"{self._dir(v)}/{part}")

    def commit(self, parts: dict[str, DataFrame]) -> int:
        """Write every part as the next version, then mark it committed.

        The new version number is above every folder present, committed or
        not, so a retry never writes into the remains of a failed attempt.
        """
        existing = self._versions()
        version = (existing[-1] if existing else 0) + 1
        for part, df in parts.items():
            df.write.mode("errorifexists").parquet(f"{self._dir(version)}/{part}")
        write_text(self.spark, f"{self._dir(version)}/{self.MARKER}", str(version))
        self._own.append(version)
        if self.keep is not None:
            while len(self._own) > max(self.keep, 1):
                remove_own_dir(self.spark, self._dir(self._own.pop(0)))
        return version
