"""An append-only table of committed batches, with atomic compaction.

Layout: ``<path>/data/batch=<id>/`` holds a batch's files and
``<path>/_commits/<id>`` marks it committed; a commit file may list batches it
supersedes (written by compaction).  Readers take the committed batches that no
committed batch supersedes, so they see either the old files or the compacted
ones, never both.  A batch id is the next number after the last commit, so a run
that stopped before committing rewrites the same batch when restarted, and an
uncommitted batch is never read.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from strata.tables import FileSystem


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.format = fmt
        self.fs = FileSystem(spark, self.path)
        self._written: set[int] = set()

    def _commit_dir(self) -> str:
        return f"{self.path}/_commits"

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/data/batch={batch_id:09d}"

    def commits(self) -> dict[int, list[int]]:
        """Committed batch ids and the batch ids each one supersedes."""
        out = {}
        for name, _ in self.fs.list_files(self._commit_dir()):
            text = self.fs.read_text(f"{self._commit_dir()}/{name}") or ""
            out[int(name)] = [int(x) for x in text.split(",") if x.strip()]
        return out

    def live_batches(self) -> list[int]:
        commits = self.commits()
        gone = {s for sup in commits.values() for s in sup}
        return sorted(b for b in commits if b not in gone)

    def next_id(self) -> int:
        commits = self.commits()
        return (max(commits) + 1) if commits else 1

    def append(self, df: DataFrame, supersedes: list[int] | None = None, notes: DataFrame | None = None) -> int:
        """Write a batch, then commit it (the commit is a single small file).

        ``notes`` is a small table about the batch, such as the input that it took; it is committed
        with the batch and outlives its compaction.
        """
        bid = self.next_id()
        if notes is not None:
            notes.write.format(self.format).mode("overwrite").save(f"{self.path}/notes/batch={bid:09d}")
        self._written.add(bid)
        df.write.format(self.format).mode("overwrite").save(self.folder(bid))
        self.fs.write_text(f"{self._commit_dir()}/{bid:09d}", ",".join(str(s) for s in (supersedes or [])))
        return bid

    def read_notes(self, schema: str, after: int = 0) -> DataFrame | None:
        """The notes of all committed batches, or of those that came after a batch."""
        committed = [b for b in self.commits() if b > after]
        folders = [d for d in self.fs.list_dirs(f"{self.path}/notes") if int(d.partition("=")[2]) in committed]
        return self.spark.read.schema(schema).format(self.format).load([f"{self.path}/notes/{d}" for d in folders]) if folders else None

    def read(self, schema=None) -> DataFrame | None:
        live = self.live_batches()
        if not live:
            return None
        reader = self.spark.read.format(self.format)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load([self.folder(b) for b in live])

    def data_files(self) -> list[tuple[str, int]]:
        return [(f"{self.folder(b)}/{n}", size) for b in self.live_batches() for n, size in self.fs.list_files(self.folder(b))]

    def compact(self, target_bytes: int = 128 * 1024 * 1024) -> int | None:
        """Rewrite all live batches as one batch of about ``target_bytes`` per file.

        The old batch folders are removed only after the new batch is committed, and
        only those this object wrote in the current run.
        """
        live = self.live_batches()
        files = self.data_files()
        if len(files) <= 1:
            return None
        total = sum(s for _, s in files)
        n = max(1, math.ceil(total / target_bytes))
        df = self.read()
        bid = self.append(df.coalesce(n) if n < df.rdd.getNumPartitions() else df.repartition(n), supersedes=live)
        self.remove_superseded()
        return bid

    def remove_superseded(self) -> list[str]:
        """Remove the folders of superseded batches that this object wrote; returns those of earlier runs, which stay."""
        gone = {s for sup in self.commits().values() for s in sup}
        for b in gone & self._written:
            self.fs.delete(self.folder(b))
        return [self.folder(b) for b in sorted(gone) if self.fs.exists(self.folder(b))]
