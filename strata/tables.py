"""Layer tables addressed by (path, format), and file-system helpers for them.

Parquet is the default format because it needs no extra packages; any format
Spark can load (``delta`` when its package is installed, ``orc``) can be named.
Moving, listing and deleting files goes through the Hadoop file system of the
path, so the same code works on local disks and on cluster storage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    path: str
    format: str = "parquet"

    def child(self, name: str) -> "Table":
        return Table(f"{self.path.rstrip('/')}/{name}", self.format)


def scan_table(spark: SparkSession, table: Table, schema: StructType | None = None) -> DataFrame:
    """Read the current contents of a layer."""
    reader = spark.read.format(table.format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table.path)


def write_overwrite(df: DataFrame, table: Table, partition_by: list[str] | None = None) -> None:
    """Replace a layer whole, so a rerun leaves no duplicates."""
    writer = df.write.format(table.format).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(table.path)


def write_append(df: DataFrame, table: Table, partition_by: list[str] | None = None) -> None:
    writer = df.write.format(table.format).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(table.path)


def overwrite_partitions(df: DataFrame, table: Table, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.format(table.format).mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).save(table.path))


class FileSystem:
    """Thin access to the Hadoop file system behind a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._p(path)) if s.isDirectory())

    def list_files(self, path: str) -> list[tuple[str, int]]:
        """(name, bytes) of the data files directly in ``path`` (hidden files skipped)."""
        if not self.exists(path):
            return []
        out = []
        for s in self._fs.listStatus(self._p(path)):
            name = s.getPath().getName()
            if s.isFile() and not name.startswith(("_", ".")):
                out.append((name, int(s.getLen())))
        return sorted(out)

    def touch(self, path: str) -> None:
        self._fs.create(self._p(path), True).close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._p(path), True)
        stream.write(bytearray(text.encode("utf-8")))
        stream.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs.open(self._p(path))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return "\n".join(lines)

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._p(src), self._p(dst)))

    def delete(self, path: str) -> bool:
        """Delete a path recursively; callers pass only paths their own job created."""
        return bool(self._fs.delete(self._p(path), True))


def stream_table(spark: SparkSession, table: Table, schema: StructType) -> DataFrame:
    """Read rows as they are appended to a layer (file formats need the schema up front)."""
    return spark.readStream.format(table.format).schema(schema).load(table.path)


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` once as a table and return it read back.

    For inputs a job reads several times: the expensive upstream work (scans,
    parsing) runs once, the lineage is cut, and the copy lives in shared storage,
    so a lost executor costs a re-read rather than a recomputation.
    """
    df.write.format(fmt).mode("overwrite").save(path)
    return df.sparkSession.read.format(fmt).load(path)
