"""Latest-row-per-key merges (upserts) over Parquet tables.

``latest_per_key`` is the core: one row per key, the one with the greatest
ordering tuple.  It is a ``max_by`` aggregate, so Spark combines rows on the map
side before the shuffle and a hot key reaches the reducer as one partial row per
map task instead of all its rows.

``ChangeTable`` appends each batch as it comes and takes the latest row of every key when it is
read, so a merge costs as much as its batch; ``compact`` folds the batches from time to time.

``MergeTable`` stores a keyed table as numbered versions (see ``SnapshotTable``);
``merge`` unions the stored state with a batch, keeps the latest row per key and
commits a new version.  Because the winner depends only on the ordering columns,
applying the same changes in any batch split or order, or twice, gives the same
table.  Deleted keys are kept as tombstones so an older change that arrives late
cannot bring them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.batches import BatchTable
from strata.operators.snapshots import SnapshotTable


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (nulls lowest)."""
    columns = columns if columns is not None else [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in columns])


def first_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    columns = columns if columns is not None else [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    ordering = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(F.min_by(payload, ordering).alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in columns])


def latest_by_step(df: DataFrame, keys: list[str], order: list[str], step: str, last: int) -> DataFrame:
    """Each key's greatest ``order`` tuple as it stood after every step, up to the step ``last``.

    ``_row`` is the tuple that counts from ``step`` to ``_until``; later rows of a key need not be greater.
    """
    best = df.groupBy(*keys, step).agg(F.max(F.struct(*order)).alias("_row"))
    in_order = Window.partitionBy(*keys).orderBy(step)
    until = F.coalesce(F.lead(step).over(in_order), F.lit(last + 1)) - 1
    return best.select(*keys, step, F.max("_row").over(in_order).alias("_row"), until.alias("_until"))


class MergeTable:
    """A keyed table updated by merges; every merge commits a new numbered version."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: list[str], fmt: str = "parquet"):
        self.versions = SnapshotTable(spark, path, fmt)
        self.spark = spark
        self.keys = keys
        self.order = order

    def current_version(self) -> str | None:
        return self.versions.latest_at_or_before(None)

    def read(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.versions.read(v)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge a batch: update matching keys when the batch row is newer, insert new keys."""
        current = self.read()
        combined = batch if current is None else current.unionByName(batch.select(*current.columns))
        merged = latest_per_key(combined, self.keys, self.order, [c for c in combined.columns if c not in self.keys])
        v = self.current_version()
        nxt = f"{(int(v) + 1) if v else 1:06d}"
        self.versions.write(merged.select(*combined.columns), nxt)
        return self.versions.read(nxt)


class ChangeTable:
    """A keyed table that outlives its jobs: appended batches, of which readers take each key's latest row.

    Merging a batch again, or batches in another order, changes nothing that readers see.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], order: list[str], fmt: str = "parquet"):
        self.spark, self.keys, self.order = spark, keys, order
        self.schema = StructType.fromDDL(schema)
        self.batches = BatchTable(spark, path, fmt)

    def merge(self, batch: DataFrame) -> int:
        """Append a batch of new rows; returns its number."""
        return self.batches.append(batch.select(*self.schema.names))

    def last_batch(self) -> int:
        return max(self.batches.commits(), default=0)

    def rows(self, after: int = 0) -> DataFrame:
        """All stored rows, earlier versions included; or only those that came after a batch."""
        commits = self.batches.commits()
        gone = {s for sup in commits.values() for s in sup}
        # A compacted batch brings nothing new.
        chosen = [b for b in sorted(commits) if b not in gone] if not after else [b for b, sup in sorted(commits.items()) if b > after and not sup]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).format(self.batches.format).load([self.batches.folder(b) for b in chosen])

    def latest(self, rows: DataFrame | None = None) -> DataFrame:
        """The latest row of each key, among all rows or some of them."""
        columns = [c for c in self.schema.names if c not in self.keys]
        return latest_per_key(self.rows() if rows is None else rows, self.keys, self.order, columns).select(*self.schema.names)

    def read(self) -> DataFrame:
        return self.latest()

    def after_each_batch(self) -> DataFrame:
        """The whole table as it stood after every live batch, whose number is in ``batch``.

        One row per key and batch is compared, not the table once per batch.
        """
        live = self.batches.live_batches()
        if not live:
            return self.spark.createDataFrame([], self.schema).withColumn("batch", F.lit(0))
        rows = self.spark.read.schema(self.schema).format(self.batches.format) \
            .option("basePath", f"{self.batches.path}/data").load([self.batches.folder(b) for b in live])
        rest = [c for c in self.schema.names if c not in self.keys and c not in self.order]
        kept = latest_by_step(rows.withColumn("batch", F.col("batch").cast("int")), self.keys, [*self.order, *rest], "batch", live[-1])
        shown = F.filter(F.array(*map(F.lit, live)), lambda b: b.between(F.col("batch"), F.col("_until")))
        return kept.select(*self.keys, "_row", F.explode(shown).alias("batch")).select(
            "batch", *[F.col(c if c in self.keys else f"_row.{c}") for c in self.schema.names])

    def compact(self) -> None:
        """Fold all batches into one that holds the latest rows only; the folded ones are no longer read."""
        live = self.batches.live_batches()
        if len(live) > 1:
            self.batches.append(self.latest(), supersedes=live)
