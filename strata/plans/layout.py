"""Table layout jobs: date-partitioned events, Z-ordered order lines, incremental loads, compaction."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.timefmt import iso_instant, utc_day
from strata.operators.batches import BatchTable
from strata.plans.landed_events import EVENT_COLUMNS, landed_lines, valid_records
from strata.plans.orders import order_lines
from strata.session import new_run_folder, use_utc
from strata.tables import Table, materialize, scan_table, write_overwrite

# About 128 MB of order lines.
ROWS_PER_FILE = 5_000_000

LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def with_event_date(records: DataFrame) -> DataFrame:
    """UTC date of ``ts`` read as ISO-8601 with Z or an offset; null when missing or unparsable."""
    return records.withColumn("event_date", utc_day(iso_instant(F.col("ts"))))


def write_events_by_date(records: DataFrame, table: Table) -> None:
    """One partition folder per event_date (null in its own folder); replaced on rerun."""
    write_overwrite(with_event_date(records).hint("rebalance", "event_date"), table, partition_by=["event_date"])


def read_day(spark: SparkSession, table: Table, day: str) -> DataFrame:
    """Records of one event date; the filter on the partition column prunes the other folders."""
    return scan_table(spark, table).where(F.col("event_date") == F.lit(day).cast("date"))


def write_partitioned_events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    table = Table(new_run_folder(spark, "events_by_date")).child("events")
    cols = [f.name for f in EVENT_COLUMNS.fields]
    write_events_by_date(valid_records(spark, folder).select(*cols), table)
    return scan_table(spark, table).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def read_events_for_day(spark: SparkSession, folder: str, day: str = "2026-03-10") -> DataFrame:
    use_utc(spark)
    table = Table(new_run_folder(spark, "events_by_date")).child("events")
    cols = [f.name for f in EVENT_COLUMNS.fields]
    write_events_by_date(valid_records(spark, folder).select(*cols), table)
    return read_day(spark, table, day).select("event_id", "category", "user_id", "ts")


def interleave_bits(a: Column, b: Column, bits: int = 8) -> Column:
    """Z-value of two ``bits``-bit integers: bit i of ``a`` goes to 2i+1, bit i of ``b`` to 2i."""
    z = F.lit(0).cast("bigint")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(1).cast("bigint"), 2 * i + 1))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(1).cast("bigint"), 2 * i))
    return z


def range_number(value: Column, bounds: list, first: int = 0) -> Column:
    """How many of the sorted ``bounds`` are at or below ``value`` (null is below all), by halving them."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(value >= F.lit(bounds[middle]), range_number(value, bounds[middle + 1:], first + middle + 1)).otherwise(
        range_number(value, bounds[:middle], first))


def zorder(df: DataFrame, a: str, b: str, files: int, sample_rows: int = 20_000) -> DataFrame:
    """Cluster rows jointly on two columns of any orderable type, with one shuffle.

    A sample of about ``sample_rows`` rows cuts each column into ranges that hold about as many rows
    each.  The bits of a row's two range numbers are interleaved to its Z-value; the rows are then
    range-partitioned into ``files`` partitions on it and sorted within them, so every file spans a
    narrow range of both columns.  A column with few distinct values has fewer ranges, whose numbers
    are stretched to the same width.  ``df`` is read several times and should be a stored table.
    """
    # Each file separates about sqrt(files) ranges of a column; four times as many keep the files alike in size.
    bits = math.ceil(math.log2(max(files, 2)) / 2) + 2
    rows = df.count()
    sample = df.select(F.col(a).alias("a"), F.col(b).alias("b")).sample(min(1.0, sample_rows / max(rows, 1)), seed=1).collect()

    def number(column: str, values: list) -> Column:
        values = sorted(v for v in values if v is not None)
        bounds = sorted({values[len(values) * i >> bits] for i in range(1, 1 << bits)}) if values else []
        return F.floor(range_number(F.col(column), bounds) * F.lit(1 << bits) / F.lit(len(bounds) + 1)).cast("int")

    z = interleave_bits(number(a, [r.a for r in sample]), number(b, [r.b for r in sample]), bits)
    return df.withColumn("_z", z).repartitionByRange(files, "_z", a, b).sortWithinPartitions("_z", a, b).drop("_z")


def write_zordered(df: DataFrame, table: Table, a: str, b: str, files: int | None = None) -> None:
    """Write ``df``, a stored table, clustered on two columns; by default into one file per ``ROWS_PER_FILE`` rows, 16 at least."""
    files = files or max(16, math.ceil(df.count() / ROWS_PER_FILE))
    zorder(df, a, b, files).write.format(table.format).mode("overwrite").save(table.path)


def file_ranges(spark: SparkSession, table: Table, column: str) -> DataFrame:
    """Per data file of a table: min and max of ``column`` (what Parquet statistics let a reader skip on)."""
    return scan_table(spark, table).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(column).alias("lo"), F.max(column).alias("hi"))


def zorder_order_lines(spark: SparkSession, folder: str, files: int | None = None) -> DataFrame:
    use_utc(spark)
    root = new_run_folder(spark, "order_lines_zorder")
    table = Table(root).child("order_lines")
    lines = materialize(order_lines(spark, folder), root + "/_input")
    write_zordered(lines, table, "customer_id", "product_id", files)
    return scan_table(spark, table)


def load_new_files(lines: DataFrame, bronze: BatchTable, file_per_source: bool = False) -> int | None:
    """Load every line of the files not loaded before as one committed batch.

    The paths that a batch loads are committed with it as a small table of their own.
    Files already in a committed batch are skipped (a file changed after loading is
    not loaded again); a run that stopped before its commit leaves nothing readable
    and is redone by the next run.
    """
    loaded = bronze.read_notes("file_path string")
    present = lines.select("file_path").distinct()
    new = present if loaded is None else present.join(loaded, "file_path", "left_anti")
    if new.limit(1).count() == 0:
        return None
    rows = lines.join(new, "file_path", "left_semi").select("file_path", "line_no", "line")
    if file_per_source:
        rows = rows.repartition(max(1, new.count()), "file_path")
    return bronze.append(rows, notes=new)


def ingest_new_files_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed files into bronze once each; a second run finds nothing new."""
    bronze = BatchTable(spark, new_run_folder(spark, "events_bronze") + "/bronze")
    lines = landed_lines(spark, folder)
    load_new_files(lines, bronze)
    load_new_files(lines, bronze)
    return bronze.read(LINE_SCHEMA)


def compact_small_files(spark: SparkSession, folder: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Load the landed files into bronze as small files (about one per landed file), then compact."""
    bronze = BatchTable(spark, new_run_folder(spark, "events_bronze_compact") + "/bronze")
    load_new_files(landed_lines(spark, folder), bronze, file_per_source=True)
    bronze.compact(target_bytes)
    return bronze.read(LINE_SCHEMA)


def silver_events(records: DataFrame) -> DataFrame:
    """Cleaned landed events: one row per event id (first copy by file and line), typed instant,
    category trimmed and lower-cased, and the UTC event date."""
    from strata.operators.merge import first_per_key
    first = first_per_key(records.where(F.col("event_id").isNotNull()), ["event_id"], ["file_path", "line_no"],
                          ["file_path", "line_no", "user_id", "category", "important_field", "ts", "amount", "region"])
    instant = iso_instant(F.col("ts"))
    return first.select("event_id", "user_id", F.lower(F.trim("category")).alias("category"), "important_field",
                        instant.alias("event_ts"), "amount", "region", "file_path", "line_no",
                        utc_day(instant).alias("event_date"))


def silver_landed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned, deduplicated silver events table partitioned by event date and read it back."""
    use_utc(spark)
    table = Table(new_run_folder(spark, "silver_events")).child("events")
    write_overwrite(silver_events(valid_records(spark, folder)).hint("rebalance", "event_date"), table, partition_by=["event_date"])
    return scan_table(spark, table)
