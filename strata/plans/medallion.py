"""The batch event medallion: landed JSON lines -> bronze -> silver -> gold.

* bronze: every non-blank line parsed with one schema inferred over all lines,
  corrupt lines kept in ``_corrupt_record``, plus ``ingested_at`` (one time per run)
  and the source ``file_path`` / ``line_no`` for lineage;
* silver: bronze rows whose ``important_field`` is not null;
* gold: silver rows counted per ``category`` (exact text, null its own group).

Each layer is replaced whole on every run, and the layers run in order; every
layer is read back from storage by the next, as separate jobs would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.landed_events import landed_lines
from strata.operators.snapshots import SnapshotTable
from strata.session import new_run_folder, use_utc
from strata.sources.landed import CORRUPT, infer_json_schema, parse_json_lines, partition_date
from strata.tables import FileSystem, Table, materialize, overwrite_partitions, scan_table, write_overwrite


# Gold of the batch medallion: records with important_field, counted per category.
GOLD_CATEGORY_COUNTS_SQL = r"""
SELECT json_extract_string(line, '$.category') AS category, count(*) AS "count"
FROM landed_json
WHERE NOT regexp_matches(line, '^\s*$')
  AND json_valid(line) AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT'
  AND json_extract_string(line, '$.important_field') IS NOT NULL
GROUP BY 1
"""


@dataclass(frozen=True)
class Layers:
    bronze: Table
    silver: Table
    gold: Table

    @staticmethod
    def under(root: str, fmt: str = "parquet") -> "Layers":
        base = Table(root, fmt)
        return Layers(base.child("bronze"), base.child("silver"), base.child("gold"))


def stamp_ingest_time(df: DataFrame, name: str = "ingested_at", clock=None) -> DataFrame:
    """Add the ingest time; ``current_timestamp()`` is one value per query, so per write."""
    return df.withColumn(name, F.current_timestamp() if clock is None else F.lit(clock).cast("timestamp"))


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    for c in cols:
        df = df.where(F.col(c).isNotNull())
    return df


def count_by_group(df: DataFrame, *keys: str) -> DataFrame:
    """COUNT(*) per key; a null key is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def bronze_events(lines: DataFrame, clock=None, required: tuple[str, ...] = ("important_field", "category")) -> DataFrame:
    """Every non-blank line with all fields of the schema inferred over the lines (new fields
    included), the corrupt-record text, lineage columns and the ingest time."""
    schema = infer_json_schema(lines)
    # The grouping key keeps its text, also where lines give numbers.
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name == "category" else f.dataType) for f in schema.fields])
    parsed = parse_json_lines(lines, schema, keep=["file_path", "line_no"], reserved=("dt", "ingested_at"))
    for c in required:
        if c not in parsed.columns:
            parsed = parsed.withColumn(c, F.lit(None).cast("string"))
    return stamp_ingest_time(parsed.withColumn("dt", partition_date(F.col("file_path"))), clock=clock)


def silver_events(bronze: DataFrame, required: str = "important_field") -> DataFrame:
    return filter_not_null(bronze.where(F.col(CORRUPT).isNull()), required)


def layer_observation(df: DataFrame, layer: str) -> tuple[DataFrame, Observation]:
    """Attach row and null counters to a layer's write (collected by the same job, no second scan)."""
    obs = Observation(f"{layer}_metrics")
    cols = set(df.columns)
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics.append(F.count_if(F.col("important_field").isNull()).alias("null_important_field")
                   if "important_field" in cols else F.lit(0).cast("bigint").alias("null_important_field"))
    metrics.append(F.count_if(F.col("category").isNull()).alias("null_category"))
    metrics.append(F.count_if(F.col(CORRUPT).isNotNull()).alias("corrupt_rows")
                   if CORRUPT in cols else F.lit(0).cast("bigint").alias("corrupt_rows"))
    return df.observe(obs, *metrics), obs


def run_batch_medallion(spark: SparkSession, lines: DataFrame, layers: Layers, clock=None,
                        observe: bool = False) -> dict[str, dict]:
    """Write bronze, then silver from stored bronze, then gold from stored silver.

    With ``observe`` the row and null counts of each layer are gathered while it is
    written and returned per layer.
    """
    metrics: dict[str, dict] = {}

    def write(df: DataFrame, table: Table, layer: str) -> None:
        if observe:
            df, obs = layer_observation(df, layer)
            write_overwrite(df, table)
            metrics[layer] = obs.get
        else:
            write_overwrite(df, table)

    write(bronze_events(lines, clock), layers.bronze, "bronze")
    write(silver_events(scan_table(spark, layers.bronze)), layers.silver, "silver")
    silver = scan_table(spark, layers.silver)
    silver = silver.withColumn("category", F.col("category").cast("string"))
    write(count_by_group(silver, "category"), layers.gold, "gold")
    return metrics


def batch_event_medallion(spark: SparkSession, folder: str) -> DataFrame:
    """Gold of the batch medallion: silver record count per category."""
    use_utc(spark)
    layers = Layers.under(new_run_folder(spark, "batch_event_medallion"))
    run_batch_medallion(spark, landed_lines(spark, folder), layers)
    return scan_table(spark, layers.gold).select("category", "count")


def layer_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Row and null counts of bronze, silver and gold, observed while each layer is written."""
    use_utc(spark)
    layers = Layers.under(new_run_folder(spark, "layer_quality_metrics"))
    metrics = run_batch_medallion(spark, landed_lines(spark, folder), layers, observe=True)
    rows = [(name, int(m["rows"]), int(m["null_important_field"]), int(m["null_category"]), int(m["corrupt_rows"]))
            for name, m in ((n, metrics[n]) for n in ("bronze", "silver", "gold"))]
    publish = Table(layers.gold.path.rsplit("/", 1)[0]).child("_metrics")
    df = spark.createDataFrame(rows, "layer string, rows bigint, null_important_field bigint, null_category bigint, corrupt_rows bigint")
    write_overwrite(df.withColumn("run_at", F.current_timestamp()), publish)
    return scan_table(spark, publish).drop("run_at")


def gold_provenance_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Silver records per (category, landed file): how each file feeds each gold count."""
    use_utc(spark)
    layers = Layers.under(new_run_folder(spark, "gold_provenance_by_file"))
    run_batch_medallion(spark, landed_lines(spark, folder), layers)
    silver = scan_table(spark, layers.silver)
    return silver.groupBy("category", "file_path").agg(F.count(F.lit(1)).alias("rows"))


def daily_gold(silver: DataFrame) -> DataFrame:
    return silver.groupBy("dt", F.col("category").cast("string").alias("category")).agg(F.count(F.lit(1)).alias("count"))


def replace_dates(spark: SparkSession, rebuilt: DataFrame, table: Table, start: str, end: str) -> None:
    """Make ``rebuilt`` the whole content of the partitions dt = ``start``..``end``; other dates stay as they are."""
    overwrite_partitions(rebuilt, table, ["dt"])
    written = {str(r[0]) for r in scan_table(spark, table).where(F.col("dt").between(start, end)).select("dt").distinct().collect()}
    emptied = written - {str(r[0]) for r in rebuilt.select("dt").distinct().collect()}
    files = FileSystem(spark, table.path)
    for day in emptied:
        files.delete(f"{table.path}/dt={day}")


def backfill_gold_dates(spark: SparkSession, folder: str, start: str = "2026-03-10", end: str = "2026-03-12") -> DataFrame:
    """Daily gold partitioned by landing date; rebuild only ``start``..``end`` from their own files.

    A date of the range that has no silver records any more loses its partition.
    """
    use_utc(spark)
    root = new_run_folder(spark, "backfill_gold_dates")
    table = Table(root).child("daily_gold")
    lines = landed_lines(spark, folder)
    write_overwrite(daily_gold(silver_events(bronze_events(lines))), table, partition_by=["dt"])
    dt = partition_date(F.col("file_path"))
    window_lines = lines.where((dt >= F.lit(start)) & (dt <= F.lit(end)))
    rebuilt = materialize(daily_gold(silver_events(bronze_events(window_lines))), root + "/rebuilt")
    replace_dates(spark, rebuilt, table, start, end)
    return scan_table(spark, table).select("dt", "category", "count")


def build_daily_snapshots(spark: SparkSession, lines: DataFrame, snapshots: SnapshotTable) -> list[str]:
    """One gold snapshot per landing date d, over all files with dt at or before d.

    Bronze and silver are written once; each snapshot is a cumulative count taken
    from a per-(dt, category) gold, so the work per snapshot is small.
    """
    root = snapshots.path + "_work"
    layers = Layers.under(root)
    run_batch_medallion(spark, lines, layers)
    per_day = daily_gold(scan_table(spark, layers.silver))
    per_day_table = Table(root).child("daily_gold")
    write_overwrite(per_day, per_day_table)
    per_day = scan_table(spark, per_day_table)
    landed = lines.select(partition_date(F.col("file_path")).alias("dt")).where("dt is not null").distinct()
    dates = sorted(r[0] for r in landed.collect())
    # Each day's counts feed every snapshot on or after that day; the list of landing
    # dates is bounded by the time span, so this stays small whatever the volume.
    all_dates = F.array(*[F.lit(d) for d in dates])
    spread = per_day.where(F.col("dt").isNotNull()).select(
        "category", "count", F.explode(F.filter(all_dates, lambda d: d >= F.col("dt"))).alias("snapshot_date"))
    snap = spread.groupBy(F.date_format("snapshot_date", "yyyy-MM-dd").alias("_sid"), "category").agg(
        F.sum("count").alias("count"))
    return snapshots.write_many(snap, "_sid", [str(d) for d in dates])


def gold_snapshots_as_of(spark: SparkSession, folder: str, as_of: str = "2026-03-14") -> DataFrame:
    """Gold as it stood in the latest finished daily snapshot at or before ``as_of``."""
    use_utc(spark)
    snaps = SnapshotTable(spark, new_run_folder(spark, "gold_snapshots") + "/gold")
    build_daily_snapshots(spark, landed_lines(spark, folder), snaps)
    sid = snaps.latest_at_or_before(as_of)
    if sid is None:
        return spark.createDataFrame([], "category string, count bigint, snapshot_date date")
    return snaps.read(sid).select("category", "count", F.lit(sid).cast("date").alias("snapshot_date"))


def snapshot_retention(spark: SparkSession, folder: str, keep: int = 7) -> DataFrame:
    """Build the daily snapshots, then keep only the ``keep`` newest finished ones."""
    use_utc(spark)
    snaps = SnapshotTable(spark, new_run_folder(spark, "snapshot_retention") + "/gold")
    build_daily_snapshots(spark, landed_lines(spark, folder), snaps)
    snaps.retain(keep)
    remaining = snaps.finished_ids()
    if not remaining:
        return spark.createDataFrame([], "snapshot_date date, rows bigint")
    parts = [snaps.read(s).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(s).cast("date").alias("snapshot_date"), "rows")
             for s in remaining]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Landed lines that are JSON objects, with their partition date (shared by the SQL below).
_SILVER_CTE = r"""
WITH landed AS (
  SELECT DISTINCT CAST(NULLIF(regexp_extract(file_path, 'dt=(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS dt FROM landed_json),
obj AS (
  SELECT file_path, line_no, line,
         CAST(NULLIF(regexp_extract(file_path, 'dt=(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS dt
  FROM landed_json
  WHERE NOT regexp_matches(line, '^\s*$') AND json_valid(line)
    AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT'),
silver AS (
  SELECT file_path, dt, json_extract_string(line, '$.category') AS category FROM obj
  WHERE json_extract_string(line, '$.important_field') IS NOT NULL)
"""

# Silver records per (category, landed file).
PROVENANCE_SQL = _SILVER_CTE + """
SELECT category, file_path, count(*) AS "rows" FROM silver GROUP BY 1, 2
"""

# Daily gold: silver records per (landing date, category).
DAILY_GOLD_SQL = _SILVER_CTE + """
SELECT dt, category, count(*) AS "count" FROM silver GROUP BY 1, 2
"""

# Cumulative gold as of the latest landing date at or before 2026-03-14.
GOLD_SNAPSHOT_AS_OF_SQL = _SILVER_CTE + """
, snap AS (SELECT max(dt) AS d FROM landed WHERE dt <= DATE '2026-03-14')
SELECT category, count(*) AS "count", (SELECT d FROM snap) AS snapshot_date
FROM silver WHERE dt <= (SELECT d FROM snap) GROUP BY 1
"""

# Row counts (categories) of the seven newest daily cumulative snapshots.
SNAPSHOT_RETENTION_SQL = _SILVER_CTE + """
, dates AS (SELECT dt FROM landed WHERE dt IS NOT NULL ORDER BY dt DESC LIMIT 7)
SELECT d.dt AS snapshot_date, count(DISTINCT CASE WHEN s.dt IS NOT NULL THEN coalesce(s.category, '<null>') END) AS "rows"
FROM dates d LEFT JOIN silver s ON s.dt <= d.dt GROUP BY 1
"""

# Row and null counts of bronze (non-blank lines), silver and gold.
LAYER_METRICS_SQL = r"""
WITH bronze AS (
  SELECT line, json_valid(line) AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT' AS ok
  FROM landed_json WHERE NOT regexp_matches(line, '^\s*$')),
b AS (SELECT CASE WHEN ok THEN json_extract_string(line, '$.important_field') END AS important_field,
             CASE WHEN ok THEN json_extract_string(line, '$.category') END AS category, ok FROM bronze),
s AS (SELECT * FROM b WHERE important_field IS NOT NULL),
g AS (SELECT category, count(*) FROM s GROUP BY 1)
SELECT 'bronze' AS layer, count(*) AS "rows", count(*) FILTER (WHERE important_field IS NULL) AS null_important_field,
       count(*) FILTER (WHERE category IS NULL) AS null_category, count(*) FILTER (WHERE NOT ok) AS corrupt_rows FROM b
UNION ALL
SELECT 'silver', count(*), 0, count(*) FILTER (WHERE category IS NULL), 0 FROM s
UNION ALL
SELECT 'gold', count(*), 0, count(*) FILTER (WHERE category IS NULL), 0 FROM g
"""
