"""Landed JSON event files: scanning, quarantine, profiling, drift, dedupe and quality rules.

Every job here reads the ``landed_json`` lines table ((file_path, line_no, line)
per line of each landed file) and parses the lines with one schema inferred over
all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.jsontext import field_kinds, holds_one_value, is_blank
from strata.functions.timefmt import iso_instant
from strata.session import new_run_folder, use_utc
from strata.sources.inputs import read_input
from strata.sources.landed import CORRUPT, corrupt_lines, infer_json_schema, parse_json_lines, partition_date
from strata.tables import materialize

# Typed columns of a landed event record, in output order.
EVENT_COLUMNS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("important_field", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("device", T.StructType([T.StructField("app_version", T.StringType()), T.StructField("os", T.StringType())])),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

# Event categories a record may carry.
KNOWN_CATEGORIES = ["view", "click", "purchase", "signup", "error", "logout"]


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "landed_json")


def conform(parsed: DataFrame, columns: T.StructType = EVENT_COLUMNS, keep: list[str] | None = None) -> DataFrame:
    """Project parsed records onto the typed event columns; a field never seen is null."""
    keep = keep or []
    have = {f.name: f.dataType for f in parsed.schema.fields}
    out = []
    for f in columns.fields:
        if f.name not in have:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif have[f.name] == f.dataType:
            out.append(F.col(f.name))
        else:
            out.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
    extra = [CORRUPT] if CORRUPT in have else []
    return parsed.select(*keep, *out, *extra)


def parse_landed(lines: DataFrame, keep: list[str] | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Parsed non-blank lines with the typed event columns and ``_corrupt_record``."""
    keep = keep if keep is not None else ["file_path", "line_no"]
    schema = schema or infer_json_schema(lines)
    return conform(parse_json_lines(lines, schema, keep=keep), keep=keep)


def scan_landed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank landed line as a typed record (corrupt lines kept), with its partition date."""
    parsed = parse_landed(landed_lines(spark, folder), keep=["file_path"])
    return parsed.select(*[f.name for f in EVENT_COLUMNS.fields], CORRUPT,
                         partition_date(F.col("file_path")).alias("dt"))


def valid_records(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    return parse_landed(landed_lines(spark, folder), keep=keep).where(F.col(CORRUPT).isNull())


def quarantine_corrupt_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the non-blank landed lines that are not one JSON object to a quarantine table, for repair; return it."""
    corrupt = corrupt_lines(landed_lines(spark, folder)).select("file_path", "line_no", "line")
    return materialize(corrupt, new_run_folder(spark, "quarantine_landed") + "/lines")


def profile_landing_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines, blank and corrupt lines per ``dt=`` partition, as a crawler reports them."""
    lines = landed_lines(spark, folder)
    probe = T.StructType([T.StructField(CORRUPT, T.StringType())])
    blank = is_blank(F.col("line"))
    parsed = F.from_json(F.col("line"), probe, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    corrupt = ~blank & (parsed[CORRUPT].isNotNull() | ~holds_one_value(F.col("line")))
    return (lines.select(partition_date(F.col("file_path")).alias("dt"), "file_path",
                         blank.alias("blank"), corrupt.alias("corrupt"))
            .groupBy("dt")
            .agg(F.count_distinct("file_path").alias("files"), F.count(F.lit(1)).alias("lines"),
                 F.count_if("blank").alias("blank_lines"), F.count_if("corrupt").alias("corrupt_lines")))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per top-level field and JSON type: lines holding it, and the first and last landing date seen."""
    lines = landed_lines(spark, folder)
    probe = T.StructType([T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(F.col("line"), probe, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    objects = lines.where(~is_blank(F.col("line")) & parsed[CORRUPT].isNull())
    kinds = objects.select(partition_date(F.col("file_path")).alias("dt"),
                           F.explode(field_kinds(F.col("line"))).alias("field", "json_type"))
    return kinds.groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("lines"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))


def dedupe_landed_events(spark: SparkSession, folder: str) -> DataFrame:
    """One copy per event_id (as text): the copy with the smallest (file_path, line_no).

    ``min`` over a struct is a partial aggregate, so a hot event id is combined on
    the map side before the shuffle.
    """
    recs = valid_records(spark, folder).where(F.col("event_id").isNotNull())
    first = F.min(F.struct("file_path", "line_no", "category", "important_field")).alias("m")
    return recs.groupBy("event_id").agg(first).select(
        "event_id", "m.file_path", "m.line_no", "m.category", "m.important_field")


def expectation_rules() -> list[tuple[str, F.Column]]:
    """Named expectations on parsed landed events: (rule, passing condition)."""
    cat = F.lower(F.trim(F.col("category")))
    return [
        ("important_field_present", F.col("important_field").isNotNull() & (F.col("important_field") != "")),
        ("category_known", cat.isin(*KNOWN_CATEGORIES)),
        ("ts_parses", iso_instant(F.col("ts")).isNotNull()),
        ("amount_non_negative", F.col("amount").isNotNull() & (F.col("amount") >= 0)),
        ("event_id_numeric", F.col("event_id").rlike(r"^\d+$")),
    ]


def evaluate_expectations(records: DataFrame, rules: list[tuple[str, F.Column]]) -> DataFrame:
    """Pass and fail counts per rule, in one pass over the records."""
    aggs = []
    for name, cond in rules:
        ok = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(ok).alias(f"{name}__p"), F.count_if(~ok).alias(f"{name}__f")]
    wide = records.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__p`, `{n}__f`" for n, _ in rules)
    return wide.selectExpr(f"stack({len(rules)}, {stack}) as (rule, passed, failed)")


def data_quality_expectations(spark: SparkSession, folder: str, mode: str = "quarantine") -> DataFrame:
    """Pass and fail counts per rule; with ``mode='quarantine'`` failing rows are also written,
    with the names of the rules they fail, and with ``mode='fail'`` any failure stops the run."""
    use_utc(spark)
    records = valid_records(spark, folder)
    rules = expectation_rules()
    if mode in ("quarantine", "fail"):
        _, failing = split_failing(records, rules, mode)
        if mode == "quarantine":
            from strata.session import new_run_folder
            from strata.tables import Table, write_overwrite
            write_overwrite(failing, Table(new_run_folder(spark, "event_quality")).child("quarantine"))
    return evaluate_expectations(records, rules)


def split_failing(records: DataFrame, rules: list[tuple[str, F.Column]], mode: str = "quarantine"):
    """Apply rules to rows: ``fail`` raises on any failure, ``quarantine`` returns (passing, failing with rule names)."""
    failed = F.filter(F.array(*[F.when(~F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]), lambda x: x.isNotNull())
    tagged = records.withColumn("failed_rules", failed)
    if mode == "fail":
        bad = tagged.where(F.size("failed_rules") > 0).limit(1).count()
        if bad:
            raise ValueError("data quality expectations failed")
    return tagged.where(F.size("failed_rules") == 0).drop("failed_rules"), tagged.where(F.size("failed_rules") > 0)


def merge_evolving_json_schema(spark: SparkSession, folder: str, split_date: str = "2026-03-15") -> DataFrame:
    """Two loads with their own inferred schemas, combined by column name with widened types."""
    lines = landed_lines(spark, folder)
    dt = partition_date(F.col("file_path"))
    loads = []
    for part in (lines.where(dt < F.lit(split_date)), lines.where((dt >= F.lit(split_date)) | dt.isNull())):
        schema = infer_json_schema(part)
        if not schema.fields:
            continue
        loads.append(parse_json_lines(part, schema, keep=[]).where(F.col(CORRUPT).isNull()).drop(CORRUPT))
    from strata.operators.schema import evolve_schema
    merged = evolve_schema(*loads)
    cols = ["event_id", "important_field", "category", "user_id", "ts", "amount", "region"]
    types = {f.name: f.dataType for f in EVENT_COLUMNS.fields}
    have = set(merged.columns)
    return merged.select(*[(F.col(c).cast(types[c]) if c in have else F.lit(None).cast(types[c])).alias(c) for c in cols])


# Non-blank landed lines that are not one JSON object.
CORRUPT_LINES_SQL = r"""
SELECT file_path, line_no, line FROM landed_json
WHERE NOT regexp_matches(line, '^\s*$')
  AND NOT (json_valid(line) AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT')
"""

# Files, lines, blank and corrupt lines per landing date.
PARTITION_PROFILE_SQL = r"""
SELECT CAST(NULLIF(regexp_extract(file_path, 'dt=(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS dt,
       count(DISTINCT file_path) AS files, count(*) AS lines,
       count(*) FILTER (WHERE regexp_matches(line, '^\s*$')) AS blank_lines,
       count(*) FILTER (WHERE NOT regexp_matches(line, '^\s*$')
            AND NOT (json_valid(line) AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT')) AS corrupt_lines
FROM landed_json GROUP BY 1
"""

# Valid landed records (shared by the SQL below).
_RECORDS_CTE = r"""
WITH rec AS (
  SELECT file_path, line_no, line FROM landed_json
  WHERE NOT regexp_matches(line, '^\s*$') AND json_valid(line)
    AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT')
"""

# First copy of each event id (as text) by (file_path, line_no).
DEDUPED_EVENTS_SQL = _RECORDS_CTE + """
SELECT json_extract_string(line, '$.event_id') AS event_id,
       arg_min(file_path, (file_path, line_no)) AS file_path, arg_min(line_no, (file_path, line_no)) AS line_no,
       arg_min(json_extract_string(line, '$.category'), (file_path, line_no)) AS category,
       arg_min(json_extract_string(line, '$.important_field'), (file_path, line_no)) AS important_field
FROM rec WHERE json_extract_string(line, '$.event_id') IS NOT NULL GROUP BY 1
"""

# Pass and fail counts of the named expectations.
EXPECTATIONS_SQL = _RECORDS_CTE + r"""
, f AS (SELECT json_extract_string(line, '$.important_field') AS imp, json_extract_string(line, '$.category') AS cat,
               json_extract_string(line, '$.ts') AS ts, TRY_CAST(json_extract_string(line, '$.amount') AS DOUBLE) AS amount,
               json_extract_string(line, '$.event_id') AS event_id FROM rec),
t AS (SELECT coalesce(imp IS NOT NULL AND imp <> '', false) AS r1,
             coalesce(lower(trim(cat)) IN ('view', 'click', 'purchase', 'signup', 'error', 'logout'), false) AS r2,
             coalesce(regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
                      AND TRY_CAST(ts AS TIMESTAMPTZ) IS NOT NULL, false) AS r3,
             coalesce(amount >= 0, false) AS r4, coalesce(regexp_matches(event_id, '^\d+$'), false) AS r5 FROM f)
SELECT 'important_field_present' AS rule, count(*) FILTER (WHERE r1) AS passed, count(*) FILTER (WHERE NOT r1) AS failed FROM t
UNION ALL SELECT 'category_known', count(*) FILTER (WHERE r2), count(*) FILTER (WHERE NOT r2) FROM t
UNION ALL SELECT 'ts_parses', count(*) FILTER (WHERE r3), count(*) FILTER (WHERE NOT r3) FROM t
UNION ALL SELECT 'amount_non_negative', count(*) FILTER (WHERE r4), count(*) FILTER (WHERE NOT r4) FROM t
UNION ALL SELECT 'event_id_numeric', count(*) FILTER (WHERE r5), count(*) FILTER (WHERE NOT r5) FROM t
"""

# JSON type of every top-level field per line, with landing dates.
SCHEMA_DRIFT_SQL = _RECORDS_CTE + r"""
, kv AS (SELECT CAST(NULLIF(regexp_extract(file_path, 'dt=(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS dt,
                unnest(json_keys(line)) AS field, line FROM rec),
ty AS (SELECT dt, field, json_type(line, '$."' || field || '"') AS t FROM kv)
SELECT field, CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN 'integer'
                   WHEN t = 'DOUBLE' THEN 'number' WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t = 'OBJECT' THEN 'object'
                   WHEN t = 'ARRAY' THEN 'array' WHEN t = 'NULL' THEN 'null' ELSE t END AS json_type,
       count(*) AS lines, min(dt) AS first_dt, max(dt) AS last_dt
FROM ty GROUP BY 1, 2
"""
