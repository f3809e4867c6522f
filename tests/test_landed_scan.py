"""Landed JSON scans against DuckDB's JSON functions."""

from pyspark.sql import functions as F

from strata.plans import landed_events, layout
from tests.conftest import rows_equal

# Typed scalar fields of every non-blank landed line; corrupt lines keep only their text.
SCAN_SQL = r"""
WITH l AS (SELECT file_path, line, json_valid(line) AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT' AS ok
           FROM landed_json WHERE NOT regexp_matches(line, '^\s*$'))
SELECT CASE WHEN ok THEN json_extract_string(line, '$.event_id') END,
       CASE WHEN ok THEN json_extract_string(line, '$.important_field') END,
       CASE WHEN ok THEN json_extract_string(line, '$.category') END,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(line, '$.user_id') AS BIGINT) END,
       CASE WHEN ok THEN json_extract_string(line, '$.ts') END,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(line, '$.amount') AS DOUBLE) END,
       CASE WHEN ok THEN json_extract_string(line, '$.region') END,
       CASE WHEN ok THEN json_extract_string(line, '$.device.os') END,
       CASE WHEN ok THEN json_array_length(line, '$.tags') END,
       CASE WHEN NOT ok THEN line END,
       CAST(regexp_extract(file_path, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE)
FROM l
"""


def test_scan_landed_json(spark, sf001, duck):
    df = landed_events.scan_landed_json(spark, sf001).select(
        "event_id", "important_field", "category", "user_id", "ts", "amount", "region", F.col("device.os"),
        F.size("tags").alias("n_tags"), "_corrupt_record", "dt")
    df = df.withColumn("n_tags", F.when(F.col("n_tags") >= 0, F.col("n_tags")))
    rows_equal(df, duck.execute(SCAN_SQL).fetchall())


def test_merged_schema_values(spark, sf001, duck):
    merged = landed_events.merge_evolving_json_schema(spark, sf001)
    assert [f.dataType.simpleString() for f in merged.schema.fields] == ["string", "string", "string", "bigint", "string", "double", "string"]
    want = duck.execute("""
        SELECT json_extract_string(line, '$.event_id'), json_extract_string(line, '$.important_field'),
               json_extract_string(line, '$.category'), TRY_CAST(json_extract_string(line, '$.user_id') AS BIGINT),
               json_extract_string(line, '$.ts'), TRY_CAST(json_extract_string(line, '$.amount') AS DOUBLE),
               json_extract_string(line, '$.region')
        FROM landed_json WHERE NOT regexp_matches(line, '^\\s*$') AND json_valid(line)
          AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT'""").fetchall()
    rows_equal(merged, want)


def test_read_events_for_day(spark, sf001, duck):
    want = duck.execute(r"""
        WITH rec AS (SELECT line FROM landed_json WHERE NOT regexp_matches(line, '^\s*$') AND json_valid(line)
                     AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT'),
        t AS (SELECT json_extract_string(line, '$.event_id') AS event_id, json_extract_string(line, '$.category') AS category,
                     TRY_CAST(json_extract_string(line, '$.user_id') AS BIGINT) AS user_id, json_extract_string(line, '$.ts') AS ts FROM rec)
        SELECT * FROM t WHERE regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
          AND CAST(TRY_CAST(ts AS TIMESTAMPTZ) AS DATE) = DATE '2026-03-10'""").fetchall()
    rows_equal(layout.read_events_for_day(spark, sf001), want)


def test_silver_landed_events_one_row_per_event(spark, sf001):
    silver = layout.silver_landed_events(spark, sf001)
    dedup = landed_events.dedupe_landed_events(spark, sf001)
    assert silver.count() == silver.select("event_id").distinct().count() == dedup.count()
    joined = silver.join(dedup.select("event_id", F.col("file_path").alias("f"), F.col("line_no").alias("n")), "event_id")
    assert joined.where((F.col("f") != F.col("file_path")) | (F.col("n") != F.col("line_no"))).count() == 0
    assert silver.where(F.col("category") != F.lower(F.trim("category"))).count() == 0
