"""Layout effects (pruning, clustering), approximate jobs within their bounds, and plan shape."""

import pytest
from pyspark.sql import functions as F

from strata.plans import access, landed_events, layout, medallion, orders, topic
from strata.session import new_run_folder
from strata.tables import Table

# Parsed non-corrupt landed records per UTC event date of ts.
EVENTS_BY_DATE_SQL = r"""
WITH rec AS (SELECT line FROM landed_json WHERE NOT regexp_matches(line, '^\s*$') AND json_valid(line)
             AND (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT'),
t AS (SELECT json_extract_string(line, '$.ts') AS ts FROM rec)
SELECT CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
            THEN CAST(TRY_CAST(ts AS TIMESTAMPTZ) AS DATE) END AS event_date, count(*) AS "rows"
FROM t GROUP BY 1
"""


def test_write_partitioned_events_counts(spark, sf001, duck):
    from tests.conftest import rows_equal
    rows_equal(layout.write_partitioned_events(spark, sf001), duck.execute(EVENTS_BY_DATE_SQL).fetchall())


def test_read_day_prunes_partitions(spark, sf001):
    table = Table(new_run_folder(spark, "test_pruning")).child("events")
    layout.write_events_by_date(landed_events.valid_records(spark, sf001).select("event_id", "category", "user_id", "ts"), table)
    df = layout.read_day(spark, table, "2026-03-10")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2026-03-10" in plan
    files = {r[0] for r in df.select(F.col("_metadata.file_path")).distinct().collect()}
    assert files and all("event_date=2026-03-10" in f for f in files)


def test_zorder_skips_files_for_both_columns(spark, sf001):
    lines = orders.order_lines(spark, sf001)
    z = Table(new_run_folder(spark, "test_z")).child("z")
    s = Table(new_run_folder(spark, "test_s")).child("s")
    layout.write_zordered(lines, z, "customer_id", "product_id", 16)
    lines.repartitionByRange(16, "product_id").sortWithinPartitions("product_id").write.parquet(s.path)
    assert sorted(tuple(r) for r in spark.read.parquet(z.path).collect()) == sorted(tuple(r) for r in lines.collect())

    def touched(table, col, value):
        return layout.file_ranges(spark, table, col).where((F.col("lo") <= value) & (F.col("hi") >= value)).count()

    cust = [r[0] for r in lines.where("customer_id is not null").select("customer_id").distinct().limit(20).collect()]
    z_hits = sum(touched(z, "customer_id", c) for c in cust)
    s_hits = sum(touched(s, "customer_id", c) for c in cust)
    assert z_hits < 0.6 * s_hits
    prods = [r[0] for r in lines.select("product_id").distinct().limit(20).collect()]
    assert sum(touched(z, "product_id", p) for p in prods) < 16 * len(prods) * 0.6


def test_approx_distinct_users_within_bound(spark, sf001):
    ev = topic.parsed_events(topic.messages(spark, sf001), require=("user_id", "event_time"))
    exact = {r[0]: r[1] for r in ev.groupBy(F.date_trunc("hour", "event_time")).agg(F.count_distinct("user_id")).collect()}
    est = {r[0]: r[1] for r in topic.approx_distinct_users_per_hour(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_delay_quantiles_rank_bounds(spark, sf001):
    msgs = topic.messages(spark, sf001)
    ev = topic.parsed_events(msgs.where("timestampType = 1"), topic=None, require=("event_time",))
    delays = {}
    for r in ev.select("topic", ((F.unix_micros("timestamp") - F.unix_micros("event_time")) / 1e6).alias("d")).collect():
        delays.setdefault(r[0], []).append(r[1])
    for r in topic.approx_delay_quantiles(spark, sf001).collect():
        d = sorted(delays[r["topic"]])
        n = len(d)
        lo, hi = (r["q"] - 0.01) * n, (r["q"] + 0.01) * n
        ranks = [i + 1 for i, v in enumerate(d) if v == r["delay_seconds"]]
        assert any(lo <= k <= hi for k in ranks)


def test_heavy_hitters_bounds(spark, sf001):
    msgs = topic.messages(spark, sf001).where("key is not null")
    n = msgs.count()
    exact = {r[0]: r[1] for r in msgs.groupBy(F.col("key").cast("string")).count().collect()}
    got = {r[0]: r[1] for r in topic.heavy_hitter_keys(spark, sf001).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)


@pytest.mark.parametrize("job", [medallion.batch_event_medallion, orders.upsert_order_lines, topic.sessionize_user_events,
                                 topic.purchase_funnel_daily, access.audit_access_violations, landed_events.schema_drift_report])
def test_plans_have_no_python_udfs(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = topic.topic_partition_stats(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "timestampType" not in plan.split("ReadSchema:")[1].split("\n")[0]
