from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F
from strata.plans.orders import LANDING_DATE, typed_order_rows
from strata.sources.landed import partition_date
from strata.streaming.order_accounts import LINE_COLUMNS, LINES_WITH_ACCOUNTS_SQL, OrderAccountJoin
from tests.conftest import rows_equal

END = date(2026, 12, 31)


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return [spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("order_feed", "account_cdc")]


@pytest.fixture(scope="module")
def want(inputs):
    files, changes = inputs
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("typed_lines", typed_order_rows(files).where(F.size("rejected_columns") == 0).select(*LINE_COLUMNS).toArrow())
    con.register("account_cdc", changes.withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz")).toArrow())
    rows = con.execute(LINES_WITH_ACCOUNTS_SQL).fetchall()
    assert sum(r[6] is not None for r in rows) > 100 and any(r[6] is None for r in rows)
    return rows


def arrive(inputs, landing, lines_from, lines_to, changes_from, changes_to):
    """Let the files landed, and the changes made, in a span of days arrive."""
    files, changes = inputs
    for rows, day, span, name in ((files, partition_date(F.col("file_path"), LANDING_DATE), (lines_from, lines_to), "lines"),
                                  (changes, F.to_date("updated_at"), (changes_from, changes_to), "changes")):
        rows.where((day >= F.lit(span[0])) & (day < F.lit(span[1]))).coalesce(1).write.mode("append").parquet(f"{landing}/{name}")


def run(spark, root, **more):
    join = OrderAccountJoin(spark, f"{root}/state", most_batches=1)
    join.run(f"{root}/landing/lines", f"{root}/landing/changes", **more)
    return join


@pytest.mark.parametrize("changes_at", [["2026-01-01", "2026-03-03", "2026-03-09", "2027-01-01"], ["2026-01-01", "2026-03-20", "2026-03-25", "2027-01-01"]],
                         ids=["lines ahead", "changes ahead"])
def test_either_stream_may_run_ahead(spark, inputs, want, tmp_path, changes_at):
    lines_at = ["2026-01-01", "2026-03-08", "2026-03-15", "2027-01-01"]
    written = []
    for i in range(3):
        arrive(inputs, tmp_path / "landing", *lines_at[i:i + 2], *changes_at[i:i + 2])
        join = run(spark, tmp_path, **({"complete_until": END} if i == 2 else {}))
        written.append(join.read().count())
    assert 0 < written[0] < written[1] < written[2]
    rows_equal(join.read(), want)
    assert join.accounts.rows().count() < inputs[1].count()  # replaced versions are forgotten
    pieces = join.joined.finished_ids()
    assert run(spark, tmp_path).joined.finished_ids() == pieces


def test_nothing_arrived(spark, inputs, tmp_path):
    arrive(inputs, tmp_path / "landing", "2020-01-01", "2020-01-02", "2020-01-01", "2020-01-02")
    assert run(spark, tmp_path).read().count() == 0
