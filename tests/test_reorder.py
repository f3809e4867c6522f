from datetime import date

import duckdb
from pyspark.sql import functions as F

from strata.plans.accounts import current_accounts
from strata.plans.orders import LANDING_DATE, current_order_lines
from strata.plans.reorder import COLUMNS, ONE_CUTOFF_SQL, reorder_training_set, training_cutoffs, training_set
from strata.sources.landed import partition_date
from tests.conftest import rows_equal

LINES = "file_path string, line_no int, line string"


def expected(files, changes, cutoff):
    """Rows of one cutoff from the tables as they stood at it, built apart for this cutoff alone."""
    con = duckdb.connect()
    known = files.where(partition_date(F.col("file_path"), LANDING_DATE) < F.lit(cutoff))
    for name, rows in (("accounts", current_accounts(changes, f"{cutoff} 00:00:00")), ("known_lines", current_order_lines(known)),
                       ("all_lines", current_order_lines(files))):
        con.register(name, rows.toArrow())
    return con.execute(ONE_CUTOFF_SQL, {"cutoff": str(cutoff)}).fetchall()


def test_every_cutoff_knows_only_its_past(spark, sf001, tmp_path):
    files, changes = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("order_feed", "account_cdc"))
    cutoffs = training_cutoffs(files)
    assert len(cutoffs) > 1 and all(c.weekday() == 0 for c in cutoffs)
    want = [row for c in cutoffs for row in expected(files, changes, c)]
    assert any(r[-1] for r in want) and any(r[5] > 1 for r in want)
    stored = reorder_training_set(spark, sf001, str(tmp_path / "rows"))
    rows_equal(stored, want)
    one = stored.where(F.col("cutoff") == F.lit(cutoffs[0]))
    assert "PartitionFilters: [isnotnull(cutoff" in one._jdf.queryExecution().toString()


def test_cutoffs(spark):
    def of(*days):
        return training_cutoffs(spark.createDataFrame([(f"/in/{d}/a.csv", 1, "") for d in days], LINES))

    assert of("2026-03-01", "2026-03-08") == [date(2026, 3, 2)]
    assert of("2026-03-01", "2026-03-07") == []  # the week that follows is not whole
    assert of("2026-03-02", "2026-03-14") == []  # nothing landed before that Monday
    assert of("2026-03-02", "2026-03-15") == [date(2026, 3, 9)]


def test_moved_and_corrected_lines(spark):
    """Made-up lines: one order goes to another customer later, one file is older by name than it landed."""
    header = "order_id,customer_id,product_id,quantity,order_date,unit_price,note"
    files = {"/b/2026-03-01/1.csv": ["1,A,p,2,2026-03-01,1.5,", "1,A,q,1,2026-02-27,,"], "/c/2026-03-04/1.csv": ["1,B,p,2,2026-03-01,1.5,"],
             "/a/2026-03-10/1.csv": ["1,A,p,9,2026-03-10,1.5,", "2,B,p,1,2026-03-09,4,"], "/d/2026-03-22/1.csv": ["3, A,p,1,2026-03-16,4,"]}
    feed = spark.createDataFrame([(f, n, line) for f, lines in files.items() for n, line in enumerate([header, *lines], 1)], LINES)
    changes = spark.createDataFrame([(1, "A", "c", "DE", "2026-03-01"), (2, "B", "c", None, "2026-03-02"), (3, "A", "u", "FR", "2026-03-09"),
                                     (4, "A", "d", None, "2026-03-12")], "change_id long, account_id string, op string, country string, at string")
    changes = changes.select("*", F.to_timestamp("at").alias("updated_at"), *[F.lit(None).cast("string").alias(c) for c in ("name", "email", "segment")],
                             F.lit(None).cast("double").alias("credit_limit"))
    got = training_set(feed, changes).select(*COLUMNS)
    cutoffs = training_cutoffs(feed)
    assert len(cutoffs) == 3
    rows_equal(got, [row for c in cutoffs for row in expected(feed, changes, c)])
    assert {(str(r.cutoff), r.account_id, r.country, r.orders, r.revenue, r.ordered_next_week) for r in got.collect()} == {
        ("2026-03-02", "A", "DE", 1, 3.0, False), ("2026-03-02", "B", None, 0, 0.0, False),
        ("2026-03-09", "A", "FR", 1, 0.0, False), ("2026-03-09", "B", None, 1, 3.0, True), ("2026-03-16", "B", None, 2, 7.0, False)}
