import os

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.operators.batches import BatchTable
from strata.plans.accounts import account_changes
from strata.plans.erasure import ERASURE_SQL, Holding, account_holdings, deleted_accounts, erase, erase_from_all
from tests.conftest import rows_equal


def test_all_tables_of_the_lake(spark, sf001, tmp_path):
    holdings = account_holdings(spark, sf001, str(tmp_path))
    before = {name: h.table.read().toPandas() for name, h in holdings.items()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW account_cdc AS SELECT * FROM '{sf001}/account_cdc.parquet'")
    for view, name in (("history", "history_rows"), ("order_lines", "order_lines"), ("payments", "payments")):
        con.register(view, before[name])
    want = con.execute(ERASURE_SQL).fetchall()
    gone = deleted_accounts(account_changes(spark, sf001))
    rows_equal(erase_from_all(spark, holdings, gone), want)
    assert sum(r[1] for r in want) and sum(r[2] for r in want)
    for i, (name, holding) in enumerate(holdings.items(), 1):
        assert holding.table.read().count() == len(before[name]) - sum(r[i] for r in want)
    again = erase_from_all(spark, holdings, gone).collect()
    assert len(again) == len(want) and all(r[1] == r[2] == r[3] == 0 for r in again)


def stored(spark, path):
    table = BatchTable(spark, str(path))
    for rows in ([("A1", 1), (" a1", 2), ("B", 3), (None, 4)], [("B", 5)], [("a1 ", 6)]):
        table.append(spark.createDataFrame(rows, "owner string, n int"))
    return table


def test_only_touched_batches_are_written_again(spark, tmp_path):
    table = stored(spark, tmp_path / "t")
    rows, left = erase(Holding(table, "owner"), spark.createDataFrame([("A1",), ("C",)], "account_id string"), f"{tmp_path}/report")
    assert [tuple(r) for r in rows.collect()] == [("A1", 3)] and not left
    assert {r.n for r in table.read().collect()} == {3, 4, 5}
    # No file of the table, read or unread, holds an erased row.
    assert sorted(os.listdir(tmp_path / "t/data")) == ["batch=000000002", "batch=000000004"]


def test_failure_midway_loses_nothing(spark, tmp_path, monkeypatch):
    table, gone = stored(spark, tmp_path / "t"), spark.createDataFrame([("A1",)], "account_id string")
    fs = type(table.fs)
    with monkeypatch.context() as broken:  # the new batch is written, but not committed
        broken.setattr(fs, "write_text", lambda *_: (_ for _ in ()).throw(OSError("made to fail")))
        with pytest.raises(OSError):
            erase(Holding(table, "owner"), gone, f"{tmp_path}/r1")
    assert table.read().count() == 6
    erase(Holding(table, "owner"), gone, f"{tmp_path}/r2")
    assert {r.n for r in table.read().collect()} == {3, 4, 5}


def test_earlier_runs_files_are_named_not_removed(spark, tmp_path):
    stored(spark, tmp_path / "t")
    _, left = erase(Holding(BatchTable(spark, f"{tmp_path}/t"), "owner"), spark.createDataFrame([("B",)], "account_id string"), f"{tmp_path}/r")
    assert [os.path.basename(f) for f in left] == ["batch=000000001", "batch=000000002"] and all(map(os.path.exists, left))
