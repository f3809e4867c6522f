"""Made-up rows covering edge cases of parsing, cleaning and merging (all rows here are invented for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.merge import MergeTable, latest_per_key
from strata.plans import accounts, medallion, orders
from strata.sources.messages import MESSAGE_SCHEMA, parse_messages


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_medallion_edge_lines_and_rerun(spark, tmp_path):
    rows = [
        ("landing/events/dt=2026-03-01/a.json", 1, '{"important_field":"x","category":"a"}'),
        ("landing/events/dt=2026-03-01/a.json", 2, '{"important_field":null,"category":"a"}'),
        ("landing/events/dt=2026-03-01/a.json", 3, '{"category":"b"}'),
        ("landing/events/dt=2026-03-01/a.json", 4, '{"important_field":"","category":null}'),
        ("landing/events/dt=2026-03-01/a.json", 5, "{broken"),
        ("landing/events/dt=2026-03-01/a.json", 6, "   "),
        ("landing/events/dt=2026-03-02/b.json", 1, '{"important_field":"y","category":" A"}'),
    ]
    layers = medallion.Layers.under(str(tmp_path / "lake"))
    for _ in range(2):
        medallion.run_batch_medallion(spark, lines_df(spark, rows), layers)
    gold = {r["category"]: r["count"] for r in spark.read.parquet(layers.gold.path).collect()}
    assert gold == {"a": 1, None: 1, " A": 1}
    bronze = spark.read.parquet(layers.bronze.path)
    assert bronze.count() == 6
    assert bronze.where(F.col("_corrupt_record") == "{broken").count() == 1
    assert bronze.select("ingested_at").distinct().count() == 1


def test_csv_lines_headers_quotes_and_short_rows(spark):
    h7 = "order_id,customer_id,product_id,quantity,order_date,unit_price,note"
    h8 = h7 + ",channel"
    rows = [
        ("f1.csv", 1, h7),
        ("f1.csv", 2, 'O1,C1,P1,2,2026-03-01,1.50,"c,d"'),
        ("f1.csv", 3, 'O2,,P2,"",2026-03-01, ,NULL'),
        ("f1.csv", 4, "O3,C3"),
        ("f1.csv", 5, 'O4,C4,P4,1,2026-03-01,2.00,"he said ""hi""",surplus'),
        ("f2.csv", 1, h8),
        ("f2.csv", 2, "O5,C5,P5,3,2026-03-16,4.00,note,web"),
    ]
    got = {r["order_id"]: r for r in orders.parse_orders(lines_df(spark, rows)).collect()}
    assert got["O1"]["note"] == "c,d" and got["O1"]["channel"] is None
    assert got["O2"]["customer_id"] is None and got["O2"]["quantity"] is None
    assert got["O2"]["unit_price"] == " " and got["O2"]["note"] == "NULL"
    assert got["O3"]["product_id"] is None and got["O3"]["note"] is None
    assert got["O4"]["note"] == 'he said "hi"' and got["O4"]["channel"] is None
    assert got["O5"]["channel"] == "web"


def test_order_typing_rejects(spark):
    h = "order_id,customer_id,product_id,quantity,order_date,unit_price,note"
    vals = [("x", "2026-03-01"), ("3000000000", "2026-03-01"), ("2.7", "2026-03-01"), (" 5 ", "2026-03-01"),
            ("-3", "2026-02-30"), ("", "03/05/2026"), ("7", "")]
    rows = [("f.csv", 1, h)] + [("f.csv", i + 2, f"O{i},C,P,{q},{d},1.0,n") for i, (q, d) in enumerate(vals)]
    typed = {r["order_id"]: (r["quantity"], r["order_date"], list(r["rejected_columns"]))
             for r in orders.typed_order_rows(lines_df(spark, rows)).collect()}
    assert typed["O0"] == (None, dt.date(2026, 3, 1), ["quantity"])
    assert typed["O1"] == (None, dt.date(2026, 3, 1), ["quantity"])
    assert typed["O2"] == (None, dt.date(2026, 3, 1), ["quantity"])
    assert typed["O3"] == (5, dt.date(2026, 3, 1), [])
    assert typed["O4"] == (-3, None, ["order_date"])
    assert typed["O5"] == (None, None, ["order_date"])
    assert typed["O6"] == (7, None, [])


def cdc_rows():
    t = lambda h: dt.datetime(2026, 3, 1, h)
    return [
        (1, "A", "c", "Ann ", " ANN@X.ORG", "de", "smb", 10.0, t(1)),
        (2, "A", "u", "Ann", "ann@x.org", None, "smb", None, t(2)),
        (3, "B", "c", "Bob", "bob@@x", "USA", "ent", 5.0, t(1)),
        (4, "B", "d", None, None, None, None, None, t(3)),
        (5, "C", "c", "Cy", "cy@x.org", "FR", "smb", 1.0, t(4)),
        (6, "C", "u", "Cy2", "cy@x.org", "FR", "smb", 1.0, t(4)),
    ]


CDC_SCHEMA = ("change_id bigint, account_id string, op string, name string, email string, country string, "
              "segment string, credit_limit double, updated_at timestamp")


def test_current_accounts_last_change_wins(spark):
    cur = {r["account_id"]: r for r in accounts.current_accounts(spark.createDataFrame(cdc_rows(), CDC_SCHEMA)).collect()}
    assert set(cur) == {"A", "C"}
    assert cur["A"]["country"] is None and cur["A"]["credit_limit"] is None
    assert cur["C"]["name"] == "Cy2"


def test_merge_is_order_and_split_independent(spark, tmp_path):
    rows = cdc_rows()
    results = []
    for i, split in enumerate([[rows], [rows[3:], rows[:3]], [rows[5:], rows[:2], rows[2:5], rows]]):
        table = MergeTable(spark, str(tmp_path / f"t{i}"), ["account_id"], ["updated_at", "change_id"])
        for part in split:
            state = table.merge(spark.createDataFrame(part, CDC_SCHEMA))
        results.append(sorted(tuple(r) for r in state.where("op <> 'd'").select("account_id", "name", "change_id").collect()))
    assert results[0] == results[1] == results[2]


def test_clean_accounts(spark):
    cur = accounts.current_accounts(spark.createDataFrame(cdc_rows(), CDC_SCHEMA))
    a = {r["account_id"]: r for r in accounts.clean_accounts(cur).collect()}
    assert a["A"]["name"] == "Ann" and a["A"]["email"] == "ann@x.org" and a["A"]["email_valid"]
    again = {r["account_id"]: r for r in accounts.clean_accounts(accounts.clean_accounts(cur).drop("email_valid")).collect()}
    assert again == a


def test_change_feed(spark):
    before = spark.createDataFrame([("A", "n", "e", "DE", "s", 1.0), ("B", "n", None, None, "s", 1.0)],
                                   "account_id string, name string, email string, country string, segment string, credit_limit double")
    after = spark.createDataFrame([("B", "n", None, None, "s", 2.0), ("C", "n", "e", "FR", "s", 1.0)],
                                  "account_id string, name string, email string, country string, segment string, credit_limit double")
    got = {r["account_id"]: (r["change_type"], list(r["changed_columns"])) for r in accounts.change_feed(before, after).collect()}
    assert got == {"A": ("delete", []), "B": ("update", ["credit_limit"]), "C": ("insert", [])}


def test_message_payload_parsing(spark):
    # Made-up topic records, including broken ones.
    vals = [b'{"event_id":1,"user_id":2,"event_type":"view","event_time":"2026-03-01T00:00:01.500Z"}',
            b'{"event_id":2,"event_time":1772323200000,"amount":1.5}',
            b'{"event_id":3,"user_id":',
            b'\xff\xfe{"event_id":4}',
            b'{"event_id":5}',
            None]
    rows = [(None, v, "t", 0, i, dt.datetime(2026, 3, 1), 0) for i, v in enumerate(vals)]
    got = {r["offset"]: r for r in parse_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    assert set(got) == {0, 1, 2, 3, 4}
    assert got[0]["parse_ok"] and got[0]["event_time"] == dt.datetime(2026, 3, 1, 0, 0, 1, 500000)
    assert got[1]["event_time"] == dt.datetime(2026, 3, 1, 0, 0) and got[1]["amount"] == 1.5
    assert not got[2]["parse_ok"] and got[2]["event_id"] is None
    assert not got[3]["parse_ok"]
    assert got[4]["parse_ok"] and got[4]["event_time"] is None


def test_latest_per_key_prefers_greatest_order(spark):
    df = spark.createDataFrame([("k", "f1", 9, "old"), ("k", "f2", 1, "new"), ("j", "f1", 1, "only")],
                               "k string, f string, n int, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["f", "n"], ["v"]).collect()}
    assert got == {"k": "new", "j": "only"}


def test_history_merge_in_batches_equals_full(spark, tmp_path):
    rows = cdc_rows()
    full = accounts.AccountHistory(spark, str(tmp_path / "full")).merge(spark.createDataFrame(rows, CDC_SCHEMA))
    split = accounts.AccountHistory(spark, str(tmp_path / "split"))
    for part in (rows[:2], rows[4:], rows[2:4], rows[:3]):
        got = split.merge(spark.createDataFrame(part, CDC_SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))
    cur = {r["account_id"]: r["is_current"] for r in full.where("is_current").collect()}
    assert set(cur) == {"A", "C"}


def test_land_csv_and_profile_partitions(spark, tmp_path):
    from strata.sources.files import land_csv, profile_partitions
    src = tmp_path / "csv"
    src.mkdir()
    # Made-up CSV file for the test.
    (src / "a.csv").write_text('id,some_column\n1,x\n2,\n3,""\n4, \n5,NULL\n6,"c,d"\n')
    out = land_csv(spark, str(src), str(tmp_path / "out"), ["some_column"])
    assert sorted(r["id"] for r in out.collect()) == ["1", "4", "5", "6"]
    spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v int").write.partitionBy("k").parquet(str(tmp_path / "p"))
    prof = {r["k"]: r["rows"] for r in profile_partitions(spark, str(tmp_path / "p"), ["k"]).collect()}
    assert prof == {"a": 2, "b": 1}


def test_extract_since_mark(spark):
    changes = spark.createDataFrame(cdc_rows(), CDC_SCHEMA)
    rows, mark = accounts.extract_since(changes, 0)
    assert rows.count() == 6 and mark == 6
    rows, mark2 = accounts.extract_since(changes, mark)
    assert rows.count() == 0 and mark2 == mark
    rows, mark3 = accounts.extract_since(changes, 4)
    assert sorted(r["change_id"] for r in rows.collect()) == [5, 6] and mark3 == 6


def test_quality_rules_quarantine_and_fail(spark):
    from strata.plans import landed_events
    # Made-up parsed records, one clean and one failing three rules.
    rows = [("1", "x", " View", 10, "2026-03-01T00:00:00Z", 1.0), ("a", "", "nope", 11, "yesterday", -1.0)]
    recs = spark.createDataFrame(rows, "event_id string, important_field string, category string, user_id bigint, ts string, amount double")
    rules = landed_events.expectation_rules()
    good, bad = landed_events.split_failing(recs, rules, "quarantine")
    assert [r["event_id"] for r in good.collect()] == ["1"]
    assert sorted(bad.first()["failed_rules"]) == sorted(["important_field_present", "category_known", "ts_parses",
                                                          "amount_non_negative", "event_id_numeric"])
    counts = {r["rule"]: (r["passed"], r["failed"]) for r in landed_events.evaluate_expectations(recs, rules).collect()}
    assert all(v == (1, 1) for v in counts.values())
    raised = False
    try:
        landed_events.split_failing(recs, rules, "fail")
    except ValueError:
        raised = True
    assert raised
