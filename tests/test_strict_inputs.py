"""Inputs that break the rules of their format; all rows are made up for the test."""

import datetime as dt


from strata.plans.landed_events import parse_landed
from strata.plans.payments import pagination_gaps
from strata.sources.csvlines import parse_csv_lines
from strata.sources.landed import CORRUPT, corrupt_lines, infer_json_schema
from strata.sources.messages import MESSAGE_SCHEMA, parse_messages

LINES = "file_path string, line_no int, line string"


def test_wide_files_and_commas_in_headers_keep_every_value(spark):
    wide = [f"c{i}" for i in range(20)] + ["order_id"]
    rows = [("a", 1, ",".join(wide)), ("a", 2, ",".join(["x"] * 20 + ["A1", "surplus", "more"])),
            ("b", 1, '"order_id","a,b",quantity'), ("b", 2, '"B1","1,2",7'), ("b", 3, "B2")]
    got = parse_csv_lines(spark.createDataFrame(rows, LINES), ["order_id", "quantity", "a,b"], keep=["file_path"]).collect()
    assert sorted(tuple(r)[1:] for r in got) == [("A1", None, None), ("B1", "7", "1,2"), ("B2", None, None)]


def test_text_after_an_object_is_corrupt(spark):
    good = ['{"event_id":1,"amount":"12 EUR"}', ' {"event_id":2,"amount":3.5} ', "{}"]
    bad = ['{"event_id":3} xyz', '{"event_id":4}{"b":2}', '{"event_id":5,', "[1]", "7", '{"new":1}]']
    lines = spark.createDataFrame([("landing/dt=2026-03-01/x", i, t) for i, t in enumerate(good + bad + ["", "  "])], LINES)
    rows = parse_landed(lines).collect()
    assert sorted(r[CORRUPT] for r in rows if r[CORRUPT] is not None) == sorted(bad)
    assert sorted(r.line for r in corrupt_lines(lines).collect()) == sorted(bad)
    assert {r.amount for r in rows} == {None, 3.5}
    assert infer_json_schema(lines).fieldNames() == ["amount", "event_id"]


def test_times_of_messages(spark):
    times = ['"2026-03-01T10:00:00Z"', "1772359200000", '"1772359200000"', "99999999999999999999", "9223372036854775807", "true", "null"]
    values = ['{"event_id":%d,"event_time":%s}' % (i, t) for i, t in enumerate(times)] + ['{"event_id":9} tail']
    at = dt.datetime(2026, 3, 1)
    records = spark.createDataFrame([(None, bytearray(v.encode()), "t", 0, i, at, 0) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    got = {r["offset"]: r for r in parse_messages(records).collect()}
    hour = dt.datetime(2026, 3, 1, 10)
    assert [got[i].event_time for i in range(7)] == [hour, hour, None, None, None, None, None]
    assert [got[i].parse_ok for i in range(8)] == [True] * 7 + [False]
    alone = {r["offset"]: r for r in parse_messages(records, ("offset",), ("event_time",)).collect()}
    assert {i: (r.parse_ok, r.event_time) for i, r in alone.items()} == {i: (r.parse_ok, r.event_time) for i, r in got.items()}


def test_a_listing_ends_only_with_a_readable_last_page(spark):
    bodies = {"a": '{"page":1,"next_page":null,"data":[]}', "b": '{"page":1,"next_page":"two","data":[]}', "c": '{"page":1,', "d": None}
    pages = spark.createDataFrame([("/v2/payments", q, 1, 200, b) for q, b in bodies.items()],
                                  "endpoint string, query string, page int, status int, body string")
    assert {r["query"]: r.complete for r in pagination_gaps(pages).collect()} == {"a": True, "b": False, "c": False, "d": False}
