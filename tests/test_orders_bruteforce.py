"""Order jobs against a plain-Python reading of the same CSV lines (csv module, per-file headers)."""

import csv
import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.plans import order_enrichment, orders

COLS = ["order_id", "customer_id", "product_id", "quantity", "order_date", "unit_price", "note", "channel"]


def parse_feed(spark, folder):
    lines = spark.read.parquet(f"{folder}/order_feed.parquet").collect()
    by_file = defaultdict(list)
    for r in lines:
        by_file[r.file_path].append((r.line_no, r.line))
    rows = []
    for f, ls in by_file.items():
        ls.sort()
        header = [h.strip() for h in ls[0][1].split(",")]
        for no, line in ls[1:]:
            fields = next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True))
            rec = {"source_file": f, "line_no": no}
            for c in COLS:
                v = fields[header.index(c)] if c in header and header.index(c) < len(fields) else None
                rec[c] = None if v == "" else v
            rows.append(rec)
    return rows


def typed(rec):
    q, d = rec["quantity"], rec["order_date"]
    bad = []
    qv = None
    if q is not None:
        t = q.strip(" ")
        if re.fullmatch(r"-?\d+", t) and -2**31 <= int(t) < 2**31:
            qv = int(t)
        else:
            bad.append("quantity")
    dv = None
    if d is not None:
        try:
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", d):
                raise ValueError
            dv = dt.date.fromisoformat(d)
        except ValueError:
            bad.append("order_date")
    return qv, dv, bad


def current_lines(rows):
    best = {}
    for r in rows:
        qv, dv, bad = typed(r)
        if bad or r["order_id"] is None or r["product_id"] is None:
            continue
        key = (r["order_id"], r["product_id"])
        rank = (r["source_file"], r["line_no"])
        if key not in best or rank > best[key][0]:
            p = r["unit_price"]
            try:
                pv = float(p) if p is not None and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", p) else None
            except ValueError:
                pv = None
            best[key] = (rank, (r["order_id"], r["product_id"], r["customer_id"], qv, dv, pv, r["source_file"]))
    return [v[1] for v in best.values()]


@pytest.fixture(scope="module")
def feed(spark, sf001):
    return parse_feed(spark, sf001)


def test_scan_order_csv(spark, sf001, feed):
    got = sorted((tuple(r) for r in orders.scan_order_csv(spark, sf001).collect()), key=repr)
    want = sorted((tuple([r["source_file"]] + [r[c] for c in COLS]) for r in feed), key=repr)
    assert got == want


def test_land_order_csv_drops_rows_without_order_id(spark, sf001, feed):
    got = sorted((tuple(r) for r in orders.land_order_csv(spark, sf001).collect()), key=repr)
    want = sorted((tuple(r[c] for c in COLS) for r in feed if r["order_id"] is not None), key=repr)
    assert got == want


def test_enforce_order_schema(spark, sf001, feed):
    got = [(r.source_file, r.order_id, r.quantity, r.order_date, tuple(r.rejected_columns))
           for r in orders.enforce_order_schema(spark, sf001).collect()]
    want = []
    for r in feed:
        qv, dv, bad = typed(r)
        want.append((r["source_file"], r["order_id"], qv, dv, tuple(bad)))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_upsert_order_lines(spark, sf001, feed):
    got = sorted((tuple(r) for r in orders.upsert_order_lines(spark, sf001).collect()), key=repr)
    want = sorted(current_lines(feed), key=repr)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a[:5] == b[:5] and a[6] == b[6]
        assert (a[5] is None and b[5] is None) or abs(a[5] - b[5]) < 1e-9


def test_daily_order_revenue(spark, sf001, feed):
    agg = defaultdict(lambda: [set(), 0, 0, 0.0])
    for o, p, c, q, d, price, f in current_lines(feed):
        if d is None:
            continue
        a = agg[d]
        a[0].add(o)
        a[1] += 1
        a[2] += q or 0
        if q is not None and price is not None:
            a[3] += q * price
    got = {r.order_date: (r.orders, r.lines, r.quantity, round(r.revenue, 6)) for r in orders.daily_order_revenue(spark, sf001).collect()}
    want = {d: (len(a[0]), a[1], a[2], round(a[3], 6)) for d, a in agg.items()}
    assert got == want


def test_customer_order_summary(spark, sf001, feed):
    agg = {}
    for o, p, c, q, d, price, f in current_lines(feed):
        if c is None:
            continue
        a = agg.setdefault(c, [set(), 0, None, 0.0, [], ])
        a[0].add(o)
        a[1] += 1
        if q is not None:
            a[2] = (a[2] or 0) + q
        if q is not None and price is not None:
            a[3] += q * price
        if d is not None:
            a[4].append(d)
    got = {r.customer_id: (r.orders, r.lines, r.quantity, round(r.revenue, 6), r.first_order_date, r.last_order_date)
           for r in orders.customer_order_summary(spark, sf001).collect()}
    want = {c: (len(a[0]), a[1], a[2], round(a[3], 6), min(a[4]) if a[4] else None, max(a[4]) if a[4] else None) for c, a in agg.items()}
    assert got == want


def test_weekly_top_customers(spark, sf001, feed):
    weekly = defaultdict(lambda: defaultdict(float))
    for o, p, c, q, d, price, f in current_lines(feed):
        if c is None or d is None:
            continue
        wk = d - dt.timedelta(days=d.weekday())
        weekly[wk][c] += (q * price) if (q is not None and price is not None) else 0.0
    want = set()
    for wk, per in weekly.items():
        ranked = sorted(per.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[:3]
        for i, (c, v) in enumerate(ranked, 1):
            want.add((wk, i, c, round(v, 6)))
    got = {(r.week_start, r.rank, r.customer_id, round(r.revenue, 6)) for r in orders.weekly_top_customers(spark, sf001).collect()}
    assert got == want


def test_enrich_keeps_every_line(spark, sf001, feed):
    enriched = order_enrichment.enrich_orders_with_accounts(spark, sf001)
    assert enriched.count() == len(current_lines(feed))


def accounts_current(duck):
    return {r[0]: r for r in duck.execute("""
        SELECT account_id, segment, upper(regexp_replace(country, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS k
        FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, change_id DESC) rn FROM account_cdc)
        WHERE rn = 1 AND op <> 'd'""").fetchall()}


def test_enrichment_and_rollup(spark, sf001, feed, duck):
    accts = accounts_current(duck)
    enriched = []
    for o, p, c, q, d, price, f in current_lines(feed):
        a = accts.get(c)
        country = a[2] if a and a[2] and re.fullmatch(r"[A-Z]{2}", a[2]) else None
        enriched.append((o, p, c, q, d, price, a[1] if a else None, country))
    got = sorted((tuple(r) for r in order_enrichment.enrich_orders_with_accounts(spark, sf001).collect()), key=repr)
    assert [g[:5] + g[6:] for g in got] == [e[:5] + e[6:] for e in sorted(enriched, key=repr)]
    groups = defaultdict(lambda: [set(), 0.0])
    for o, p, c, q, d, price, seg, country in enriched:
        rev = q * price if q is not None and price is not None else 0.0
        for key in ((0, country, seg), (1, country, None), (2, None, None)):
            groups[key][0].add(o)
            groups[key][1] += rev
    want = {k: (len(v[0]), round(v[1], 4)) for k, v in groups.items()}
    got = {(r.level, r.country, r.segment): (r.orders, round(r.revenue, 4))
           for r in order_enrichment.revenue_rollup_country_segment(spark, sf001).collect()}
    assert got == want


def test_price_as_of(spark, sf001, feed, duck):
    versions = defaultdict(list)
    for pid, ver, price, vf in duck.execute("SELECT product_id, version, list_price, valid_from FROM products").fetchall():
        versions[pid].append((vf.replace(tzinfo=None), ver, price))
    want = set()
    for o, p, c, q, d, price, f in current_lines(feed):
        if d is None:
            continue
        at = dt.datetime(d.year, d.month, d.day)
        ok = sorted(v for v in versions.get(p, []) if v[0] <= at)
        ver, lp = (ok[-1][1], ok[-1][2]) if ok else (None, None)
        want.add((o, p, d, q, ver, lp, round(q * lp, 6) if q is not None and lp is not None else None))
    got = {(r.order_id, r.product_id, r.order_date, r.quantity, r.version, r.list_price,
            round(r.line_value, 6) if r.line_value is not None else None)
           for r in order_enrichment.price_order_lines_as_of(spark, sf001).collect()}
    assert got == want


def test_reference_check(spark, sf001, feed, duck):
    known_c = {r[0] for r in duck.execute("SELECT DISTINCT account_id FROM account_cdc").fetchall()}
    known_p = {r[0] for r in duck.execute("SELECT DISTINCT product_id FROM products").fetchall()}
    want = set()
    for o, p, c, q, d, price, f in current_lines(feed):
        mc, mp = c is None or c not in known_c, p not in known_p
        if mc or mp:
            want.add((o, p, c, mc, mp))
    got = {tuple(r) for r in order_enrichment.order_reference_check(spark, sf001).collect()}
    assert got == want


def test_running_revenue(spark, sf001, feed):
    daily = defaultdict(float)
    for o, p, c, q, d, price, f in current_lines(feed):
        if c is not None and d is not None:
            daily[(c, d)] += q * price if q is not None and price is not None else 0.0
    want, run = set(), defaultdict(float)
    for (c, d) in sorted(daily):
        run[c] += daily[(c, d)]
        want.add((c, d, round(daily[(c, d)], 6), round(run[c], 6)))
    got = {(r[0], r[1], round(r[2], 6), round(r[3], 6)) for r in orders.customer_running_revenue(spark, sf001).collect()}
    assert got == want


def test_payment_reconciliation(spark, sf001, feed, duck):
    from decimal import Decimal
    ordered = defaultdict(float)
    for o, p, c, q, d, price, f in current_lines(feed):
        if c is not None:
            ordered[c] += q * price if q is not None and price is not None else 0.0
    paid = defaultdict(Decimal)
    for endpoint, acct, amount in duck.execute(payments_sql()).fetchall():
        paid[acct] += amount if endpoint == "/v2/payments" else -amount
    want = {a: (round(ordered.get(a, 0.0), 6), paid.get(a, Decimal("0.00"))) for a in set(ordered) | set(paid)}
    got = {r.account_id: (round(r.ordered, 6), r.paid) for r in order_enrichment.payment_reconciliation(spark, sf001).collect()}
    assert got == want


def payments_sql():
    from strata.plans.payments import FLATTENED_PAYMENTS_SQL
    return ("SELECT endpoint, account_id, amount FROM (" + FLATTENED_PAYMENTS_SQL + ") f "
            "WHERE status = 'settled' AND currency = 'EUR' AND account_id IS NOT NULL")


def test_top_products_by_quantity(spark, sf001, feed, duck):
    cat = {r[0]: r[1] for r in duck.execute("SELECT product_id, arg_max(category, version) FROM products GROUP BY 1").fetchall()}
    totals = defaultdict(int)
    seen = set()
    for o, p, c, q, d, price, f in current_lines(feed):
        if q is not None:
            totals[p] += q
            seen.add(p)
    per_cat = defaultdict(list)
    for p in seen:
        per_cat[cat.get(p)].append((-totals[p], p))
    want = {(k, i, p, -negq) for k, items in per_cat.items() for i, (negq, p) in enumerate(sorted(items)[:5], 1)}
    got = {tuple(r) for r in orders.top_products_by_quantity(spark, sf001).collect()}
    assert got == want


def test_order_merge_any_batch_split(spark, sf001, tmp_path):
    from strata.operators.merge import MergeTable
    versions = orders.order_line_versions(orders.order_feed(spark, sf001))
    day = F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1)
    parts = [versions.where(day < "2026-03-10"), versions.where((day >= "2026-03-10") & (day < "2026-03-20")),
             versions.where(day >= "2026-03-20")]
    table = MergeTable(spark, str(tmp_path / "lines"), ["order_id", "product_id"], ["source_file", "line_no"])
    for part in (parts[2], parts[0], parts[1], parts[0]):
        state = table.merge(part)
    got = sorted((tuple(r) for r in state.select(*orders.CURRENT_LINE_COLUMNS).collect()), key=repr)
    want = sorted((tuple(r) for r in orders.current_order_lines(orders.order_feed(spark, sf001)).collect()), key=repr)
    assert got == want
