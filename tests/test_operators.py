"""Operators against brute-force versions on small made-up inputs."""

import datetime as dt
import os
import random
import time

import numpy as np
from pyspark.sql import functions as F

from strata.operators.batches import BatchTable
from strata.plans import classifier, layout, topic

T0 = dt.datetime(2026, 3, 1)


def test_offset_gaps_across_ranges(spark):
    rnd = random.Random(7)
    present = sorted(rnd.sample(range(200), 120))
    rows = [("t", 0, o) for o in present] + [("t", 1, o) for o in (5, 6, 9)] + [("t", 0, present[3])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    want = set()
    for p, offs in ((0, present), (1, [5, 6, 9])):
        for a, b in zip(offs, offs[1:]):
            if b > a + 1:
                want.add(("t", p, a + 1, b - 1, b - a - 1))
    for size in (4, 16, 1 << 20):
        got = {tuple(r) for r in topic.offset_gaps(df, range_size=size).collect()}
        assert got == want


def test_lateness_across_ranges(spark):
    rnd = random.Random(3)
    rows, expect = [], {}
    for p in (0, 1):
        front, recs, late, mx = None, 0, 0, 0
        for o in range(60):
            et = T0 + dt.timedelta(minutes=o * 2 + rnd.choice([0, 0, 0, -15, -40, 5]))
            rows.append(("t", p, o, et))
            lateness = max(0, int((front - et).total_seconds())) if front else 0
            recs += 1
            late += lateness > 600
            mx = max(mx, lateness)
            front = et if front is None else max(front, et)
        expect[("t", p)] = (recs, late, mx)
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, event_time timestamp")
    for size in (7, 1 << 20):
        got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in topic.lateness(df, range_size=size).collect()}
        assert got == expect


def brute_sessions(events, gap=1800):
    out = []
    by_user = {}
    for u, t, ty, amt in events:
        by_user.setdefault(u, []).append((t, ty, amt))
    for u, evs in by_user.items():
        evs.sort()
        cur = None
        for t, ty, amt in evs:
            if cur is None or (t - cur[1]).total_seconds() > gap:
                if cur:
                    out.append((u, *cur))
                cur = [t, t, 0, 0, 0.0]
            cur[1] = t
            cur[2] += 1
            if ty == "purchase":
                cur[3] += 1
                cur[4] += amt or 0.0
        out.append((u, *cur))
    return {(u, s, e, n, p, round(r, 6)) for u, s, e, n, p, r in out}


def test_sessions_cross_midnight(spark):
    rnd = random.Random(11)
    events = []
    for u in (1, 2):
        t = dt.datetime(2026, 3, 1, 22, 0)
        for _ in range(80):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 20, 29, 31, 45]))
            ty = rnd.choice(["view", "click", "purchase"])
            events.append((u, t, ty, 2.5 if ty == "purchase" else None))
    df = spark.createDataFrame(events, "user_id bigint, event_time timestamp, event_type string, amount double")
    got = {(r[0], r[1], r[2], r[3], r[4], round(r[5], 6)) for r in topic.sessions(df).collect()}
    assert got == brute_sessions(events)


def stage(folder, rows, spark, order):
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                "timestamp timestamp, timestampType int").coalesce(1).write.parquet(folder)
    for n in os.listdir(folder):
        os.utime(os.path.join(folder, n), (time.time() - 1000 + order, time.time() - 1000 + order))


def test_batch_table_commit_restart_and_compaction(spark, tmp_path):
    t = BatchTable(spark, str(tmp_path / "bronze"))
    df = lambda a, b: spark.createDataFrame([(i,) for i in range(a, b)], "v int")
    t.append(df(0, 10))
    df(10, 20).write.parquet(t.folder(t.next_id()))
    assert t.read().count() == 10
    t.append(df(10, 20))
    t.append(df(20, 25).repartition(5))
    before = sorted(r[0] for r in t.read().collect())
    assert before == list(range(25)) and len(t.data_files()) > 2
    t.compact(target_bytes=1 << 30)
    assert sorted(r[0] for r in t.read().collect()) == before
    assert len(t.data_files()) == 1


def test_incremental_loads_each_file_once(spark, tmp_path):
    rows = [(f"f{i}.json", n, f"line {i}.{n}") for i in range(5) for n in range(1, 4)]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    bronze = BatchTable(spark, str(tmp_path / "bronze"))
    layout.load_new_files(lines.where("file_path < 'f2'"), bronze)
    # A run that stopped after writing its batch but before committing it:
    lines.where("file_path >= 'f2'").write.parquet(bronze.folder(bronze.next_id()))
    layout.load_new_files(lines, bronze)
    layout.load_new_files(lines, bronze)
    got = sorted(tuple(r) for r in bronze.read(layout.LINE_SCHEMA).collect())
    assert got == sorted(rows)


def test_classifier_minimises_penalised_log_loss(spark, sf001):
    data = classifier.labelled(spark, sf001)
    train, _ = classifier.split_train_test(data)
    pdf = train.toPandas()
    n = len(pdf)
    model = classifier.fit_logistic_regression(train, n, c=1.0)
    lr = model.stages[-1]
    W = lr.coefficientMatrix.toArray()
    b = lr.interceptVector.toArray()
    X = pdf[classifier.FEATURES].to_numpy()
    Y = np.eye(3)[pdf["label"].to_numpy()]
    Z = X @ W.T + b
    P = np.exp(Z - Z.max(axis=1, keepdims=True))
    P /= P.sum(axis=1, keepdims=True)
    grad_w = (P - Y).T @ X + W
    grad_b = (P - Y).sum(axis=0)
    # Softmax parameters are defined up to a shift; the penalised optimum is where both gradients vanish.
    assert np.abs(grad_w).max() < 1e-3 and np.abs(grad_b).max() < 1e-3


def test_stratified_sample_is_layout_independent(spark):
    rows = [("t", p, o, "view") for p in range(4) for o in range(2000)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, event_type string")
    a = {tuple(r) for r in topic.stratified_sample(df.repartition(7)).collect()}
    b = {tuple(r) for r in topic.stratified_sample(df.coalesce(1)).collect()}
    assert a == b
    n = len(rows)
    assert abs(len(a) - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 2


def test_top_k_with_salting_equals_plain_ranking(spark):
    from strata.operators.topk import top_k_per_group
    rnd = random.Random(5)
    rows = [("g%d" % (i % 3 if i % 10 else 0), "c%04d" % i, float(rnd.randint(0, 50))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, c string, v double")
    order = [F.col("v").desc(), F.col("c").asc()]
    a = {tuple(r) for r in top_k_per_group(df, ["g"], order, 3, salt_by="c", salts=16).collect()}
    b = {tuple(r) for r in top_k_per_group(df, ["g"], order, 3).collect()}
    assert a == b and len(a) == 9


def test_regularization_sweep_marks_one_best(spark, sf001):
    rows = classifier.regularization_sweep(spark, sf001).collect()
    assert sorted(r["c"] for r in rows) == [0.01, 0.1, 1.0, 10.0, 100.0]
    best = [r for r in rows if r["best"]]
    assert len(best) == 1
    top = max(r["accuracy"] for r in rows)
    assert best[0]["accuracy"] == top and best[0]["c"] == min(r["c"] for r in rows if r["accuracy"] == top)
    one = classifier.train_record_classifier(spark, sf001).first()
    assert abs([r for r in rows if r["c"] == 1.0][0]["accuracy"] - one["accuracy"]) < 1e-9
