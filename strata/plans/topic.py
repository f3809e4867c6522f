"""Batch analytics over the records of a message topic.

The topic is held as Kafka-style rows (key, value, topic, partition, offset,
timestamp, timestampType).  Payloads are parsed with ``parse_messages``.

Several reports need records in offset order within a topic partition, and a
topic partition can hold a large share of all records.  Those reports never
sort a whole topic partition in one task: offsets are cut into fixed ranges,
each range is processed on its own, and only one summary row per range is
combined in order afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.frames import evaluate_once
from strata.functions.hashing import unit_hash
from strata.functions.jsontext import holds_one_value
from strata.functions.timefmt import hour_start, utc_day
from strata.session import new_run_folder, use_utc
from strata.sources.inputs import read_input
from strata.sources.landed import infer_json_schema
from strata.sources.messages import CORRUPT, parse_messages, parsed_events, payload_struct
from strata.tables import FileSystem, Table, materialize, scan_table, write_overwrite

EVENTS_TOPIC = "ops-events"
# Event types shown as their own columns in hourly dashboards.
EVENT_TYPES = ["view", "click", "purchase", "signup", "error", "logout"]
# Offsets per range when a topic partition is processed range by range.
OFFSET_RANGE = 1 << 20


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "messages")


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def parse_message_payloads(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return parse_messages(messages(spark, folder))


def with_quarantine_reason(msgs: DataFrame) -> DataFrame:
    """Add ``reason``: the first failing check of a record, null when it passes them all."""
    text = F.col("value").cast("string")
    checked = evaluate_once(msgs.select("*", F.is_valid_utf8(text).alias("_utf8"), holds_one_value(text).alias("_whole"),
                                        payload_struct(text).alias("_p")))
    p = F.col("_p")
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("_utf8"), F.lit("invalid_utf8"))
              .when(~F.col("_whole") | p.isNull() | p[CORRUPT].isNotNull(), F.lit("invalid_json"))
              .when(p["event_id"].isNull(), F.lit("missing_event_id"))
              .when(p["event_time"].isNull() | F.is_variant_null(p["event_time"]), F.lit("missing_event_time")))
    return evaluate_once(checked.withColumn("reason", reason).drop("_utf8", "_whole", "_p"))


def split_quarantine(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records that can become events, quarantined records with their first failing reason)."""
    tagged = with_quarantine_reason(msgs)
    bad = tagged.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", F.col("value").alias("raw_value"))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    return good, bad


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table and the passing records (for silver); return the quarantine."""
    use_utc(spark)
    # One pass over the topic writes both parts, each to a folder of its own.
    root = Table(new_run_folder(spark, "quarantine_messages"))
    tagged = with_quarantine_reason(messages(spark, folder)).withColumn("quarantined", F.col("reason").isNotNull())
    write_overwrite(tagged, root, partition_by=["quarantined"])
    return scan_table(spark, root).where("quarantined = 'true'").select("topic", "partition", "offset", "reason", F.col("value").alias("raw_value"))


def partition_stats(msgs: DataFrame) -> DataFrame:
    return msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("key").isNull()).alias("null_keys"), F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_distinct("key").alias("distinct_keys"))


def topic_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    return partition_stats(messages(spark, folder))


def key_skew(msgs: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` keys (null key included) by record count, with their share of all records."""
    total = msgs.count()
    counts = msgs.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    best = counts.orderBy(F.col("records").desc(), F.col("key").asc_nulls_first()).limit(top)
    w = Window.orderBy(F.col("records").desc(), F.col("key").asc_nulls_first())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), F.col("key").cast("string").alias("key_text"),
                       "records", (F.col("records") / F.lit(float(total) if total else 1.0)).alias("share"))


def key_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top 20 keys by record count (a top-k report)."""
    return key_skew(messages(spark, folder))


def heavy_hitters(msgs: DataFrame, support: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Keys carrying at least ``support`` of the records with a key, with estimated counts.

    One pass with a frequent-items sketch of at most ``tracked`` keys per task.  An estimate is never too low
    and at most 3.5 / ``tracked`` of all records too high, so no key that belongs here is missed; up to
    ``tracked`` different keys are counted exactly.
    """
    keyed = msgs.where(F.col("key").isNotNull()).select(F.col("key").cast("string").alias("key"))
    most = math.ceil(2 / support)
    found = keyed.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(key, {most}, {tracked})").alias("top"))
    return found.select("total", F.inline("top").alias("key_text", "records")).where(F.col("records") >= support * F.col("total")).select("key_text", "records")


def heavy_hitter_keys(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitters(messages(spark, folder))


def offset_gaps(msgs: DataFrame, range_size: int = OFFSET_RANGE) -> DataFrame:
    """Maximal runs of absent offsets between the smallest and greatest present offset per partition.

    Offsets are cut into ranges; gaps inside a range come from a sort of that range
    only, and gaps between ranges from one (min, max) row per non-empty range.
    """
    offs = msgs.select("topic", "partition", "offset").distinct().withColumn("_r", F.floor(F.col("offset") / range_size))
    w_in = Window.partitionBy("topic", "partition", "_r").orderBy("offset")
    inner = (offs.withColumn("_next", F.lead("offset").over(w_in))
             .where(F.col("_next") > F.col("offset") + 1)
             .select("topic", "partition", (F.col("offset") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end")))
    ranges = offs.groupBy("topic", "partition", "_r").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    w_r = Window.partitionBy("topic", "partition").orderBy("_r")
    across = (ranges.withColumn("_next_lo", F.lead("_lo").over(w_r))
              .where(F.col("_next_lo") > F.col("_hi") + 1)
              .select("topic", "partition", (F.col("_hi") + 1).alias("gap_start"), (F.col("_next_lo") - 1).alias("gap_end")))
    gaps = inner.unionByName(across)
    return gaps.select("topic", "partition", "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"))


def partition_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return offset_gaps(messages(spark, folder))


def lateness(events: DataFrame, allowance_seconds: int = 600, range_size: int = OFFSET_RANGE) -> DataFrame:
    """Per topic partition: records, records later than the allowance behind the event-time front, and
    the greatest lateness in whole seconds.

    The front of a record is the greatest event_time at a lower offset.  Per offset
    range: the front from earlier ranges (a running max over one row per range)
    combined with the running max inside the range.
    """
    ev = events.select("topic", "partition", "offset", "event_time").withColumn("_r", F.floor(F.col("offset") / range_size))
    per_range = ev.groupBy("topic", "partition", "_r").agg(F.max("event_time").alias("_rmax"))
    w_r = Window.partitionBy("topic", "partition").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    entering = per_range.select("topic", "partition", "_r", F.max("_rmax").over(w_r).alias("_before"))
    w_in = Window.partitionBy("topic", "partition", "_r").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    inside = ev.withColumn("_front_in", F.max("event_time").over(w_in))
    j = inside.join(entering, ["topic", "partition", "_r"])
    front = F.greatest(F.col("_front_in"), F.col("_before"))
    late_us = F.greatest(micros(front) - micros(F.col("event_time")), F.lit(0))
    scored = j.select("topic", "partition", F.coalesce(late_us, F.lit(0)).alias("_late_us"))
    return scored.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_late_us") > allowance_seconds * 1_000_000).alias("late_records"),
        F.floor(F.max("_late_us") / 1_000_000).cast("bigint").alias("max_lateness_seconds"))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    events = parsed_events(messages(spark, folder), topic=None, require=("event_time",))
    return lateness(events)


def delay_quantiles(msgs: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    ev = parsed_events(msgs.where(F.col("timestampType") == 1), topic=None, require=("event_time",))
    delay = ((micros(F.col("timestamp")) - micros(F.col("event_time"))) / 1e6).alias("delay")
    agg = ev.select("topic", delay).groupBy("topic").agg(
        F.percentile_approx("delay", list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("delay_seconds"))
    return agg.select("topic", F.inline(pairs))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return delay_quantiles(messages(spark, folder))


def approx_distinct_users_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per hour of event time (1% relative std. deviation)."""
    use_utc(spark)
    ev = parsed_events(messages(spark, folder), require=("user_id", "event_time"))
    return ev.groupBy(hour_start(F.col("event_time")).alias("hour_start")).agg(
        F.approx_count_distinct("user_id", 0.01).alias("users"))


def stratified_sample(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each record chosen with probability ``fraction`` from a hash of its coordinates and the seed,
    so the sample is the same on every run and partitioning, and every stratum is sampled at the rate."""
    coord = F.concat_ws("/", "topic", "partition", "offset")
    return events.where(unit_hash(coord, seed) < fraction).select("topic", "partition", "offset", "event_type")


def stratified_event_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible per-event-type sample (a sampling operator)."""
    return stratified_sample(parsed_events(messages(spark, folder)), fraction, seed)


def hourly_pivot(events: DataFrame) -> DataFrame:
    known = F.col("event_type").isin(*EVENT_TYPES)
    aggs = [F.count_if(F.col("event_type") == t).alias(t) for t in EVENT_TYPES]
    aggs.append(F.count_if(~F.coalesce(known, F.lit(False))).alias("other"))
    return events.groupBy(hour_start(F.col("event_time")).alias("hour_start")).agg(*aggs)


def event_type_hourly_pivot(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return hourly_pivot(parsed_events(messages(spark, folder), require=("event_time",)))


def funnel(events: DataFrame) -> DataFrame:
    """Per UTC day: users who viewed, then clicked after a view, then purchased after such a click.

    Built from per-(day, user) minimum times and joins, all combinable aggregates.
    """
    e = events.select(utc_day(F.col("event_time")).alias("day"), "user_id", "event_type", "event_time")
    k = ["day", "user_id"]
    views = e.where(F.col("event_type") == "view").groupBy(*k).agg(F.min("event_time").alias("v0"))
    clicks = (e.where(F.col("event_type") == "click").join(views, k)
              .where(F.col("event_time") > F.col("v0")).groupBy(*k).agg(F.min("event_time").alias("c0")))
    buys = (e.where(F.col("event_type") == "purchase").join(clicks, k)
            .where(F.col("event_time") > F.col("c0")).select(*k).distinct())
    days = e.select("day").distinct()
    n = lambda df, name: df.groupBy("day").agg(F.count(F.lit(1)).alias(name))
    out = days.join(n(views, "viewers"), "day", "left").join(n(clicks, "clickers"), "day", "left").join(n(buys, "buyers"), "day", "left")
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("viewers", "clickers", "buyers")])


def narrow_events(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Parsed events reduced to the columns the activity reports use, written once per run."""
    ev = parsed_events(messages(spark, folder), require=("user_id", "event_time")).select(
        "user_id", "event_type", "event_time")
    return materialize(ev, new_run_folder(spark, job) + "/events")


def purchase_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return funnel(narrow_events(spark, folder, "purchase_funnel"))


def cohort_retention(events: DataFrame, days: int = 7) -> DataFrame:
    e = events.select("user_id", "event_type", utc_day(F.col("event_time")).alias("day"))
    cohorts = e.where(F.col("event_type") == "signup").groupBy("user_id").agg(F.min("day").alias("cohort_date"))
    active = e.select("user_id", "day").distinct()
    hits = (active.join(cohorts, "user_id").select("cohort_date", F.datediff("day", "cohort_date").alias("day_offset"), "user_id")
            .where(F.col("day_offset").between(0, days)).groupBy("cohort_date", "day_offset")
            .agg(F.count(F.lit(1)).alias("active_users")))
    sizes = cohorts.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_date", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day_offset"))
    return grid.join(hits, ["cohort_date", "day_offset"], "left").select(
        "cohort_date", F.col("day_offset").cast("int"), "cohort_size", F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"))


def signup_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return cohort_retention(narrow_events(spark, folder, "signup_cohorts"))


def once_per_event_id(events: DataFrame) -> DataFrame:
    """Drop repeated event ids (retried records are identical); records without an id are kept.

    One aggregation: the key is the event id, or the record's own coordinates when
    the id is missing, so the parsed topic is read once.
    """
    key = F.coalesce(F.col("event_id").cast("string"), F.concat_ws("/", F.lit("record"), "topic", "partition", "offset"))
    return events.withColumn("_once", key).dropDuplicates(["_once"]).drop("_once")


def user_summary(events: DataFrame) -> DataFrame:
    purchase = F.col("event_type") == "purchase"
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("event_type").alias("distinct_types"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count_if(purchase).alias("purchases"),
        F.coalesce(F.sum(F.when(purchase, F.col("amount"))), F.lit(0.0)).alias("spend"))


def user_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return user_summary(once_per_event_id(parsed_events(messages(spark, folder), require=("user_id",))))


def sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user: a new session starts after more than ``gap_minutes`` of inactivity.

    Two phases keep a very active user from landing in one task: events are first
    sessionized within (user, hour) slices, giving session fragments; fragments
    (few per user and hour) are then joined across slice edges in a second, small pass.
    """
    gap = gap_minutes * 60 * 1_000_000
    purchase = F.col("event_type") == "purchase"
    e = events.select("user_id", "event_time", "event_type", "amount", F.date_trunc("hour", "event_time").alias("_slice"))
    w = Window.partitionBy("user_id", "_slice").orderBy("event_time")
    starts = (micros(F.col("event_time")) - micros(F.lag("event_time").over(w))) > gap
    frag = e.withColumn("_new", F.coalesce(starts, F.lit(True)).cast("int"))
    frag = frag.withColumn("_frag", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    frags = frag.groupBy("user_id", "_slice", "_frag").agg(
        F.min("event_time").alias("s"), F.max("event_time").alias("e"), F.count(F.lit(1)).alias("n"),
        F.count_if(purchase).alias("p"), F.sum(F.when(purchase, F.col("amount"))).alias("r"))
    w2 = Window.partitionBy("user_id").orderBy("s")
    new2 = F.coalesce((micros(F.col("s")) - micros(F.lag("e").over(w2))) > gap, F.lit(True)).cast("int")
    merged = frags.withColumn("_sid", F.sum(new2).over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return merged.groupBy("user_id", "_sid").agg(
        F.min("s").alias("session_start"), F.max("e").alias("session_end"), F.sum("n").alias("events"),
        F.sum("p").alias("purchases"), F.coalesce(F.sum("r"), F.lit(0.0)).alias("revenue")).drop("_sid")


def sessionize_user_events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    ev = once_per_event_id(parsed_events(messages(spark, folder), require=("user_id", "event_time")))
    return sessions(ev)


def rate_anomalies(events: DataFrame, minutes: int = 5, history: int = 12, threshold: float = 3.0) -> DataFrame:
    """Windows whose count is more than ``threshold`` standard deviations from the preceding
    ``history`` windows (zero-count windows included).

    Every window with records adds its count to the ``history`` windows after it, so the work depends
    on the windows that hold records and not on the time they span.
    """
    step = minutes * 60
    counts = events.select(F.window("event_time", f"{minutes} minutes").start.alias("window_start")).groupBy(
        "window_start").agg(F.count(F.lit(1)).alias("count"))
    counts = materialize(counts, new_run_folder(events.sparkSession, "window_counts"))
    first, last = counts.agg(F.min("window_start"), F.max("window_start")).first()
    big = "decimal(38,0)"
    ahead = counts.select("count", F.col("window_start").alias("_from"), F.explode(F.sequence(F.lit(0), F.lit(history))).alias("_ahead"))
    past = lambda value: F.sum(F.when(F.col("_ahead") > 0, value.cast(big)).otherwise(0))
    stats = ahead.groupBy((F.col("_from") + F.make_dt_interval(secs=F.col("_ahead") * step)).alias("window_start")).agg(
        F.coalesce(F.max(F.when(F.col("_ahead") == 0, F.col("count"))), F.lit(0)).alias("count"), F.lit(history).alias("_n"),
        past(F.col("count")).alias("_s1"), past(F.col("count") * F.col("count")).alias("_s2"))
    stats = stats.where((F.col("window_start") <= F.lit(last)) & (F.col("window_start") >= F.lit(first) + F.make_dt_interval(secs=F.lit(history * step))))
    # Integer sums make the test exact: |z| > t  <=>  (n*c - s1)^2 > t^2 * (n*s2 - s1^2).
    var_num = F.col("_n") * F.col("_s2") - F.col("_s1") * F.col("_s1")
    dev = F.col("_n") * F.col("count") - F.col("_s1")
    std = F.sqrt(var_num.cast("double")) / F.col("_n")
    flagged = stats.where((var_num > 0)
                          & (dev * dev > F.lit(threshold * threshold).cast("decimal(20,6)") * var_num))
    return flagged.select("window_start", "count", (F.col("_s1") / F.col("_n")).cast("double").alias("mean"),
                          std.alias("std"), (dev.cast("double") / F.sqrt(var_num.cast("double"))).alias("z"))


def event_rate_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return rate_anomalies(parsed_events(messages(spark, folder), require=("event_time",)))


def whole_objects(msgs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and the text (``line``) of records whose value is valid UTF-8 holding one complete JSON object."""
    text = F.col("value").cast("string")
    lines = msgs.where(F.col("value").isNotNull()).select(*keep, text.alias("line"))
    probe = payload_struct(F.col("line"))
    return lines.where(F.is_valid_utf8("line") & holds_one_value(F.col("line")) & probe.isNotNull() & probe[CORRUPT].isNull())


def payload_schema_report(msgs: DataFrame) -> tuple[DataFrame, str]:
    """Per top-level payload field: the type Spark's JSON reader infers over all payloads and how many
    payloads hold it; plus the inferred schema as JSON, to store for a stream restart.

    A field whose values are all empty objects has no type to infer and is an empty struct.
    """
    objects = whole_objects(msgs)
    schema = infer_json_schema(objects)
    present = objects.select(F.explode(F.array_distinct(F.json_object_keys("line"))).alias("field")).groupBy("field").agg(
        F.count(F.lit(1)).alias("present"))
    types = msgs.sparkSession.createDataFrame([(f.name, f.dataType.simpleString()) for f in schema.fields], "field string, data_type string")
    return present.join(types, "field", "left").select("field", F.coalesce("data_type", F.lit("struct<>")).alias("data_type"), "present"), schema.json()


def infer_payload_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the payload schema from stored values and store it beside the stream's checkpoint."""
    root = new_run_folder(spark, "payload_schema")
    report, schema_json = payload_schema_report(messages(spark, folder))
    FileSystem(spark, root).write_text(f"{root}/payload_schema.json", schema_json)
    return report.select("field", "data_type", "present")


def window_recount(msgs: DataFrame, topic: str = EVENTS_TOPIC, duration: str = "5 minutes") -> DataFrame:
    """Batch count of non-null values per window of record timestamp."""
    rows = msgs.where((F.col("topic") == topic) & F.col("value").isNotNull())
    return rows.groupBy(F.window("timestamp", duration).start.alias("window_start")).agg(F.count(F.lit(1)).alias("batch_count"))


def reconcile_windows(stream_gold: DataFrame, msgs: DataFrame) -> DataFrame:
    """Streaming gold window counts against a batch recount, window by window."""
    s = stream_gold.select("window_start", F.col("count").alias("stream_count"))
    j = s.join(window_recount(msgs), "window_start", "full_outer")
    sc, bc = F.coalesce("stream_count", F.lit(0)), F.coalesce("batch_count", F.lit(0))
    return j.select("window_start", sc.cast("bigint").alias("stream_count"), bc.cast("bigint").alias("batch_count"),
                    (sc == bc).alias("equal"))


def sliding_window_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events per 10-minute window sliding every 5 minutes, per event type."""
    use_utc(spark)
    from strata.streaming.events import sliding_type_counts
    return sliding_type_counts(parsed_events(messages(spark, folder), require=("event_time",)))


# Parsed topic records (shared by the SQL below): UTF-8 JSON objects, event_time as ISO text or epoch ms.
PARSED_CTE = r"""
WITH m AS (SELECT *, try(decode(value)) AS txt FROM messages WHERE value IS NOT NULL),
p AS (SELECT *, coalesce(txt IS NOT NULL AND json_valid(txt)
                         AND (CASE WHEN json_valid(txt) THEN json_type(txt) END) = 'OBJECT', false) AS parse_ok FROM m),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp", timestampType, key, parse_ok,
    CASE WHEN parse_ok THEN TRY_CAST(json_extract_string(txt, '$.event_id') AS BIGINT) END AS event_id,
    CASE WHEN parse_ok THEN TRY_CAST(json_extract_string(txt, '$.user_id') AS BIGINT) END AS user_id,
    CASE WHEN parse_ok THEN json_extract_string(txt, '$.event_type') END AS event_type,
    CASE WHEN NOT parse_ok THEN NULL
         WHEN json_type(txt, '$.event_time') IN ('UBIGINT', 'BIGINT') THEN epoch_ms(json_extract(txt, '$.event_time')::BIGINT)
         WHEN regexp_matches(json_extract_string(txt, '$.event_time'),
                             '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
           THEN CAST(TRY_CAST(json_extract_string(txt, '$.event_time') AS TIMESTAMPTZ) AS TIMESTAMP) END AS event_time,
    CASE WHEN parse_ok THEN json_extract_string(txt, '$.session') END AS session,
    CASE WHEN parse_ok THEN TRY_CAST(json_extract_string(txt, '$.amount') AS DOUBLE) END AS amount
  FROM p),
ev AS (SELECT * FROM parsed WHERE topic = 'ops-events' AND parse_ok)
"""

# Parsed payloads of every record with a value.
PARSED_PAYLOADS_SQL = PARSED_CTE + """
SELECT topic, "partition", "offset", "timestamp", parse_ok, event_id, user_id, event_type, event_time, session, amount FROM parsed
"""

# First failing check per record.
QUARANTINE_SQL = """
WITH m AS (SELECT *, try(decode(value)) AS txt FROM messages)
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value' WHEN txt IS NULL THEN 'invalid_utf8'
            WHEN NOT (json_valid(txt) AND (CASE WHEN json_valid(txt) THEN json_type(txt) END) = 'OBJECT') THEN 'invalid_json'
            WHEN json_extract_string(txt, '$.event_id') IS NULL THEN 'missing_event_id'
            WHEN json_extract_string(txt, '$.event_time') IS NULL THEN 'missing_event_time' END AS reason,
       value AS raw_value
FROM m WHERE reason IS NOT NULL
"""

# Volume, offsets, times, null keys and values, distinct keys per topic partition.
PARTITION_STATS_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(DISTINCT key) AS distinct_keys
FROM messages GROUP BY 1, 2
"""

# Missing offset runs per topic partition.
OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM messages))
WHERE nxt > "offset" + 1
"""

# Records behind the partition's event-time front by more than ten minutes.
LATENESS_SQL = PARSED_CTE + """
, f AS (SELECT topic, "partition", event_time,
               max(event_time) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
        FROM parsed WHERE parse_ok AND event_time IS NOT NULL),
l AS (SELECT topic, "partition", greatest(coalesce(epoch_us(front) - epoch_us(event_time), 0), 0) AS late_us FROM f)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE late_us > 600000000) AS late_records,
       CAST(floor(max(late_us) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM l GROUP BY 1, 2
"""

# Hourly event counts with one column per event type.
HOURLY_PIVOT_SQL = PARSED_CTE + """
SELECT date_trunc('hour', event_time) AS hour_start,
       count(*) FILTER (WHERE event_type = 'view') AS "view", count(*) FILTER (WHERE event_type = 'click') AS click,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase, count(*) FILTER (WHERE event_type = 'signup') AS signup,
       count(*) FILTER (WHERE event_type = 'error') AS error, count(*) FILTER (WHERE event_type = 'logout') AS logout,
       count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('view', 'click', 'purchase', 'signup', 'error', 'logout')) AS other
FROM ev WHERE event_time IS NOT NULL GROUP BY 1
"""

# Daily view -> click -> purchase funnel within a UTC day.
FUNNEL_SQL = PARSED_CTE + """
, e AS (SELECT CAST(event_time AS DATE) AS day, user_id, event_type, event_time FROM ev WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
v AS (SELECT day, user_id, min(event_time) AS v0 FROM e WHERE event_type = 'view' GROUP BY 1, 2),
c AS (SELECT e.day, e.user_id, min(e.event_time) AS c0 FROM e JOIN v USING (day, user_id)
      WHERE e.event_type = 'click' AND e.event_time > v.v0 GROUP BY 1, 2),
b AS (SELECT DISTINCT e.day, e.user_id FROM e JOIN c USING (day, user_id) WHERE e.event_type = 'purchase' AND e.event_time > c.c0)
SELECT d.day, (SELECT count(*) FROM v WHERE v.day = d.day) AS viewers, (SELECT count(*) FROM c WHERE c.day = d.day) AS clickers,
       (SELECT count(*) FROM b WHERE b.day = d.day) AS buyers
FROM (SELECT DISTINCT day FROM e) d
"""

# Active users on each of the eight days from the signup day.
COHORT_SQL = PARSED_CTE + """
, e AS (SELECT user_id, event_type, CAST(event_time AS DATE) AS day FROM ev WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
co AS (SELECT user_id, min(day) AS cohort_date FROM e WHERE event_type = 'signup' GROUP BY 1),
sz AS (SELECT cohort_date, count(*) AS cohort_size FROM co GROUP BY 1),
g AS (SELECT cohort_date, cohort_size, unnest(range(0, 8)) AS day_offset FROM sz),
a AS (SELECT co.cohort_date, e.day - co.cohort_date AS day_offset, count(DISTINCT e.user_id) AS active_users
      FROM e JOIN co USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_date, CAST(g.day_offset AS INT) AS day_offset, g.cohort_size, coalesce(a.active_users, 0) AS active_users
FROM g LEFT JOIN a ON a.cohort_date = g.cohort_date AND a.day_offset = g.day_offset
"""

# Activity profile per user, each event id once.
USER_SUMMARY_SQL = PARSED_CTE + """
, d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "partition", "offset") AS rn
                       FROM ev WHERE user_id IS NOT NULL) WHERE event_id IS NULL OR rn = 1)
SELECT user_id, count(*) AS events, count(DISTINCT event_type) AS distinct_types, min(event_time) AS first_seen,
       max(event_time) AS last_seen, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS spend
FROM d GROUP BY 1
"""

# Sessions split by more than thirty minutes of inactivity.
SESSIONS_SQL = PARSED_CTE + """
, d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "partition", "offset") AS rn
                       FROM ev WHERE user_id IS NOT NULL AND event_time IS NOT NULL) WHERE event_id IS NULL OR rn = 1),
g AS (SELECT *, CASE WHEN epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)) <= 1800000000
                     THEN 0 ELSE 1 END AS new FROM d),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(amount) FILTER (WHERE event_type = 'purchase'), 0) AS revenue
FROM s GROUP BY user_id, sid
"""

# Five-minute windows far from the trailing hour's mean.
RATE_ANOMALIES_SQL = PARSED_CTE + """
, c AS (SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS cnt FROM ev WHERE event_time IS NOT NULL GROUP BY 1),
grid AS (SELECT unnest(range((SELECT min(window_start) FROM c), (SELECT max(window_start) FROM c) + INTERVAL 1 SECOND, INTERVAL 5 MINUTE)) AS window_start),
s AS (SELECT g.window_start, coalesce(c.cnt, 0) AS cnt FROM grid g LEFT JOIN c USING (window_start)),
w AS (SELECT window_start, cnt, count(*) OVER h AS n, avg(cnt) OVER h AS mean, stddev_pop(cnt) OVER h AS std FROM s
      WINDOW h AS (ORDER BY window_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT window_start, cnt AS "count", mean, std, (cnt - mean) / std AS z FROM w
WHERE n = 12 AND std > 0 AND abs((cnt - mean) / std) > 3
"""

# Events per ten-minute window sliding every five minutes, per type.
SLIDING_WINDOWS_SQL = PARSED_CTE + """
, b AS (SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS b, event_type FROM ev WHERE event_time IS NOT NULL),
x AS (SELECT b AS window_start, event_type FROM b UNION ALL SELECT b - INTERVAL 5 MINUTE, event_type FROM b)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, event_type, count(*) AS events FROM x GROUP BY 1, 3
"""

# Top 20 keys by records, with their share.
KEY_SKEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY records DESC, key ASC NULLS FIRST) AS INT) AS rank, TRY(decode(key)) AS key_text, records,
       records / (SELECT count(*) FROM messages) AS share
FROM (SELECT key, count(*) AS records FROM messages GROUP BY 1) ORDER BY records DESC, key ASC NULLS FIRST LIMIT 20
"""
