"""Purchases attributed to the click that led to them.

A purchase belongs to its user's latest click in the half hour before it.  Time is cut into slices
of that length, so the click lies in the purchase's slice or the one before; of a slice, only the
last click can matter to the next one.  Clicks and purchases of a user's slice are put in order of
time once and the latest click is carried along: clicks are never paired with purchases, and a
busy user's events are spread over as many tasks as slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.merge import first_per_key
from strata.plans import topic
from strata.session import use_utc
from strata.sources.messages import parsed_events

#: Microseconds from a click to the last purchase that it can lead to.
REACH = 30 * 60 * 1_000_000


def attribute(events: DataFrame, reach: int = REACH) -> DataFrame:
    """One row per purchase of ``events`` (one row per event_id; event_time and user_id not null) with its click, if any."""
    moment = F.unix_micros("event_time")
    events = events.where(F.col("event_type").isin("click", "purchase")).select(
        "event_id", "user_id", "event_type", "event_time", "amount", moment.alias("_at"), F.floor(moment / reach).alias("_slice"))
    is_click = F.col("event_type") == "click"
    clicks = events.withColumn("_click", F.when(is_click, F.struct("_at", "event_id", "event_time")))
    carried = clicks.where(is_click).groupBy("user_id", (F.col("_slice") + 1).alias("_slice")).agg(F.max("_click").alias("_click"))
    rows = clicks.unionByName(carried.withColumn("_at", F.col("_click._at")), allowMissingColumns=True)
    # At one time, clicks come before purchases.
    so_far = Window.partitionBy("user_id", "_slice").orderBy("_at", F.col("_click").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    latest = rows.withColumn("_click", F.max("_click").over(so_far)).where("event_type = 'purchase'")
    found = lambda field: F.when(F.col("_at") - F.col("_click._at") <= reach, F.col(f"_click.{field}"))
    return latest.select("event_id", "user_id", F.col("event_time").alias("purchase_time"), "amount",
                         found("event_id").alias("click_id"), found("event_time").alias("click_time"))


def attribute_purchases_to_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase of the topic, retries once, with the user's latest click of the half hour before."""
    use_utc(spark)
    sent = topic.messages(spark, folder).where(F.col("topic") == topic.EVENTS_TOPIC)
    events = parsed_events(sent, require=("event_id",))
    once = first_per_key(events, ["event_id"], ["partition", "offset"], ["user_id", "event_type", "event_time", "amount"])
    return attribute(once.where("user_id is not null and event_time is not null"))


# The latest click of each purchase's user in the half hour before, by comparing them all.
ATTRIBUTION_SQL = topic.PARSED_CTE + """
, once AS (SELECT DISTINCT ON (event_id) * FROM ev WHERE event_id IS NOT NULL ORDER BY event_id, "partition", "offset"),
e AS (SELECT * FROM once WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
SELECT p.event_id, p.user_id, p.event_time AS purchase_time, any_value(p.amount) AS amount,
       arg_max(c.event_id, (c.event_time, c.event_id)) AS click_id, max(c.event_time) AS click_time
FROM e p LEFT JOIN e c ON c.user_id = p.user_id AND c.event_type = 'click'
     AND c.event_time BETWEEN p.event_time - INTERVAL 30 MINUTE AND p.event_time
WHERE p.event_type = 'purchase' GROUP BY 1, 2, 3
"""
