"""Access audit reports: uncovered accesses, daily access counts, effective privileges, unused grants.

Grants name a privilege on a TABLE (catalog.schema.table), SCHEMA (catalog.schema)
or CATALOG; a privilege on a schema or catalog covers what lies inside.  A grant
covers an access when the user holds the grant's role, the grant's object is the
accessed object, its schema or its catalog, and the privilege is ALL PRIVILEGES,
equals the action, or is MODIFY for INSERT, UPDATE and DELETE.  CREATE and DROP
need ALL PRIVILEGES.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import use_utc
from strata.sources.inputs import read_input

# Actions that a MODIFY privilege covers.
MODIFY_ACTIONS = ["INSERT", "UPDATE", "DELETE"]
# Actions that only ALL PRIVILEGES covers.
ADMIN_ACTIONS = ["CREATE", "DROP"]


def with_objects(access_log: DataFrame) -> DataFrame:
    """Log rows with the accessed object, its schema and catalog, and the action upper-cased."""
    obj = F.when(F.col("table_name").isNull(), F.concat_ws(".", "catalog_name", "schema_name")).otherwise(
        F.concat_ws(".", "catalog_name", "schema_name", "table_name"))
    return access_log.select(
        "event_id", "ts", "user_id", "catalog_name", F.concat_ws(".", "catalog_name", "schema_name").alias("schema_object"),
        obj.alias("object_name"), F.upper("action").alias("action"))


def access_events(access_log: DataFrame) -> DataFrame:
    """One row per event_id (repeated deliveries are identical copies)."""
    return with_objects(access_log.dropDuplicates(["event_id"]))


def privilege_covers(privilege: Column, action: Column) -> Column:
    return ((privilege == "ALL PRIVILEGES")
            | ((privilege == action) & ~action.isin(*ADMIN_ACTIONS))
            | ((privilege == "MODIFY") & action.isin(*MODIFY_ACTIONS)))


def user_grants(members: DataFrame, grants: DataFrame) -> DataFrame:
    """Grants each user holds through roles (granted_at ignored)."""
    roles = members.select("user_id", "role").distinct()
    return roles.join(grants, "role")


def covered_accesses(events: DataFrame, members: DataFrame, grants: DataFrame) -> DataFrame:
    """(event, grant) pairs where the grant covers the event.

    Each event is expanded to its three candidate object names (object, schema,
    catalog) so the match is an equi-join on (user, object name) rather than a
    range of conditions on user alone.
    """
    cand = events.select("event_id", "user_id", "action",
                         F.explode(F.array_distinct(F.array("object_name", "schema_object", "catalog_name"))).alias("object_name"))
    held = user_grants(members, grants)
    j = cand.join(held, ["user_id", "object_name"])
    return j.where(privilege_covers(F.col("privilege"), F.col("action"))).select(
        "event_id", "role", "object_type", "object_name", "privilege")


def access_violations(access_log: DataFrame, members: DataFrame, grants: DataFrame) -> DataFrame:
    """Events that no held grant covers, with 'no_role' or 'not_granted'.

    One pass over the log: each event is expanded to its candidate object names,
    left-joined to the grants its user holds (a small side: role members times
    grants), and the rows are folded back per event_id, which also removes the
    repeated deliveries of an event.
    """
    obj = F.when(F.col("table_name").isNull(), F.concat_ws(".", "catalog_name", "schema_name")).otherwise(
        F.concat_ws(".", "catalog_name", "schema_name", "table_name"))
    ev = access_log.select("event_id", "ts", "user_id", obj.alias("object"), F.upper("action").alias("action"),
                           F.explode(F.array_distinct(F.array(obj, F.concat_ws(".", "catalog_name", "schema_name"),
                                                              F.col("catalog_name")))).alias("object_name"))
    held = user_grants(members, grants).select("user_id", "object_name", "privilege")
    j = ev.join(held, ["user_id", "object_name"], "left")
    cov = F.coalesce(privilege_covers(F.col("privilege"), F.col("action")), F.lit(False))
    per_event = j.groupBy("event_id").agg(
        F.first("ts").alias("ts"), F.first("user_id").alias("user_id"), F.first("object").alias("object_name"),
        F.first("action").alias("action"), F.max(cov).alias("_covered"))
    users_with_role = members.select("user_id").distinct().withColumn("_has_role", F.lit(True))
    unc = per_event.where(~F.col("_covered")).join(users_with_role, "user_id", "left")
    return unc.select("event_id", "ts", "user_id", "object_name", "action",
                      F.when(F.col("_has_role").isNull(), F.lit("no_role")).otherwise(F.lit("not_granted")).alias("reason"))


def _inputs(spark: SparkSession, folder: str):
    return (read_input(spark, folder, "access_log"), read_input(spark, folder, "role_members"),
            read_input(spark, folder, "grants"))


def audit_access_violations(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return access_violations(*_inputs(spark, folder))


def daily_access(access_log: DataFrame) -> DataFrame:
    events = access_events(access_log)
    return (events.groupBy(F.to_date("ts").alias("day"), "object_name", "action")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def daily_access_by_table(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return daily_access(read_input(spark, folder, "access_log"))


def effective_privileges(members: DataFrame, grants: DataFrame) -> DataFrame:
    held = user_grants(members, grants)
    return held.groupBy("user_id", "object_type", "object_name", "privilege").agg(
        F.sort_array(F.collect_set("role")).alias("via_roles"))


def user_effective_privileges(spark: SparkSession, folder: str) -> DataFrame:
    return effective_privileges(read_input(spark, folder, "role_members"), read_input(spark, folder, "grants"))


def grants_unused(access_log: DataFrame, members: DataFrame, grants: DataFrame) -> DataFrame:
    """Grants that cover no logged access.

    Only which grants are used matters, so the log is first reduced to its distinct
    (user, action, candidate object) combinations, combined map-side, before meeting
    the grants.
    """
    events = with_objects(access_log)
    combos = events.select("user_id", "action", F.explode(F.array_distinct(
        F.array("object_name", "schema_object", "catalog_name"))).alias("object_name")).distinct()
    held = user_grants(members, grants)
    used = (combos.join(held, ["user_id", "object_name"]).where(privilege_covers(F.col("privilege"), F.col("action")))
            .select("role", "object_type", "object_name", "privilege").distinct())
    return grants.select("role", "object_type", "object_name", "privilege").distinct().join(
        used, ["role", "object_type", "object_name", "privilege"], "left_anti")


def unused_grants(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return grants_unused(*_inputs(spark, folder))


# Deduplicated events with their object names, and the grants they are covered by (shared by the SQL below).
_COVERAGE_CTE = """
WITH ev AS (
  SELECT DISTINCT ON (event_id) event_id, ts, user_id, catalog_name, catalog_name || '.' || schema_name AS sch,
         CASE WHEN table_name IS NULL THEN catalog_name || '.' || schema_name
              ELSE catalog_name || '.' || schema_name || '.' || table_name END AS object_name, upper(action) AS action
  FROM access_log ORDER BY event_id),
held AS (SELECT DISTINCT m.user_id, g.role, g.object_type, g.object_name, g.privilege
         FROM role_members m JOIN grants g ON m.role = g.role),
cov AS (SELECT ev.event_id, h.role, h.object_type, h.object_name AS gname, h.privilege FROM ev JOIN held h
        ON h.user_id = ev.user_id AND h.object_name IN (ev.object_name, ev.sch, ev.catalog_name)
        AND (h.privilege = 'ALL PRIVILEGES' OR (h.privilege = ev.action AND ev.action NOT IN ('CREATE', 'DROP'))
             OR (h.privilege = 'MODIFY' AND ev.action IN ('INSERT', 'UPDATE', 'DELETE'))))
"""

# Events no held grant covers, with the reason.
VIOLATIONS_SQL = _COVERAGE_CTE + """
SELECT event_id, ts, user_id, object_name, action,
       CASE WHEN user_id IN (SELECT user_id FROM role_members) THEN 'not_granted' ELSE 'no_role' END AS reason
FROM ev WHERE event_id NOT IN (SELECT event_id FROM cov)
"""

# Grants that cover no logged event.
UNUSED_GRANTS_SQL = _COVERAGE_CTE + """
SELECT DISTINCT role, object_type, object_name, privilege FROM grants g
WHERE NOT EXISTS (SELECT 1 FROM cov WHERE cov.role = g.role AND cov.object_type = g.object_type
                  AND cov.gname = g.object_name AND cov.privilege = g.privilege)
"""

# Events and distinct users per (day, object, action).
DAILY_ACCESS_SQL = _COVERAGE_CTE + """
SELECT CAST(ts AS DATE) AS day, object_name, action, count(*) AS events, count(DISTINCT user_id) AS users FROM ev GROUP BY 1, 2, 3
"""

# Privileges per user and object with the roles giving them.
EFFECTIVE_PRIVILEGES_SQL = """
SELECT m.user_id, g.object_type, g.object_name, g.privilege, list_sort(list_distinct(list(g.role))) AS via_roles
FROM role_members m JOIN grants g ON m.role = g.role GROUP BY 1, 2, 3, 4
"""
