"""Accounts from an operational database's change log (CDC): current state, history, time travel.

The change log has one row per change: ``op`` is ``c`` (create), ``u`` (update)
or ``d`` (delete).  Per account the last change wins, ordered by
(``updated_at``, ``change_id``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.merge import ChangeTable, MergeTable, latest_per_key
from strata.operators.snapshots import SnapshotTable
from strata.session import new_run_folder, use_utc
from strata.sources.inputs import read_input
from strata.tables import FileSystem, Table, scan_table, write_append, write_overwrite

ATTRIBUTES = ["name", "email", "country", "segment", "credit_limit"]
CHANGE_COLUMNS = ["change_id", "account_id", "op", *ATTRIBUTES, "updated_at"]
CHANGE_SCHEMA = ("change_id bigint, account_id string, op string, name string, email string, country string, segment string, "
                 "credit_limit double, updated_at timestamp")
CURRENT_COLUMNS = ["account_id", *ATTRIBUTES, "updated_at"]

# Current accounts: last change per account, deletes removed.
CURRENT_ACCOUNTS_SQL = """
SELECT account_id, name, email, country, segment, credit_limit, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, change_id DESC) AS rn
      FROM account_cdc)
WHERE rn = 1 AND op <> 'd'
"""


def account_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "account_cdc")


def current_accounts(changes: DataFrame, as_of=None) -> DataFrame:
    """Accounts as they stand after all changes (or those at or before ``as_of``)."""
    if as_of is not None:
        changes = changes.where(F.col("updated_at") <= F.lit(as_of).cast("timestamp"))
    last = latest_per_key(changes, ["account_id"], ["updated_at", "change_id"], ["op", *ATTRIBUTES, "updated_at", "change_id"])
    return last.where(F.col("op") != "d").select(*CURRENT_COLUMNS)


def upsert_current_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change log into the silver accounts table and return the live accounts."""
    use_utc(spark)
    table = ChangeTable(spark, new_run_folder(spark, "accounts"), CHANGE_SCHEMA, ["account_id"], ["updated_at", "change_id"])
    table.merge(account_changes(spark, folder))
    return table.read().where(F.col("op") != "d").select(*CURRENT_COLUMNS)


def accounts_as_of(spark: SparkSession, folder: str, as_of: str = "2026-03-15 00:00:00") -> DataFrame:
    use_utc(spark)
    return current_accounts(account_changes(spark, folder), as_of)


def history_scd2(changes: DataFrame) -> DataFrame:
    """One version per non-delete change, valid until the account's next change of any kind.

    An account's changes are cut into hours: the next change inside an hour comes
    from a window over that hour's changes only, and the next change after an hour's
    last one is the first change of the account's next hour, taken from one row per
    (account, hour).  So an account with very many changes is never sorted in one task.
    """
    c = changes.select(*CHANGE_COLUMNS, F.date_trunc("hour", "updated_at").alias("_hour"))
    w_in = Window.partitionBy("account_id", "_hour").orderBy("updated_at", "change_id")
    c = c.withColumn("_next_in", F.lead("updated_at").over(w_in))
    hours = c.groupBy("account_id", "_hour").agg(F.min("updated_at").alias("_first"))
    in_order = Window.partitionBy("account_id").orderBy("_hour")
    following = hours.select("account_id", "_hour", F.lead("_first").over(in_order).alias("_next_hour"))
    j = c.join(following, ["account_id", "_hour"])
    valid_to = F.coalesce(F.col("_next_in"), F.col("_next_hour"))
    return j.where(F.col("op") != "d").select(
        "account_id", "change_id", *ATTRIBUTES, F.col("updated_at").alias("valid_from"), valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"))


class AccountHistory:
    """SCD2 history table maintained by merges.

    The change log is kept as a table keyed by change_id; a merge adds a batch of
    changes, re-derives the versions of the accounts the batch touches (closing
    their open version when a later change or a delete arrived) and keeps every
    other account's versions as stored.  Each merge commits a new history version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.changes = MergeTable(spark, f"{path}/changes", ["change_id"], ["change_id"])
        self.history = SnapshotTable(spark, f"{path}/history")

    def read(self) -> DataFrame | None:
        v = self.history.latest_at_or_before(None)
        return None if v is None else self.history.read(v)

    def merge(self, batch: DataFrame) -> DataFrame:
        before = self.read()
        log = self.changes.merge(batch.select(*CHANGE_COLUMNS))
        touched = batch.select("account_id").distinct()
        fresh = history_scd2(log.join(touched, "account_id", "left_semi"))
        out = fresh if before is None else before.join(touched, "account_id", "left_anti").unionByName(fresh)
        v = self.history.latest_at_or_before(None)
        nxt = f"{(int(v) + 1) if v else 1:06d}"
        self.history.write(out, nxt)
        return self.history.read(nxt)


def account_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Full version history of each account, merged into the history table and read back."""
    use_utc(spark)
    table = AccountHistory(spark, new_run_folder(spark, "account_history"))
    return table.merge(account_changes(spark, folder))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Inserted, deleted and updated accounts between two states, with the changed attributes."""
    b = before.select("account_id", *[F.col(c).alias(f"b_{c}") for c in ATTRIBUTES], F.lit(True).alias("in_b"))
    a = after.select("account_id", *[F.col(c).alias(f"a_{c}") for c in ATTRIBUTES], F.lit(True).alias("in_a"))
    j = b.join(a, "account_id", "full_outer")
    diffs = F.filter(F.array(*[F.when(~_same(F.col(f"b_{c}"), F.col(f"a_{c}")), F.lit(c)) for c in ATTRIBUTES]),
                     lambda x: x.isNotNull())
    kind = (F.when(F.col("in_b").isNull(), F.lit("insert"))
            .when(F.col("in_a").isNull(), F.lit("delete"))
            .otherwise(F.lit("update")))
    out = j.select("account_id", kind.alias("change_type"), diffs.alias("_d"))
    return out.where((F.col("change_type") != "update") | (F.size("_d") > 0)).select(
        "account_id", "change_type",
        F.when(F.col("change_type") == "update", F.col("_d")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def account_change_feed(spark: SparkSession, folder: str, t1: str = "2026-03-08 00:00:00", t2: str = "2026-03-22 00:00:00") -> DataFrame:
    use_utc(spark)
    changes = account_changes(spark, folder)
    return change_feed(current_accounts(changes, t1), current_accounts(changes, t2))


# White space at either end of a text, ASCII or Unicode.
EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def clean_accounts(current: DataFrame) -> DataFrame:
    """Trim names; trim and lower-case emails (null unless one '@' with text on both sides);
    trim and upper-case countries (null unless two letters A-Z)."""
    email = F.lower(F.regexp_replace("email", EDGE_SPACE, ""))
    country = F.upper(F.regexp_replace("country", EDGE_SPACE, ""))
    email_ok = F.when(email.rlike(r"^[^@]+@[^@]+$"), email)
    return current.select(
        "account_id",
        F.regexp_replace("name", EDGE_SPACE, "").alias("name"),
        email_ok.alias("email"),
        F.when(country.rlike(r"^[A-Z]{2}$"), country).alias("country"),
        "segment", "credit_limit",
        email_ok.isNotNull().alias("email_valid"))


def standardize_accounts(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return clean_accounts(current_accounts(account_changes(spark, folder)))


def extract_since(changes: DataFrame, last_change_id: int) -> tuple[DataFrame, int]:
    """Changes newer than the mark, and the new mark (greatest change_id, or the old mark)."""
    top = changes.agg(F.max("change_id")).first()[0]
    mark = max(int(top), int(last_change_id)) if top is not None else int(last_change_id)
    return changes.where(F.col("change_id") > F.lit(last_change_id)), mark


def incremental_account_extract(spark: SparkSession, folder: str, last_change_id: int | None = None, target: str | None = None) -> DataFrame:
    """Append changes newer than the high-water mark to bronze and advance the mark after the append; the new rows.

    The mark is the one that an earlier run left in ``target``, unless ``last_change_id`` is given; 0 for a first run.
    """
    use_utc(spark)
    root = target or new_run_folder(spark, "account_extract")
    fs = FileSystem(spark, root)
    if last_change_id is None:
        last_change_id = int(fs.read_text(f"{root}/_high_water_mark") or 0)
    new_rows, mark = extract_since(account_changes(spark, folder).select(*CHANGE_COLUMNS), last_change_id)
    # One folder per mark: a run that stopped before it stored its mark writes the same folder again.
    batch = Table(root).child(f"accounts_bronze/after={last_change_id}")
    write_overwrite(new_rows.withColumn("new_mark", F.lit(mark).cast("bigint")), batch)
    fs.write_text(f"{root}/_high_water_mark", str(mark))
    return scan_table(spark, batch)


def scan_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Parallel range read of a database table: ``partitions`` tasks split ``column`` between
    ``lower`` and ``upper``; rows outside the bounds are read by the first and last task."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def ingest_accounts_jdbc(spark: SparkSession, url: str, table: str, target: Table, partitions: int = 8,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Copy the accounts change table into bronze with range reads on change_id."""
    props = properties or {}
    bounds = (spark.read.jdbc(url, f"(SELECT MIN(change_id) AS lo, MAX(change_id) AS hi FROM {table}) b", properties=props)
              .first())
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    df = scan_jdbc(spark, url, table, "change_id", int(lo), int(hi) + 1, partitions, props)
    write_append(df.select(*CHANGE_COLUMNS), target)
    return scan_table(spark, target)


# Accounts as they stood at 2026-03-15 00:00 UTC.
ACCOUNTS_AS_OF_SQL = """
SELECT account_id, name, email, country, segment, credit_limit, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, change_id DESC) AS rn
      FROM account_cdc WHERE updated_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00')
WHERE rn = 1 AND op <> 'd'
"""

# One version per non-delete change, closed by the account's next change.
HISTORY_SQL = """
SELECT account_id, change_id, name, email, country, segment, credit_limit, updated_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM (SELECT *, lead(updated_at) OVER (PARTITION BY account_id ORDER BY updated_at, change_id) AS valid_to FROM account_cdc)
WHERE op <> 'd'
"""

# Accounts inserted, deleted or updated between 2026-03-08 and 2026-03-22, with changed attributes.
CHANGE_FEED_SQL = """
WITH s1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, change_id DESC) rn
                           FROM account_cdc WHERE updated_at <= TIMESTAMPTZ '2026-03-08 00:00:00+00') WHERE rn = 1 AND op <> 'd'),
     s2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, change_id DESC) rn
                           FROM account_cdc WHERE updated_at <= TIMESTAMPTZ '2026-03-22 00:00:00+00') WHERE rn = 1 AND op <> 'd'),
     j AS (SELECT coalesce(s1.account_id, s2.account_id) AS account_id,
                  CASE WHEN s1.account_id IS NULL THEN 'insert' WHEN s2.account_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
                  list_filter([CASE WHEN s1.name IS DISTINCT FROM s2.name THEN 'name' END,
                               CASE WHEN s1.email IS DISTINCT FROM s2.email THEN 'email' END,
                               CASE WHEN s1.country IS DISTINCT FROM s2.country THEN 'country' END,
                               CASE WHEN s1.segment IS DISTINCT FROM s2.segment THEN 'segment' END,
                               CASE WHEN s1.credit_limit IS DISTINCT FROM s2.credit_limit THEN 'credit_limit' END], lambda x: x IS NOT NULL) AS d
           FROM s1 FULL OUTER JOIN s2 ON s1.account_id = s2.account_id)
SELECT account_id, change_type, CASE WHEN change_type = 'update' THEN d ELSE [] END AS changed_columns
FROM j WHERE change_type <> 'update' OR len(d) > 0
"""

# Current accounts cleaned for silver.
STANDARDIZED_ACCOUNTS_SQL = r"""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, change_id DESC) rn
                            FROM account_cdc) WHERE rn = 1 AND op <> 'd'),
c AS (SELECT account_id, regexp_replace(name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS name,
             lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS e,
             upper(regexp_replace(country, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS k, segment, credit_limit FROM cur)
SELECT account_id, name, CASE WHEN regexp_matches(e, '^[^@]+@[^@]+$') THEN e END AS email,
       CASE WHEN regexp_matches(k, '^[A-Z]{2}$') THEN k END AS country, segment, credit_limit,
       coalesce(regexp_matches(e, '^[^@]+@[^@]+$'), false) AS email_valid
FROM c
"""
