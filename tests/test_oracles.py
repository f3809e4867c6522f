"""Each job's result at sf0.01 against an independent DuckDB query over the same input tables."""

import pytest

from strata.plans import access, accounts, landed_events, medallion, payments, topic
from tests.conftest import rows_equal

CASES = [
    ("batch_event_medallion", medallion.batch_event_medallion, medallion.GOLD_CATEGORY_COUNTS_SQL),
    ("gold_provenance_by_file", medallion.gold_provenance_by_file, medallion.PROVENANCE_SQL),
    ("backfill_gold_dates", medallion.backfill_gold_dates, medallion.DAILY_GOLD_SQL),
    ("gold_snapshots_as_of", medallion.gold_snapshots_as_of, medallion.GOLD_SNAPSHOT_AS_OF_SQL),
    ("snapshot_retention", medallion.snapshot_retention, medallion.SNAPSHOT_RETENTION_SQL),
    ("layer_quality_metrics", medallion.layer_quality_metrics, medallion.LAYER_METRICS_SQL),
    ("quarantine_corrupt_json", landed_events.quarantine_corrupt_json, landed_events.CORRUPT_LINES_SQL),
    ("profile_landing_partitions", landed_events.profile_landing_partitions, landed_events.PARTITION_PROFILE_SQL),
    ("dedupe_landed_events", landed_events.dedupe_landed_events, landed_events.DEDUPED_EVENTS_SQL),
    ("data_quality_expectations", landed_events.data_quality_expectations, landed_events.EXPECTATIONS_SQL),
    ("schema_drift_report", landed_events.schema_drift_report, landed_events.SCHEMA_DRIFT_SQL),
    ("upsert_current_accounts", accounts.upsert_current_accounts, accounts.CURRENT_ACCOUNTS_SQL),
    ("accounts_as_of", accounts.accounts_as_of, accounts.ACCOUNTS_AS_OF_SQL),
    ("account_history_scd2", accounts.account_history_scd2, accounts.HISTORY_SQL),
    ("account_change_feed", accounts.account_change_feed, accounts.CHANGE_FEED_SQL),
    ("standardize_accounts", accounts.standardize_accounts, accounts.STANDARDIZED_ACCOUNTS_SQL),
    ("audit_access_violations", access.audit_access_violations, access.VIOLATIONS_SQL),
    ("unused_grants", access.unused_grants, access.UNUSED_GRANTS_SQL),
    ("daily_access_by_table", access.daily_access_by_table, access.DAILY_ACCESS_SQL),
    ("user_effective_privileges", access.user_effective_privileges, access.EFFECTIVE_PRIVILEGES_SQL),
    ("flatten_api_pages", payments.flatten_api_pages, payments.FLATTENED_PAYMENTS_SQL),
    ("payment_daily_summary", payments.payment_daily_summary, payments.PAYMENT_DAILY_SQL),
    ("api_pagination_gaps", payments.api_pagination_gaps, payments.PAGINATION_SQL),
    ("parse_message_payloads", topic.parse_message_payloads, topic.PARSED_PAYLOADS_SQL),
    ("quarantine_bad_messages", topic.quarantine_bad_messages, topic.QUARANTINE_SQL),
    ("topic_partition_stats", topic.topic_partition_stats, topic.PARTITION_STATS_SQL),
    ("partition_offset_gaps", topic.partition_offset_gaps, topic.OFFSET_GAPS_SQL),
    ("late_arrival_report", topic.late_arrival_report, topic.LATENESS_SQL),
    ("event_type_hourly_pivot", topic.event_type_hourly_pivot, topic.HOURLY_PIVOT_SQL),
    ("purchase_funnel_daily", topic.purchase_funnel_daily, topic.FUNNEL_SQL),
    ("signup_cohort_retention", topic.signup_cohort_retention, topic.COHORT_SQL),
    ("user_event_summary", topic.user_event_summary, topic.USER_SUMMARY_SQL),
    ("sessionize_user_events", topic.sessionize_user_events, topic.SESSIONS_SQL),
    ("event_rate_anomalies", topic.event_rate_anomalies, topic.RATE_ANOMALIES_SQL),
    ("sliding_window_event_counts", topic.sliding_window_event_counts, topic.SLIDING_WINDOWS_SQL),
    ("key_skew_report", topic.key_skew_report, topic.KEY_SKEW_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, duck, name, job, sql):
    rows_equal(job(spark, sf001), duck.execute(sql).fetchall())
