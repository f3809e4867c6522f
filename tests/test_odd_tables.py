"""Jobs over the odd tables (nulls, repeated rows, repeated keys) keep their laws."""

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import (access, accounts, classifier, landed_events, layout, medallion, order_enrichment, orders,
                          payments, topic)


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


JOBS = [medallion.gold_provenance_by_file, medallion.backfill_gold_dates, landed_events.schema_drift_report,
        landed_events.dedupe_landed_events, landed_events.data_quality_expectations, orders.upsert_order_lines,
        orders.top_products_by_quantity, orders.customer_running_revenue, orders.weekly_top_customers,
        accounts.account_history_scd2, accounts.account_change_feed, accounts.standardize_accounts,
        order_enrichment.price_order_lines_as_of, order_enrichment.order_reference_check,
        order_enrichment.revenue_rollup_country_segment, order_enrichment.payment_reconciliation,
        payments.api_pagination_gaps, payments.payment_daily_summary, access.audit_access_violations,
        access.unused_grants, topic.partition_offset_gaps, topic.late_arrival_report, topic.purchase_funnel_daily,
        topic.signup_cohort_retention, topic.sessionize_user_events, topic.event_rate_anomalies,
        topic.infer_payload_schema, layout.read_events_for_day,
        layout.compact_small_files]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs_on_odd_rows(spark, odd, job):
    job(spark, odd).collect()


def test_medallion_gold_sums_to_silver(spark, odd):
    gold = medallion.batch_event_medallion(spark, odd)
    silver = landed_events.valid_records(spark, odd).where("important_field is not null").count()
    assert gold.agg(F.sum("count")).first()[0] == silver


def test_enforce_valid_plus_rejected_is_input(spark, odd):
    typed = orders.enforce_order_schema(spark, odd)
    lines = orders.order_feed(spark, odd).where("line_no > 1").count()
    assert typed.count() == lines
    assert typed.where(F.size("rejected_columns") == 0).count() + typed.where(F.size("rejected_columns") > 0).count() == lines


def test_corrupt_and_parsed_lines_cover_non_blank(spark, odd):
    scanned = landed_events.scan_landed_json(spark, odd)
    corrupt = landed_events.quarantine_corrupt_json(spark, odd).count()
    assert scanned.where("_corrupt_record is null").count() + corrupt == scanned.count()


def test_merged_loads_keep_row_count(spark, odd):
    merged = landed_events.merge_evolving_json_schema(spark, odd)
    assert merged.count() == landed_events.valid_records(spark, odd).count()


def test_partitioned_events_sum_to_records(spark, odd):
    parts = layout.write_partitioned_events(spark, odd)
    assert parts.agg(F.sum("rows")).first()[0] == landed_events.valid_records(spark, odd).count()


def test_enriched_lines_equal_current_lines(spark, odd):
    assert order_enrichment.enrich_orders_with_accounts(spark, odd).count() == orders.order_lines(spark, odd).count()


def test_classifier_on_odd_rows(spark, odd):
    run = classifier.train_record_classifier(spark, odd).first()
    assert run["n_test"] >= 100 and run["accuracy"] >= 0.9
