"""Each job against its plain-SQL statement over the sf0.01 landing tables."""

from __future__ import annotations

import os

import pytest

from salesmart.operators.quality import ConstraintViolation
from tests.conftest import data_root, duck_for

from salesmart.plans import jobs
from salesmart.plans import sql_checks as sq
from tests.compare import assert_same_rows

MARGIN_TOL = {"profit_margin": 1.5e-4}

CASES = [
    ("read_feed_lines", jobs.read_feed_lines, sq.READ_FEED_LINES, {}),
    ("feed_header_check", jobs.feed_header_check, sq.FEED_HEADER_CHECK, {}),
    ("parse_feed_dates", jobs.parse_feed_dates, sq.PARSE_FEED_DATES, {}),
    ("parse_feed_numbers", jobs.parse_feed_numbers, sq.PARSE_FEED_NUMBERS, {}),
    ("corrupt_lines", jobs.corrupt_lines, sq.CORRUPT_LINES, {}),
    ("delivery_reconciliation", jobs.delivery_reconciliation, sq.DELIVERY_RECONCILIATION, {}),
    ("ingest_order_feed", jobs.ingest_order_feed, sq.INGEST_ORDER_FEED, {}),
    ("quality_gate", jobs.quality_gate, sq.QUALITY_GATE, {}),
    ("clean_sales_lines", jobs.clean_sales_lines_job, sq.CLEAN_SALES_LINES, MARGIN_TOL),
    ("duplicate_line_groups", jobs.duplicate_line_groups, sq.DUPLICATE_LINE_GROUPS, {}),
    ("product_category_conflicts", jobs.product_category_conflicts, sq.PRODUCT_CATEGORY_CONFLICTS, {}),
    ("recategorised_products", jobs.recategorised_products, sq.RECATEGORISED_PRODUCTS, {}),
    ("dim_customer_build", jobs.dim_customer_build, sq.DIM_CUSTOMER_BUILD, {}),
    ("dim_product_build", jobs.dim_product_build, sq.DIM_PRODUCT_BUILD, {}),
    ("dim_region_build", jobs.dim_region_build, sq.DIM_REGION_BUILD, {}),
    ("dim_date_build", jobs.dim_date_build, sq.DIM_DATE_BUILD, {}),
    ("merge_dim_customer", jobs.merge_dim_customer, sq.MERGE_DIM_CUSTOMER, {}),
    ("merge_dim_product", jobs.merge_dim_product, sq.MERGE_DIM_PRODUCT, {}),
    ("merge_dim_region", jobs.merge_dim_region, sq.MERGE_DIM_REGION, {}),
    ("fact_sales_build", jobs.fact_sales_build, sq.FACT_SALES_BUILD, MARGIN_TOL),
    ("fact_sales_daily", jobs.fact_sales_daily, sq.FACT_SALES_DAILY, MARGIN_TOL),
    ("sales_star_lines", jobs.sales_star_lines_job, sq.SALES_STAR_LINES, {}),
    ("sales_summary", jobs.sales_summary, sq.SALES_SUMMARY, {}),
    ("daily_sales_summary", jobs.daily_sales_summary, sq.DAILY_SALES_SUMMARY, {}),
    ("summary_upsert", jobs.summary_upsert_job, sq.SUMMARY_UPSERT, {}),
    ("daily_revenue_by_region", jobs.daily_revenue_by_region, sq.DAILY_REVENUE_BY_REGION, {}),
    ("category_revenue", jobs.category_revenue, sq.CATEGORY_REVENUE, {}),
    ("top_customers", jobs.top_customers, sq.TOP_CUSTOMERS, {}),
    ("kpi_totals", jobs.kpi_totals, sq.KPI_TOTALS, {}),
    ("monthly_trend", jobs.monthly_trend, sq.MONTHLY_TREND, {}),
    ("daily_trend", jobs.daily_trend, sq.DAILY_TREND, {}),
    ("category_performance", jobs.category_performance, sq.CATEGORY_PERFORMANCE, {}),
    ("region_revenue", jobs.region_revenue, sq.REGION_REVENUE, {}),
    ("top_subcategories", jobs.top_subcategories, sq.TOP_SUBCATEGORIES, {}),
    ("top_products", jobs.top_products, sq.TOP_PRODUCTS, {}),
    ("customer_purchase_profile", jobs.customer_purchase_profile, sq.CUSTOMER_PURCHASE_PROFILE, {}),
    ("row_reconciliation", jobs.row_reconciliation, sq.ROW_RECONCILIATION, {}),
    ("revenue_reconciliation", jobs.revenue_reconciliation, sq.REVENUE_RECONCILIATION, {}),
    ("replay_deliveries", jobs.replay_deliveries, sq.REPLAY_DELIVERIES, {}),
    ("constraint_audit", jobs.constraint_audit_job, sq.CONSTRAINT_AUDIT, {}),
    ("init_warehouse", jobs.init_warehouse_job, sq.INIT_WAREHOUSE, {}),
    ("customer_cohorts", jobs.customer_cohorts, sq.CUSTOMER_COHORTS, {}),
    ("products_bought_together", jobs.products_bought_together, sq.PRODUCTS_BOUGHT_TOGETHER, {}),
    ("shipping_times", jobs.shipping_times, sq.SHIPPING_TIMES, {}),
    ("delivery_load_log", jobs.delivery_load_log, sq.DELIVERY_LOAD_LOG, {}),
    ("restate_corrected_files", jobs.restate_corrected_files, sq.RESTATE_CORRECTED_FILES, {}),
    ("late_lines", jobs.late_lines, sq.LATE_LINES, {}),
    ("channel_delivery_health", jobs.channel_delivery_health, sq.CHANNEL_DELIVERY_HEALTH, {}),
    ("resend_changes", jobs.resend_changes, sq.RESEND_CHANGES, {}),
]

LOADS = [
    ("build_warehouse", jobs.build_warehouse_job, sq.BUILD_WAREHOUSE),
    ("initial_load", jobs.initial_load, sq.INITIAL_LOAD),
    ("daily_load", jobs.daily_load, sq.DAILY_LOAD),
]

# The dirty tables have a product without a category, which no summary cell may lack.
NEED_CATEGORIES = {"sales_summary", "restate_corrected_files"}

ORDERED = {"category_revenue", "top_customers", "monthly_trend", "daily_trend", "category_performance",
           "region_revenue", "top_subcategories", "top_products"}


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_for(odd)


@pytest.mark.parametrize("name,job,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, duck001, name, job, sql, tol):
    expected = duck001.execute(sql).df()
    actual = job(spark, sf001).toPandas()
    assert_same_rows(actual, expected, tol=tol, ordered=name in ORDERED)


@pytest.mark.parametrize("name,job,sql,tol", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_dirty_tables(spark, odd, duck_odd, name, job, sql, tol):
    """The same statements over a copy of the tables with nulls, repeated rows and keys."""
    if name in NEED_CATEGORIES:
        with pytest.raises(ConstraintViolation, match="agg_sales_summary"):
            job(spark, odd)
        return
    expected = duck_odd.execute(sql).df()
    actual = job(spark, odd).toPandas()
    assert_same_rows(actual, expected, tol=tol, ordered=name in ORDERED)


@pytest.mark.parametrize("name,job,sql", LOADS, ids=[c[0] for c in LOADS])
def test_load_counts(spark, sf001, duck001, name, job, sql):
    assert_same_rows(job(spark, sf001).toPandas(), duck001.execute(sql).df())


def test_load_refuses_null_keys(spark, odd):
    """Lines without an order id make facts that break the not-null rule."""
    with pytest.raises(ConstraintViolation):
        jobs.build_warehouse_job(spark, odd)


def test_approx_monthly_orders_within_bounds(spark, sf001, duck001):
    exact = duck001.execute(sq.APPROX_MONTHLY_ORDERS).df()
    got = jobs.approx_monthly_orders(spark, sf001).toPandas()
    merged = got.merge(exact, on=["month", "region"], suffixes=("", "_x"))
    assert len(merged) == len(exact) == len(got)
    assert (merged["exact_lines"] == merged["exact_lines_x"]).all()
    err = (merged["approx_orders"] - merged["approx_orders_x"]).abs() / merged["approx_orders_x"]
    assert (err <= 0.10).all()
    assert (err <= 0.05).mean() >= 0.95
