"""Ready-made jobs over a folder of landing tables, one per report.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds the landing
tables as ``<name>.parquet`` (``order_feed``, ``feed_deliveries`` and, for
daily runs, the ``stored_*`` tables left by earlier runs), and returns a
DataFrame.  Jobs that report on a built warehouse build it once per session
and input folder in the shared scratch folder, then read the published
tables, just as a BI client reads the warehouse.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import analytics, audits, product_sets, sketches
from salesmart.operators import revenue_breaks as breaks
from salesmart.operators.clean import clean_sales_lines
from salesmart.operators.facts import sales_star_lines
from salesmart.operators.quality import constraint_audit, enforce, quality_check_rows, quality_report, require_cell_keys
from salesmart.operators.summary import CELL, KPI
from salesmart.plans import build as buildmod
from salesmart.plans import channels
from salesmart.plans import pipeline
from salesmart.plans.reconcile import delivery_reconciliation as _delivery_recon
from salesmart.plans.reconcile import row_reconciliation as _row_recon
from salesmart.plans.replay import LOG, replay_into
from salesmart.plans.restate import changed_cells, restate
from salesmart.session import path_stamp, scratch_path
from salesmart.sources import feed as feedmod
from salesmart.sources.warehouse import QUARANTINE, Warehouse

STORED = {
    "dim_customer": "stored_dim_customer",
    "dim_product": "stored_dim_product",
    "dim_region": "stored_dim_region",
    "agg_sales_summary": "stored_sales_summary",
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def open_feed(spark: SparkSession, source_dir: str) -> feedmod.Feed:
    return feedmod.read_feed(spark, table_path(source_dir, "order_feed"), table_path(source_dir, "feed_deliveries"))


def stored_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {wh_name: read_table(spark, source_dir, src) for wh_name, src in STORED.items()}


_builds: dict[tuple, str] = {}
_lock = threading.Lock()


def _input_key(spark: SparkSession, source_dir: str, kind: str) -> tuple:
    names = ("order_feed", "feed_deliveries", *STORED.values())
    stamps = tuple(path_stamp(spark, table_path(source_dir, name)) for name in names)
    return (spark.sparkContext.applicationId, source_dir, kind, stamps)


def warehouse_for(spark: SparkSession, source_dir: str, kind: str) -> Warehouse:
    """A built warehouse for the folder's feed, built once per session.

    ``kind`` is ``fresh`` (empty start, as a first load) or ``daily`` (the
    stored dimensions as the starting state).  Reports read these tables even
    when they would fail the publication audit, so the audit is not enforced
    here; the load jobs (``initial_load``, ``daily_load``, ``build_warehouse``)
    enforce it.
    """
    key = _input_key(spark, source_dir, kind)
    with _lock:
        root = _builds.get(key)
        if root is None:
            root = scratch_path(spark, f"warehouse-{kind}")
            wh = Warehouse(spark, root)
            feed = open_feed(spark, source_dir)
            run_ts = buildmod.run_time()
            stored = stored_tables(spark, source_dir) if kind == "daily" else None
            buildmod.init_warehouse(spark, wh, stored=stored)
            buildmod.ingest_to_warehouse(wh, feed, run_ts)
            buildmod.build_warehouse(wh, run_ts, audit=False)
            _builds[key] = root
        return Warehouse(spark, root)


def _fresh(spark, source_dir) -> Warehouse:
    return warehouse_for(spark, source_dir, "fresh")


def _daily(spark, source_dir) -> Warehouse:
    return warehouse_for(spark, source_dir, "daily")


def _dims(wh: Warehouse) -> dict[str, DataFrame]:
    return {n: wh.read(n) for n in ("dim_customer", "dim_product", "dim_region", "dim_date")}


# -- feed reading and ingestion ----------------------------------------------

def read_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return feedmod.feed_lines(open_feed(spark, source_dir))


def feed_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return feedmod.header_check(open_feed(spark, source_dir).manifest)


def parse_feed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return feedmod.parse_dates(open_feed(spark, source_dir).lines)


def parse_feed_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    return feedmod.parse_numbers(open_feed(spark, source_dir).lines)


def ingest_order_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fresh(spark, source_dir).read("stg_sales")


def corrupt_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _fresh(spark, source_dir)
    return spark.read.parquet(*wh.snapshot()["tables"][QUARANTINE])


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _fresh(spark, source_dir)
    return _delivery_recon(open_feed(spark, source_dir), wh.read("stg_sales"),
                           spark.read.parquet(*wh.snapshot()["tables"][QUARANTINE]))


def row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _fresh(spark, source_dir)
    return _row_recon(open_feed(spark, source_dir), wh.read("stg_sales"),
                      spark.read.parquet(*wh.snapshot()["tables"][QUARANTINE]), wh.read("fact_sales"))


# -- quality -----------------------------------------------------------------

def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report over the staged lines; raises ``QualityGateError`` with it when a blocking check fails."""
    report = quality_report(_fresh(spark, source_dir).read("stg_sales"))
    enforce(report)
    return report


def quality_check_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_check_rows(quality_report(_fresh(spark, source_dir).read("stg_sales")))


def constraint_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _daily(spark, source_dir)
    return constraint_audit({n: wh.read(n) for n in buildmod.PUBLISHED_TABLES})


def duplicate_line_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_line_groups(_fresh(spark, source_dir).read("stg_sales"))


def clean_sales_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_sales_lines(_fresh(spark, source_dir).read("stg_sales"))


def product_category_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.product_category_conflicts(clean_sales_lines_job(spark, source_dir))


def recategorised_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.recategorised_products(read_table(spark, source_dir, "stored_dim_product"),
                                         clean_sales_lines_job(spark, source_dir))


# -- dimensions and facts ----------------------------------------------------

def dim_customer_build(spark, source_dir):
    return _fresh(spark, source_dir).read("dim_customer")


def dim_product_build(spark, source_dir):
    return _fresh(spark, source_dir).read("dim_product")


def dim_region_build(spark, source_dir):
    return _fresh(spark, source_dir).read("dim_region")


def dim_date_build(spark, source_dir):
    return _fresh(spark, source_dir).read("dim_date")


def merge_dim_customer(spark, source_dir):
    return _daily(spark, source_dir).read("dim_customer")


def merge_dim_product(spark, source_dir):
    return _daily(spark, source_dir).read("dim_product")


def merge_dim_region(spark, source_dir):
    return _daily(spark, source_dir).read("dim_region")


def fact_sales_build(spark, source_dir):
    return _fresh(spark, source_dir).read("fact_sales")


def fact_sales_daily(spark, source_dir):
    return _daily(spark, source_dir).read("fact_sales")


def sales_star_lines_job(spark, source_dir):
    wh = _fresh(spark, source_dir)
    return sales_star_lines(wh.read("fact_sales"), _dims(wh))


# -- summaries ---------------------------------------------------------------

def sales_summary(spark, source_dir):
    """The summary of a first load; an error if a cell has no category."""
    return require_cell_keys(_fresh(spark, source_dir).read("agg_sales_summary"))


def daily_sales_summary(spark, source_dir):
    return _daily(spark, source_dir).read("agg_sales_summary")


def summary_upsert_job(spark, source_dir):
    """Upsert the daily build's summary into the stored summary; a new version."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse-upsert"))
    buildmod.init_warehouse(spark, wh, stored=stored_tables(spark, source_dir))
    buildmod.upsert_summary(wh, daily_sales_summary(spark, source_dir), buildmod.run_time())
    return wh.read("agg_sales_summary")


def _replayed(spark, source_dir) -> Warehouse:
    """The feed replayed over the stored state.

    As for the reports, the audit is not enforced, so that dirty feeds can be looked into.
    """
    wh = Warehouse(spark, scratch_path(spark, "warehouse-replay"))
    buildmod.init_warehouse(spark, wh, stored=stored_tables(spark, source_dir))
    replay_into(wh, open_feed(spark, source_dir), buildmod.run_time(), audit=False)
    return wh


def replay_deliveries(spark, source_dir):
    """The summary after loading deliveries one by one."""
    return _replayed(spark, source_dir).read("agg_sales_summary").select(*CELL, *KPI)


def delivery_load_log(spark, source_dir):
    """What became of each delivery when they are loaded one by one, and what it added."""
    return _replayed(spark, source_dir).read(LOG).select(
        "load_no", "delivery_id", "file_name", "outcome", "staged_lines", "new_facts", "new_customers", "new_products", "new_regions")


def restate_corrected_files(spark, source_dir):
    """Summary cells that change when corrected re-sends replace the files they correct."""
    old = sales_summary(spark, source_dir)
    wh = Warehouse(spark, scratch_path(spark, "warehouse-restated"))
    restate(wh, open_feed(spark, source_dir), buildmod.run_time())
    return changed_cells(old, require_cell_keys(wh.read("agg_sales_summary")))


# -- pipeline runs -----------------------------------------------------------

def init_warehouse_job(spark, source_dir):
    wh = Warehouse(spark, scratch_path(spark, "warehouse-init"))
    stored = stored_tables(spark, source_dir)
    return buildmod.init_warehouse(spark, wh, stored=stored)


def build_warehouse_job(spark, source_dir):
    """Stage the feed over the stored state, then build and publish (audited)."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse-build"))
    buildmod.init_warehouse(spark, wh, stored=stored_tables(spark, source_dir))
    run_ts = buildmod.run_time()
    buildmod.ingest_to_warehouse(wh, open_feed(spark, source_dir), run_ts)
    buildmod.build_warehouse(wh, run_ts, audit=True)
    return buildmod.table_sizes(wh, buildmod.PUBLISHED_TABLES)


def initial_load(spark, source_dir):
    wh = Warehouse(spark, scratch_path(spark, "warehouse-initial"))
    return pipeline.load(wh, open_feed(spark, source_dir))


def daily_load(spark, source_dir):
    wh = Warehouse(spark, scratch_path(spark, "warehouse-daily"))
    buildmod.init_warehouse(spark, wh, stored=stored_tables(spark, source_dir))
    return pipeline.load(wh, open_feed(spark, source_dir))


def daily_load_restart(spark, source_dir, stop_at: str = "write:fact_sales"):
    """A daily load stopped mid-build, then started again on the same input."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse-restart"))
    buildmod.init_warehouse(spark, wh, stored=stored_tables(spark, source_dir))
    feed = open_feed(spark, source_dir)

    def stop(step):
        if step == stop_at:
            raise pipeline.RunStopped(step)

    try:
        pipeline.load(wh, feed, hook=stop)
    except pipeline.RunStopped:
        pass
    return pipeline.load(wh, feed)


def warehouse_cleanup(spark, source_dir):
    """Two daily loads, then the removal of all that the newest complete warehouse doesn't need.

    Tells for each table how many rows it still has, and how many files are left over.
    """
    wh = Warehouse(spark, scratch_path(spark, "warehouse-cleanup"))
    buildmod.init_warehouse(spark, wh, stored=stored_tables(spark, source_dir))
    feed = open_feed(spark, source_dir)
    pipeline.load(wh, feed)
    pipeline.load(wh, feed)
    wh.clean_up()
    rows = [(name, wh.read(name).count(), wh.leftovers(name)) for name in ("stg_sales", *buildmod.PUBLISHED_TABLES)]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, leftover_files bigint")


# -- BI queries ----------------------------------------------------------------

def daily_revenue_by_region(spark, source_dir):
    return analytics.daily_revenue_by_region(_fresh(spark, source_dir).read("agg_sales_summary"))


def category_revenue(spark, source_dir):
    return analytics.category_revenue(_fresh(spark, source_dir).read("agg_sales_summary"))


def top_customers(spark, source_dir):
    wh = _fresh(spark, source_dir)
    return analytics.top_customers(wh.read("fact_sales"), wh.read("dim_customer"))


def kpi_totals(spark, source_dir):
    return analytics.kpi_totals(_fresh(spark, source_dir).read("fact_sales"))


def monthly_trend(spark, source_dir):
    return analytics.monthly_trend(_fresh(spark, source_dir).read("fact_sales"))


def daily_trend(spark, source_dir):
    return analytics.daily_trend(_fresh(spark, source_dir).read("fact_sales"))


def category_performance(spark, source_dir):
    wh = _fresh(spark, source_dir)
    return analytics.category_performance(wh.read("fact_sales"), wh.read("dim_product"))


def region_revenue(spark, source_dir):
    wh = _fresh(spark, source_dir)
    return analytics.region_revenue(wh.read("fact_sales"), wh.read("dim_region"))


def top_subcategories(spark, source_dir):
    wh = _fresh(spark, source_dir)
    return analytics.top_subcategories(wh.read("fact_sales"), wh.read("dim_product"))


def top_products(spark, source_dir):
    wh = _fresh(spark, source_dir)
    return analytics.top_products(wh.read("fact_sales"), wh.read("dim_product"))


def customer_purchase_profile(spark, source_dir):
    wh = _fresh(spark, source_dir)
    return analytics.customer_purchase_profile(wh.read("fact_sales"), wh.read("dim_customer"))


def customer_cohorts(spark, source_dir):
    return analytics.customer_cohorts(_fresh(spark, source_dir).read("fact_sales"))


def products_bought_together(spark, source_dir):
    wh = _fresh(spark, source_dir)
    return analytics.products_bought_together(wh.read("fact_sales"), wh.read("dim_product"))


def approx_monthly_orders(spark, source_dir):
    wh = _fresh(spark, source_dir)
    return analytics.approx_monthly_orders(wh.read("fact_sales"), wh.read("dim_region"))


def shipping_times(spark, source_dir):
    wh = _fresh(spark, source_dir)
    return analytics.shipping_times(wh.read("fact_sales"), wh.read("dim_region"))


def order_count_rollups(spark, source_dir):
    """Distinct orders of any period, region and category, from the stored order counters alone."""
    wh = _fresh(spark, source_dir)
    counters = wh.read("order_counters") if wh.exists("order_counters") else buildmod.store_order_counters(wh)
    return sketches.order_count_rollups(counters)


def customer_overlap(spark, source_dir):
    wh = _fresh(spark, source_dir)
    return sketches.customer_overlap(wh.read("fact_sales"), wh.read("dim_region"), wh.read("dim_product"))


def frequent_product_sets(spark, source_dir):
    wh = _fresh(spark, source_dir)
    return product_sets.frequent_product_sets(wh.read("fact_sales"), wh.read("dim_product"))


def revenue_breaks(spark, source_dir):
    wh = _fresh(spark, source_dir)
    return breaks.revenue_breaks(wh.read("fact_sales"), wh.read("dim_region"), wh.read("dim_product"))


def product_history_load(spark, source_dir):
    """The category versions of every product, with what was sold under each."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse-history"))
    return buildmod.store_product_history(wh, read_table(spark, source_dir, "stored_dim_product"), clean_sales_lines_job(spark, source_dir))


def delivery_drift(spark, source_dir):
    """Deliveries whose amounts are spread unlike those of the sender's ten deliveries before."""
    feed = open_feed(spark, source_dir)
    return sketches.delivery_drift(feedmod.clean_typed_lines(feedmod.typed_lines(feed)), feed.manifest)


def revenue_reconciliation(spark, source_dir):
    wh = _fresh(spark, source_dir)
    return audits.revenue_reconciliation(wh.read("fact_sales"), wh.read("dim_product"), wh.read("dim_region"),
                                         wh.read("agg_sales_summary"))


# -- channel views -------------------------------------------------------------

def late_lines(spark, source_dir):
    return channels.late_lines(open_feed(spark, source_dir))


def channel_delivery_health(spark, source_dir):
    return channels.channel_delivery_health(open_feed(spark, source_dir))


def resend_changes(spark, source_dir):
    return channels.resend_changes(open_feed(spark, source_dir))
