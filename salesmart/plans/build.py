"""Warehouse jobs: create tables, stage a feed, build and publish the star.

Each job writes into a new, unpublished version of the warehouse and publishes
it with a single manifest write at the end (see
:mod:`salesmart.sources.warehouse`), so a failure anywhere leaves readers on
the previous complete state.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, BooleanType

from salesmart.operators import dims as dimops
from salesmart.operators.clean import clean_sales_lines
from salesmart.operators.facts import fact_sales, not_yet_loaded
from salesmart.operators.history import lines_by_version, product_versions, version_sales
from salesmart.operators.keys import number_rows
from salesmart.operators.quality import constraint_audit, enforce_constraints
from salesmart.operators.sketches import order_counters
from salesmart.operators.summary import sales_summary, summary_upsert
from salesmart.plans.ingest import stage_lines
from salesmart.schemas import PUBLISHED_TABLES, WAREHOUSE_TABLES, conform
from salesmart.sources.feed import Feed
from salesmart.sources.warehouse import QUARANTINE, Warehouse, exclusive, read_segments

COLUMN_LISTING = StructType([
    StructField("table_name", StringType()),
    StructField("column_name", StringType()),
    StructField("position", IntegerType()),
    StructField("data_type", StringType()),
    StructField("nullable", BooleanType()),
])


def run_time() -> dt.datetime:
    """The audit time of a run: one value stamped on every row it writes."""
    return dt.datetime.now().replace(microsecond=0)


def column_listing(wh: Warehouse) -> DataFrame:
    """One row per column of the seven warehouse tables, positions from 1.

    Columns and types are those found in the stored files.  Files keep neither the place
    of a column that a table is laid out by nor which columns may be null; both follow
    the declared schema.
    """
    rows = []
    for table, schema in WAREHOUSE_TABLES.items():
        declared = {f.name: (i, f.nullable) for i, f in enumerate(schema)}
        unknown = (len(declared), True)
        found = sorted(wh.stored_schema(table), key=lambda f: declared.get(f.name, unknown)[0])
        rows += [(table, f.name, i, f.dataType.simpleString(), declared.get(f.name, unknown)[1]) for i, f in enumerate(found, 1)]
    return wh.spark.createDataFrame(rows, COLUMN_LISTING)


def init_warehouse(
    spark: SparkSession,
    wh: Warehouse,
    stored: dict[str, DataFrame] | None = None,
    reset: bool = False,
) -> DataFrame:
    """Create the seven typed tables when absent; return their column listing.

    Tables in ``stored`` (the state left by earlier runs) start with those rows;
    the others start empty.  An existing warehouse is left as it is unless
    ``reset`` is asked for, which publishes a new, empty state.
    """
    with wh.lock():
        if wh.snapshot_version() is None or reset:
            run = wh.begin()
            for name, schema in WAREHOUSE_TABLES.items():
                source = (stored or {}).get(name)
                df = conform(source, schema) if source is not None else spark.createDataFrame([], schema)
                by_year = ["order_year"] if name == "fact_sales" and source is not None else []
                run.write(name, df, partition_by=by_year)
            run.publish({"step": "init"})
    return column_listing(wh)


@dataclass
class Staged:
    rows: int
    version: int
    corrupt_rows: int


def ingest_to_warehouse(wh: Warehouse, feed: Feed, run_ts: dt.datetime, beside: dict[str, DataFrame] | None = None) -> Staged:
    """Replace staging with the feed's typed lines; quarantine the rest.

    Writes stg_sales, the corrupt lines, the rejected deliveries and the tables in
    ``beside`` in one published version and returns how many lines were staged and
    how many were corrupt.
    """
    ing = stage_lines(feed, run_ts)
    try:
        return publish_staging(wh, ing.staged, ing.corrupt, run_ts, {"rejected_deliveries": ing.rejected} | (beside or {}))
    finally:
        ing.release()


@exclusive
def publish_staging(wh: Warehouse, staged: DataFrame, corrupt: DataFrame, run_ts: dt.datetime,
                    beside: dict[str, DataFrame] | None = None) -> Staged:
    """Replace staging (and its quarantine) in one published version."""
    run = wh.begin()
    run.write("stg_sales", staged)
    run.write(QUARANTINE, corrupt)
    for name, df in (beside or {}).items():
        run.write(name, df)
    rows = wh.spark.read.parquet(run.tables["stg_sales"][0]).count()
    corrupt_rows = wh.spark.read.parquet(run.tables[QUARANTINE][0]).count()
    version = run.publish({"step": "ingest", "staged_rows": rows, "corrupt_rows": corrupt_rows, "ingested_at": str(run_ts)})
    return Staged(rows, version, corrupt_rows)


def ingest_csv_to_warehouse(wh: Warehouse, path, run_ts: dt.datetime, multi_line: bool = False) -> Staged:
    """Replace staging with the typed lines of headed CSV files; ``multi_line`` allows quoted line breaks."""
    from salesmart.sources.csv import stage_csv

    staged, corrupt = stage_csv(wh.spark, path, run_ts, multi_line)
    return publish_staging(wh, staged, corrupt, run_ts)


@dataclass
class BuildFrames:
    """The lazily defined tables of one build, before they are written."""

    clean: DataFrame
    new_members: dict[str, DataFrame]
    dims: dict[str, DataFrame]
    fact: DataFrame


def _cache(name: str, df: DataFrame) -> DataFrame:
    """Materialise a dimension-sized frame in the executors' cache."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def build_frames(staged: DataFrame, stored: dict[str, DataFrame], run_ts: dt.datetime,
                 materialize=_cache) -> BuildFrames:
    """Clean the staged lines, extend the stored dimensions, key the facts.

    ``staged`` is read several times, a few columns at a time, so it should be a stored
    table.  Each
    dimension's new members are materialised once by ``materialize(name, df)``
    (a written segment in a warehouse build, the cache otherwise), so the
    size check and the key lookups that follow read them instead of
    re-running their aggregation.

    With ``fact_sales`` among the stored tables, the new facts add to them: lines
    that repeat a stored fact's order and product drop out, and keys go on from
    the highest stored one.
    """
    clean, start = clean_sales_lines(staged), 1
    if "fact_sales" in stored:
        clean = not_yet_loaded(clean, stored["fact_sales"], stored["dim_product"])
        start += stored["fact_sales"].agg(F.max("sale_sk")).first()[0] or 0
        clean = clean.persist(StorageLevel.MEMORY_AND_DISK)  # the stored facts are met once
    new = {
        "dim_customer": dimops.new_customers(stored["dim_customer"], clean, run_ts),
        "dim_product": dimops.new_products(stored["dim_product"], clean, run_ts),
        "dim_region": dimops.new_regions(stored["dim_region"], clean),
    }
    new = {name: materialize(name, df) for name, df in new.items()}
    dims = {name: conform(stored[name], WAREHOUSE_TABLES[name]).unionByName(new[name]) for name in new}
    dims["dim_date"] = dimops.dim_date(clean)
    fact = fact_sales(clean, dims["dim_customer"], dims["dim_product"], dims["dim_region"], run_ts, start)
    return BuildFrames(clean, new, dims, fact)


def empty_dimensions(spark: SparkSession) -> dict[str, DataFrame]:
    """Typed, empty stored dimensions: the starting state of a first load."""
    return {name: spark.createDataFrame([], WAREHOUSE_TABLES[name])
            for name in ("dim_customer", "dim_product", "dim_region")}


@exclusive
def build_warehouse(wh: Warehouse, run_ts: dt.datetime, audit: bool = True, hook=None) -> dict[str, int]:
    """Build dimensions, facts and summary from staging; publish all or nothing.

    Dimensions are insert-only: the stored segments are kept and new members
    are appended as one new segment.  fact_sales is replaced and laid out by
    order_year; agg_sales_summary is replaced.  Before publishing, the written
    tables are audited (:func:`constraint_audit`); any violation aborts the
    build with nothing published.  Returns the published row counts.
    """
    hook = hook or (lambda step: None)
    staged = wh.read("stg_sales")
    stored = {name: wh.read(name) for name in ("dim_customer", "dim_product", "dim_region")}
    run = wh.begin()
    spark = wh.spark

    def append_segment(name: str, df: DataFrame) -> DataFrame:
        path = run.append(name, df)
        hook(f"write:{name}")
        return _read_segments(spark, [path], name)

    frames = build_frames(staged, stored, run_ts, materialize=append_segment)
    try:
        run.write("dim_date", frames.dims["dim_date"])
        hook("write:dim_date")
        # Within each task, rows are sorted by year and date, so every file covers
        # one year and a narrow date range: date filters skip whole row groups.
        run.write("fact_sales", frames.fact.sortWithinPartitions("order_year", "order_date"),
                  partition_by=["order_year"])
        hook("write:fact_sales")
        written = {name: _read_segments(spark, run.tables[name], name) for name in
                   ("dim_customer", "dim_product", "dim_region", "dim_date", "fact_sales")}
        summary = sales_summary(written["fact_sales"], written["dim_region"], written["dim_product"], run_ts)
        run.write("agg_sales_summary", summary.sortWithinPartitions("agg_date"))
        hook("write:agg_sales_summary")
        written["agg_sales_summary"] = _read_segments(spark, run.tables["agg_sales_summary"], "agg_sales_summary")
        if audit:
            enforce_constraints(constraint_audit(written))
            hook("audit")
        counts = {name: written[name].count() for name in PUBLISHED_TABLES}
        run.publish({"step": "build", "counts": counts, "built_at": str(run_ts)})
        hook("publish")
    finally:
        frames.clean.unpersist()
    return counts


@exclusive
def upsert_summary(wh: Warehouse, incoming: DataFrame, run_ts: dt.datetime) -> int:
    """Merge newly computed cells into the published summary, as a new version.

    Matching cells take the incoming KPIs and keep their agg_sk, new cells get
    new keys, and stored cells without an incoming row stay as they are; no
    stored cell is ever dropped.  Returns the published summary's row count.
    """
    merged = summary_upsert(wh.read("agg_sales_summary"), incoming, run_ts)
    run = wh.begin()
    run.write("agg_sales_summary", merged.sortWithinPartitions("agg_date"))
    rows = _read_segments(wh.spark, run.tables["agg_sales_summary"], "agg_sales_summary").count()
    run.publish({"step": "summary_upsert", "summary_rows": rows, "upserted_at": str(run_ts)})
    return rows


@exclusive
def store_order_counters(wh: Warehouse) -> DataFrame:
    """Store one order counter per date, region and category of the published facts, as ``order_counters``."""
    run = wh.begin()
    run.write("order_counters", order_counters(wh.read("fact_sales"), wh.read("dim_region"), wh.read("dim_product")))
    run.publish()
    return wh.read("order_counters")


@exclusive
def store_product_history(wh: Warehouse, stored_products: DataFrame, clean: DataFrame) -> DataFrame:
    """Store the products' category history and the lines keyed by it; return each version with its sales.

    ``dim_product_history`` has one key per version, and ``fact_product_versions`` the cleaned
    lines with the key of the version valid on their order date.  Both are published together.
    """
    run = wh.begin()
    versions = number_rows(product_versions(stored_products, clean), ["product_id", "version_no"], "product_version_sk")
    run.write("dim_product_history", versions)
    versions = wh.spark.read.parquet(run.tables["dim_product_history"][0])
    run.write("fact_product_versions", lines_by_version(clean, versions))
    run.publish()
    return version_sales(versions, wh.read("fact_product_versions"))


def _read_segments(spark: SparkSession, segments: list[str], name: str) -> DataFrame:
    return read_segments(spark, segments, WAREHOUSE_TABLES[name])


def table_sizes(wh: Warehouse, names=("stg_sales",) + PUBLISHED_TABLES) -> DataFrame:
    """(table_name, row_count) of the published tables, from the manifest
    where the build recorded them."""
    info = wh.info()
    counts = dict(info.get("counts", {}))
    rows = []
    if "staged_rows" in info:
        counts.setdefault("stg_sales", info["staged_rows"])
    for name in names:
        if name in counts:
            rows.append((name, int(counts[name])))
        else:
            rows.append((name, wh.read(name).count()))
    return wh.spark.createDataFrame(rows, "table_name string, row_count bigint")
