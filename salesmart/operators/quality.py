"""Data-quality gate over staged lines, and constraint audits of a build.

The gate's seven checks share one two-level aggregation: lines are first
grouped by their (order_id, product_id) key -- map-side partial aggregation
keeps a hot key cheap -- and the per-key counts are then summed into the single
report row.  No check runs as a separate scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.clean import LINE_KEY

NULL_CHECKED = ("sales", "profit", "order_date", "customer_id")
REPORT_COLUMNS = (
    "total_rows", "row_count_ok", "null_pct_sales", "null_pct_profit", "null_pct_order_date",
    "null_pct_customer_id", "duplicate_groups", "duplicates_ok", "negative_sales", "sales_ok", "overall_pass",
)


class QualityGateError(ValueError):
    """Raised when a blocking quality check fails; carries the report."""

    def __init__(self, report: dict):
        self.report = report
        super().__init__(f"data quality gate failed: {report}")


def quality_report(
    staged: DataFrame,
    min_rows: int = 100,
    threshold: float = 0.05,
    keys: Sequence[str] = LINE_KEY,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """The gate's report: one row, or one row per ``group_by`` value.

    Null fractions are unrounded and 0 for an empty input; exactly
    ``threshold`` passes.  Duplicate groups (keys held by more than one line,
    nulls equal) only warn; overall_pass is the row count, null and
    negative-sales checks.
    """
    per_key = staged.groupBy(*group_by, *keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in NULL_CHECKED],
        F.count_if(F.col("sales") < 0).alias("_neg"),
    )
    totals = per_key.groupBy(*group_by).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(f"_null_{c}") for c in NULL_CHECKED],
        F.count_if(F.col("_n") > 1).cast("long").alias("duplicate_groups"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negative_sales"),
    )
    frac = {
        c: F.coalesce(F.try_divide(F.col(f"_null_{c}").cast("double"), F.col("total_rows").cast("double")), F.lit(0.0))
        for c in NULL_CHECKED
    }
    nulls_ok = None
    for c in NULL_CHECKED:
        ok = frac[c] <= F.lit(threshold)
        nulls_ok = ok if nulls_ok is None else (nulls_ok & ok)
    row_ok = F.col("total_rows") >= F.lit(min_rows)
    sales_ok = F.col("negative_sales") == 0
    return totals.select(
        *group_by,
        "total_rows",
        row_ok.alias("row_count_ok"),
        *[frac[c].alias(f"null_pct_{c}") for c in NULL_CHECKED],
        "duplicate_groups",
        (F.col("duplicate_groups") == 0).alias("duplicates_ok"),
        "negative_sales",
        sales_ok.alias("sales_ok"),
        (row_ok & sales_ok & nulls_ok).alias("overall_pass"),
    )


def enforce(report: DataFrame) -> dict:
    """Fetch the one-row report; raise QualityGateError when it fails."""
    row = report.first()
    values = row.asDict() if row is not None else {}
    if not values.get("overall_pass"):
        raise QualityGateError(values)
    return values


def quality_check_rows(report: DataFrame, min_rows: int = 100, threshold: float = 0.05) -> DataFrame:
    """The report as one (check, rule, result, status) row per check."""
    def status(ok, fail="FAIL"):
        return F.when(ok, F.lit("PASS")).otherwise(F.lit(fail))

    rows = [
        ("row_count", f"total_rows >= {min_rows}", F.col("total_rows"), status(F.col("row_count_ok"))),
        *[
            (f"null_pct_{c}", f"null fraction of {c} <= {threshold}", F.col(f"null_pct_{c}"),
             status(F.col(f"null_pct_{c}") <= F.lit(threshold)))
            for c in NULL_CHECKED
        ],
        ("duplicate_groups", "repeated (order_id, product_id) keys = 0 (warning only)",
         F.col("duplicate_groups"), status(F.col("duplicates_ok"), "WARN")),
        ("negative_sales", "lines with sales < 0 = 0", F.col("negative_sales"), status(F.col("sales_ok"))),
    ]
    structs = F.array(*[
        F.struct(F.lit(name).alias("check"), F.lit(rule).alias("rule"), value.cast("double").alias("result"), st.alias("status"))
        for name, rule, value, st in rows
    ])
    return report.select(F.inline(structs))


# Surrogate key, natural-key columns and null-checked columns of each table.
TABLE_KEYS = {
    "dim_customer": ("customer_sk", ("customer_id",), ("customer_sk", "customer_id")),
    "dim_product": ("product_sk", ("product_id",), ("product_sk", "product_id")),
    "dim_region": ("region_sk", ("region", "state"), ("region_sk", "region")),
    "dim_date": ("date_sk", ("full_date",), ("date_sk", "full_date")),
    "fact_sales": ("sale_sk", (), ("sale_sk", "order_id")),
    "agg_sales_summary": ("agg_sk", ("agg_date", "region", "category"), ("agg_sk", "agg_date", "region", "category")),
}
FOREIGN_KEYS = (("customer_sk", "dim_customer"), ("product_sk", "dim_product"), ("region_sk", "dim_region"), ("date_sk", "dim_date"))


def _repeated(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Number of key values (nulls equal) held by more than one row."""
    return df.groupBy(*cols).count().agg(F.count_if(F.col("count") > 1).cast("long").alias("v"))


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Null-key, duplicate-key and orphan-key violations of a warehouse build.

    Thirteen rows (table_name, check, violations, passed).  Each count is an
    aggregate, so only thirteen numbers ever leave the executors.
    """
    parts = []
    for name, (sk, natural, not_null) in TABLE_KEYS.items():
        df = tables[name]
        null_cond = None
        for c in not_null:
            cond = F.col(c).isNull()
            null_cond = cond if null_cond is None else (null_cond | cond)
        nulls = df.agg(F.count_if(null_cond).cast("long").alias("v"))
        parts.append(nulls.select(F.lit(name).alias("table_name"), F.lit("null_key").alias("check"), "v"))
        dup = _repeated(df, [sk])
        if natural:
            dup = dup.unionByName(_repeated(df, list(natural)))
        dup = dup.agg(F.sum("v").cast("long").alias("v"))
        parts.append(dup.select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check"), "v"))
    fact = tables["fact_sales"]
    orphans = None
    for fk, dim in FOREIGN_KEYS:
        keys = tables[dim].select(F.col(TABLE_KEYS[dim][0]).alias("_k"))
        values = fact.select(F.col(fk).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        missing = values.join(keys, "_k", "left_anti").agg(F.count(F.lit(1)).cast("long").alias("v"))
        orphans = missing if orphans is None else orphans.unionByName(missing)
    orphans = orphans.agg(F.sum("v").cast("long").alias("v"))
    parts.append(orphans.select(F.lit("fact_sales").alias("table_name"), F.lit("orphan_key").alias("check"), "v"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check", F.col("v").alias("violations"), (F.col("v") == 0).alias("passed"))


class ConstraintViolation(RuntimeError):
    """Raised when a build would publish tables that break their constraints."""

    def __init__(self, failures: list[dict]):
        self.failures = failures
        super().__init__(f"constraint audit failed: {failures}")


def enforce_constraints(audit: DataFrame) -> list[dict]:
    """Fetch the 13 audit rows; raise ConstraintViolation on any violation."""
    rows = [r.asDict() for r in audit.collect()]
    failures = [r for r in rows if not r["passed"]]
    if failures:
        raise ConstraintViolation(failures)
    return rows


def require_cell_keys(summary: DataFrame) -> DataFrame:
    """The summary, or ConstraintViolation if a cell lacks its date, region or category."""
    _, _, not_null = TABLE_KEYS["agg_sales_summary"]
    broken = summary.where(reduce(or_, [F.col(c).isNull() for c in not_null])).count()
    if broken:
        raise ConstraintViolation([{"table_name": "agg_sales_summary", "check": "null_key", "violations": broken, "passed": False}])
    return summary


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, as (table_name, row_count)."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
