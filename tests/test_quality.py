"""Quality gate and constraint audit on small tables built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators.quality import (
    QualityGateError, constraint_audit, enforce, quality_check_rows, quality_report,
)
from salesmart.schemas import (
    AGG_SALES_SUMMARY, DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIM_REGION, FACT_SALES, STG_SALES,
)

D = dt.date(2021, 1, 1)


def lines(spark, n, null_sales=0, null_customer=0, negative=0, same_key=0):
    # Staged lines made up for the test, with chosen counts of nulls, negatives and repeats.
    rows = []
    for i in range(n):
        rows.append((i + 1, f"O{i}", D, D, None if i < null_customer else f"C{i}", "East", "NY", "Cat", "Sub",
                     "P" if i < same_key else f"P{i}", None if i < null_sales else (-1.0 if i < negative else 1.0),
                     1, 0.0, 1.0, None))
    if same_key:
        rows = [r[:1] + ("OK",) + r[2:] if i < same_key else r for i, r in enumerate(rows)]
    return spark.createDataFrame(rows, STG_SALES)


def report(df, **kw):
    return quality_report(df, **kw).first().asDict()


def test_row_count_boundary(spark):
    assert not report(lines(spark, 99))["row_count_ok"]
    assert report(lines(spark, 100))["row_count_ok"]


def test_null_fraction_boundary(spark):
    five = report(lines(spark, 100, null_sales=5))
    assert five["null_pct_sales"] == 0.05 and five["overall_pass"]
    six = report(lines(spark, 100, null_sales=6))
    assert six["null_pct_sales"] == 0.06 and not six["overall_pass"]
    cust = report(lines(spark, 100, null_customer=6))
    assert not cust["overall_pass"]


def test_empty_table(spark):
    r = report(spark.createDataFrame([], STG_SALES))
    assert r["total_rows"] == 0 and not r["row_count_ok"] and r["null_pct_sales"] == 0.0
    assert not r["overall_pass"]
    with pytest.raises(QualityGateError) as err:
        enforce(quality_report(spark.createDataFrame([], STG_SALES)))
    assert err.value.report["total_rows"] == 0


def test_one_key_three_times_is_one_group_and_only_warns(spark):
    r = report(lines(spark, 120, same_key=3))
    assert r["duplicate_groups"] == 1 and not r["duplicates_ok"] and r["overall_pass"]


def test_negative_sales_blocks(spark):
    r = report(lines(spark, 120, negative=1))
    assert r["negative_sales"] == 1 and not r["sales_ok"] and not r["overall_pass"]


def test_check_rows(spark):
    rows = {r.check: (r.result, r.status) for r in quality_check_rows(quality_report(lines(spark, 120, same_key=2))).collect()}
    assert len(rows) == 7
    assert rows["row_count"] == (120.0, "PASS")
    assert rows["duplicate_groups"] == (1.0, "WARN")
    assert rows["negative_sales"] == (0.0, "PASS")


def _tables(spark, fact_customer_sk=1):
    # A tiny warehouse made up for the test, with one orphan key and one repeated region pair.
    ts = dt.datetime(2024, 1, 1)
    return {
        "dim_customer": spark.createDataFrame([(1, "C1", ts), (2, "C2", ts)], DIM_CUSTOMER),
        "dim_product": spark.createDataFrame([(1, "P1", "A", "a", ts)], DIM_PRODUCT),
        "dim_region": spark.createDataFrame([(1, "East", None), (2, "East", None)], DIM_REGION),
        "dim_date": spark.createDataFrame([(20210101, D, 4, "Friday", 53, 1, "Jan", 1, 2021, False)], DIM_DATE),
        "fact_sales": spark.createDataFrame(
            [(1, "O1", fact_customer_sk, 1, 1, 20210101, D, D, 1.0, 1, 0.0, 1.0, 1.0, 1, 2021, ts),
             (2, "O2", None, 1, None, None, D, D, 1.0, 1, 0.0, 1.0, 1.0, 1, 2021, ts)], FACT_SALES),
        "agg_sales_summary": spark.createDataFrame(
            [(1, D, "East", "A", 1.0, 1.0, 1, 0.0, 1.0, ts)], AGG_SALES_SUMMARY),
    }


def test_constraint_audit(spark):
    audit = {(r.table_name, r.check): r.violations for r in constraint_audit(_tables(spark, 9)).collect()}
    assert len(audit) == 13
    assert audit[("fact_sales", "orphan_key")] == 1
    # Two (East, null) rows are one duplicated pair when nulls match.
    assert audit[("dim_region", "duplicate_key")] == 1
    assert sum(audit.values()) == 2
