"""Which deliveries corrected re-sends replace.  The file names below are made up for the test."""

from __future__ import annotations

import datetime as dt

from salesmart.plans.restate import changed_cells, withdrawn_deliveries
from salesmart.schemas import REQUIRED_COLUMNS


def test_latest_correction_replaces_all_other_sends(spark):
    header, day = ",".join(REQUIRED_COLUMNS), lambda d: dt.datetime(2022, 1, d)
    rows = [
        (1, "a.csv", day(1), header), (2, "a_v2.csv", day(2), header), (3, "a_v2.csv", day(3), header),
        (4, "a.csv", day(4), header),  # sent again after its correction
        (5, "b.csv", day(1), header), (6, "b_v2.csv", day(2), "order_id"),  # the correction lacks columns
        (7, "c_v2.csv", day(1), header), (3, "a_v2.csv", day(3), header),
    ]
    manifest = spark.createDataFrame(rows, "delivery_id long, file_name string, delivered_at timestamp_ntz, header string")
    got = {(r.delivery_id, r.replaced_by) for r in withdrawn_deliveries(manifest).collect()}
    assert got == {(1, 3), (2, 3), (4, 3)}


def test_changed_cells_lists_differences_and_one_sided_cells(spark):
    schema = ("agg_date date, region string, category string, total_sales double, total_profit double, "
              "total_orders long, avg_discount double, profit_margin double")
    cell = lambda category, sales: (dt.date(2022, 1, 1), "East", category, sales, 1.0, 1, 0.0, 0.1)
    old = spark.createDataFrame([cell("same", 1.0), cell("moved", 2.0), cell("gone", 3.0)], schema)
    new = spark.createDataFrame([cell("same", 1.0), cell("moved", 2.5), cell("come", 4.0)], schema)
    got = {(r.category, r.old_total_sales, r.new_total_sales) for r in changed_cells(old, new).collect()}
    assert got == {("moved", 2.0, 2.5), ("gone", 3.0, None), ("come", None, 4.0)}
