"""Totals of amounts on both sides of what an exact sum can hold."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions.rounding import round_half_even_binary
from salesmart.operators import analytics
from salesmart.operators.summary import summary_cells

LARGEST = 9e23  # the next power of ten no longer fits


@pytest.mark.parametrize("amounts,total", [
    ([0.1, 0.2, None], 0.3), ([LARGEST, 1.0], LARGEST), ([1e24, 1.0], 1e24), ([1e25, 1.0], 1e25),
    ([1e25, -1e25, 2.5], 2.5), ([-1e25, 1.0], -1e25), ([math.inf, 1.0], math.inf), ([None], None),
])
def test_no_amount_vanishes(spark, amounts, total):
    day = dt.date(2022, 1, 1)
    fact = spark.createDataFrame(
        [(f"O{i}", day, 1, 1, a, a, 0.5) for i, a in enumerate(amounts)] + [("O9", day, 2, 1, 7.0, 7.0, 0.5)],
        "order_id string, order_date date, product_sk long, region_sk long, sales double, profit double, discount double")
    product = spark.createDataFrame([(1, "A", "S1"), (2, "B", "S2")], "product_sk long, category string, sub_category string")
    region = spark.createDataFrame([(1, "East")], "region_sk long, region string")
    cells = {r.category: r for r in summary_cells(fact, region, product).collect()}
    assert cells["A"].total_sales == total and cells["B"].total_sales == 7.0 and cells["A"].avg_discount == 0.5
    if total is not None and math.isfinite(total):
        assert cells["A"].profit_margin == 1.0
    ranked = [r.sub_category for r in analytics.top_subcategories(fact, product).collect()]
    assert ranked == (["S1", "S2"] if (total or 0) > 7 else ["S2", "S1"])


def test_margins_round_alike_near_ties_and_elsewhere(spark):
    values = [0.00005, 0.00015, 0.12345, -0.12345, 0.123449999, -0.00001, -0.0, 1 / 3, 2.5e5 + 1e-4 / 2, 1e12 + 0.3, 1e300]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", round_half_even_binary(F.col("v")).alias("r"))
    for v, r in df.collect():
        right = float(Decimal(repr(v)).quantize(Decimal("0.0001"), ROUND_HALF_EVEN)) if abs(v) < 1e20 else v
        assert repr(r) == repr(right + 0.0), v
