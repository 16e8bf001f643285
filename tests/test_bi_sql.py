"""The registered views answer SQL with the rows that the report functions see."""

from __future__ import annotations

import pytest

from salesmart.plans import jobs


def test_views_hold_the_published_tables(spark, sf001):
    wh = jobs.warehouse_for(spark, sf001, "fresh")
    assert "fact_sales" in wh.register_views()
    revenue, = spark.sql("SELECT sum(sales) FROM fact_sales").first()
    cells, = spark.sql("SELECT sum(total_sales) FROM agg_sales_summary").first()
    assert revenue == pytest.approx(cells)
