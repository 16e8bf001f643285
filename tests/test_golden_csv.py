"""An eight-line CSV whose every line pins one edge of the rules.

The order lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesmart.operators import analytics
from salesmart.plans import build as buildmod
from salesmart.sources.warehouse import Warehouse

GOLDEN = """Order ID,Order Date,Ship Date,Customer ID,Region,State,Category,Sub Category,Product ID,Sales,Quantity,Discount,Profit,Note
O1,2021-01-01,2021-01-03,C1,East,NY,Furniture,Chairs,P1,100,2,0.1,20,baseline
O1,2021-01-01,2021-01-03,C1,East,NY,Furniture,Tables,P2,300,1,0.2,-30,same order and cell
O1,2021-01-01,2021-01-03,C1,East,NY,Furniture,Chairs,P1,999,9,0,99,duplicate loses
O1,2021-01-01,2021-01-04,C1,East,NY,Technology,Phones,P3,32,1,,1,no discount; rounding tie
O2,2021-01-02,2021-01-04,C2,West,CA,Technology,Phones,P1,0,2.7,0,-5,zero sales; category conflict
O3,not-a-date,2021-01-04,C3,West,CA,Technology,Phones,P3,10,1,0,1,bad date
O4,2021-01-02,2021-01-04,C3,West,CA,Technology,Phones,P3,abc,1,0,1,bad sales
O5,2021-02-01,2021-02-01,C2,West,WA,Technology,Phones,P3,50,1,x,10,bad discount
"""
RUN = dt.datetime(2024, 1, 2, 3, 4, 5)


@pytest.fixture(scope="module")
def golden(tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    p = d / "orders.csv"
    p.write_text(GOLDEN)
    return str(p)


@pytest.fixture(scope="module")
def built(spark, golden, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    buildmod.init_warehouse(spark, wh)
    staged = buildmod.ingest_csv_to_warehouse(wh, golden, RUN)
    counts = buildmod.build_warehouse(wh, RUN)
    return wh, staged, counts


def test_tables(spark, built):
    wh, staged, counts = built
    assert staged.rows == 6
    assert counts == {"dim_customer": 2, "dim_product": 3, "dim_region": 3, "dim_date": 5,
                      "fact_sales": 5, "agg_sales_summary": 4}
    p1 = wh.read("dim_product").where("product_id = 'P1'").first()
    assert (p1.category, p1.sub_category, p1.product_sk) == ("Furniture", "Chairs", 1)
    margins = [r.profit_margin for r in wh.read("fact_sales").orderBy("sale_sk").collect()]
    assert margins == [0.2, -0.1, 0.0312, 0.0, 0.2]
    d = wh.read("dim_date").where(F.col("full_date") == dt.date(2021, 1, 3)).first()
    assert (d.date_sk, d.day_of_week, d.day_name, d.week_of_year, d.month, d.month_name, d.quarter, d.year,
            d.is_weekend) == (20210103, 6, "Sunday", 53, 1, "Jan", 1, 2021, True)


def test_summary(spark, built):
    wh, _, _ = built
    rows = sorted((str(r.agg_date), r.region, r.category, r.total_sales, r.total_profit, r.total_orders,
                   r.avg_discount, r.profit_margin) for r in wh.read("agg_sales_summary").collect())
    assert rows == [
        ("2021-01-01", "East", "Furniture", 400.0, -10.0, 1, 0.15, -0.025),
        ("2021-01-01", "East", "Technology", 32.0, 1.0, 1, 0.0, 0.0313),
        ("2021-01-02", "West", "Furniture", 0.0, -5.0, 1, 0.0, 0.0),
        ("2021-02-01", "West", "Technology", 50.0, 10.0, 1, 0.0, 0.2),
    ]


def test_bi_queries(spark, built):
    wh, _, _ = built
    fact = wh.read("fact_sales")
    top = [(r.customer_id, r.orders, r.total) for r in analytics.top_customers(fact, wh.read("dim_customer")).collect()]
    assert top == [("C1", 3, 432.0), ("C2", 2, 50.0)]
    k = analytics.kpi_totals(fact).first()
    assert (k.total_revenue, k.total_profit, k.avg_discount, k.total_orders) == (482.0, -4.0, 0.06, 3)
    cells = wh.read("agg_sales_summary").agg(F.sum("total_orders")).first()[0]
    assert cells == 4
