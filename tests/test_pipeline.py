"""Daily-load behaviour: reruns, restarts, failed gates, second snapshots."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from salesmart.plans import build as buildmod
from salesmart.plans import jobs
from salesmart.schemas import PUBLISHED_TABLES
from salesmart.sources.feed import Feed
from salesmart.sources.warehouse import Warehouse

AUDIT = {"created_at", "loaded_at", "refreshed_at", "ingested_at"}


def snapshot_rows(wh, names=PUBLISHED_TABLES):
    out = {}
    for n in names:
        df = wh.read(n)
        cols = [c for c in df.columns if c not in AUDIT]
        out[n] = sorted(tuple(r) for r in df.select(*cols).collect())
    return out


def daily_wh(spark, tmp_path, folder, name="wh"):
    wh = Warehouse(spark, str(tmp_path / name))
    buildmod.init_warehouse(spark, wh, stored=jobs.stored_tables(spark, folder))
    return wh


MANIFEST = "delivery_id long, file_name string, sender string, business_date date, delivered_at timestamp_ntz, header string, declared_lines long"
LINE = ("delivery_id long, line_no long, order_id string, order_date string, ship_date string, customer_id string, "
        "region string, state string, product_id string, category string, sub_category string, sales string, "
        "quantity string, discount string, profit string")
HEADER = "Order ID,Order Date,Ship Date,Customer ID,Region,State,Product ID,Category,Sub Category,Sales,Quantity,Discount,Profit"


def tiny_feed(spark, rows, delivery=1):
    # Order lines made up for the test.
    manifest = spark.createDataFrame(
        [(delivery, f"landing/t/orders_{delivery}.csv", "t", dt.date(2022, 1, delivery),
          dt.datetime(2022, 1, delivery, 3), HEADER, len(rows))], MANIFEST)
    lines = spark.createDataFrame([(delivery, i + 1, *r) for i, r in enumerate(rows)], LINE)
    return Feed(lines, manifest)


def row(order, product, category, customer="C1", region="East", state=None, sales="10.00"):
    return (order, "2022-01-01", "2022-01-02", customer, region, state, product, category, "Sub", sales, "1", "0", "1.0000")


def test_summary_upsert_keeps_every_stored_cell(spark, sf0001, tmp_path):
    wh = daily_wh(spark, tmp_path, sf0001)
    stored = {(r.agg_date, r.region, r.category): r for r in wh.read("agg_sales_summary").collect()}
    incoming = jobs.daily_sales_summary(spark, sf0001)
    new_cells = {(r.agg_date, r.region, r.category): r for r in incoming.collect()}
    run = dt.datetime(2025, 1, 1)
    buildmod.upsert_summary(wh, incoming, run)
    merged = {(r.agg_date, r.region, r.category): r for r in wh.read("agg_sales_summary").collect()}
    assert set(stored) | set(new_cells) == set(merged)
    top = max(r.agg_sk for r in stored.values())
    for cell, r in merged.items():
        if cell in stored and cell in new_cells:
            assert r.agg_sk == stored[cell].agg_sk and r.total_sales == new_cells[cell].total_sales
        elif cell in stored:
            assert r == stored[cell]
        else:
            assert r.agg_sk > top and r.refreshed_at == run
    keys = {cell: r.agg_sk for cell, r in merged.items()}
    buildmod.upsert_summary(wh, incoming, run)
    again = {(r.agg_date, r.region, r.category): r.agg_sk for r in wh.read("agg_sales_summary").collect()}
    assert again == keys
