"""Reports from sketches, product sets, histories and breaks against exact or plain computations."""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations
from math import log, prod, sqrt

import numpy as np
import pandas as pd
import pytest

from salesmart.operators.revenue_breaks import best_cuts
from salesmart.plans import jobs
from salesmart.plans import sql_checks as sq
from tests.conftest import data_root, duck_for


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def keyed(df: pd.DataFrame, keys: list[str]) -> dict:
    plain = df.astype(object).where(df.notna(), None)
    rows = {tuple(r[k] for k in keys): r for r in plain.to_dict("records")}
    assert len(rows) == len(df)
    return rows


def test_order_count_rollups(spark, folder):
    keys = ["period", "all_regions", "region", "all_categories", "category"]
    got = keyed(jobs.order_count_rollups(spark, folder).toPandas(), keys)
    exact = keyed(duck_for(folder).execute(sq.ORDER_COUNT_ROLLUPS).df(), keys)
    assert set(got) == set(exact) and all(got[k]["lines"] == exact[k]["lines"] for k in exact)
    off = np.array([abs(got[k]["orders"] - exact[k]["orders"]) / max(1, exact[k]["orders"]) for k in exact])
    assert off.max() <= 0.1 and (off <= 0.05).mean() >= 0.95


def test_customer_overlap(spark, folder):
    keys = ["kind", "group_a", "group_b"]
    got = keyed(jobs.customer_overlap(spark, folder).toPandas(), keys)
    exact = keyed(duck_for(folder).execute(sq.CUSTOMER_OVERLAP).df(), keys)
    assert set(got) == set(exact)
    for k, e in exact.items():
        either = e["customers_a"] + e["customers_b"] - e["common"]
        assert abs(got[k]["common"] - e["common"]) <= 0.03 * either
        assert all(abs(got[k][c] - e[c]) <= 0.05 * e[c] for c in ("customers_a", "customers_b"))


def test_frequent_product_sets(spark, folder):
    baskets = duck_for(folder).execute(sq.BASKETS).df().groupby("order_id")["product_id"].apply(sorted)
    alone = Counter(p for b in baskets for p in b)
    sets = Counter(s for b in baskets for k in range(3, len(b) + 1) for s in combinations(b, k))
    expected = {s: n for s, n in sets.items() if n >= 3}
    got = {tuple(r.products): r for r in jobs.frequent_product_sets(spark, folder).collect()}
    assert expected and {s: r.orders for s, r in got.items()} == expected
    for s, r in got.items():
        assert r["size"] == len(s)
        assert r.lift == pytest.approx(r.orders / len(baskets) / prod(alone[p] / len(baskets) for p in s))


def plain_cuts(values, shortest=4) -> tuple:
    """The best split found by trying every one."""
    n = len(values)
    if n < 2 * shortest:
        return ()
    price = 3 * np.mean(np.diff(values) ** 2) / 2 * log(n)
    splits = [c for k in range(n // shortest) for c in combinations(range(shortest, n - shortest + 1), k)
              if all(b - a >= shortest for a, b in zip(c, c[1:]))]
    cost = lambda c: sum(np.var(values[a:b]) * (b - a) for a, b in zip((0, *c), (*c, n))) + price * len(c)
    least = min(map(cost, splits))
    return min((c for c in splits if cost(c) <= least + 1e-9 * max(1, np.var(values) * n)), key=lambda c: (len(c), c))


def test_best_cuts_match_every_split():
    draw = np.random.default_rng(9)
    for n in [*range(1, 19)] * 4:
        steps = np.repeat(draw.integers(0, 4, n), draw.integers(1, 7, n))[:n] * 10.0
        for values in (steps, steps + draw.normal(size=n)):
            assert tuple(best_cuts(values)) == plain_cuts(values)
    assert best_cuts(np.full(100, 7.0)) == []
    planted = np.concatenate((draw.normal(100, 5, 60), draw.normal(150, 5, 40), draw.normal(90, 5, 50)))
    assert best_cuts(planted) == [60, 100]


def test_revenue_breaks(spark, folder):
    weekly = duck_for(folder).execute(sq.WEEKLY_REVENUE).df()
    got = jobs.revenue_breaks(spark, folder).toPandas().sort_values("stretch_no")
    found = {k: g for k, g in got.groupby(["region", "category"], dropna=False)}
    series = {k: g for k, g in weekly.groupby(["region", "category"], dropna=False)}
    assert {str(k) for k in found} == {str(k) for k in series}
    for (region, category), g in series.items():
        own = next(f for k, f in found.items() if str(k) == str((region, category)))
        values, before = g["revenue"].to_numpy(), None
        cuts = [0, *best_cuts(values), len(values)]
        assert own["weeks"].tolist() == np.diff(cuts).tolist()
        for row, lo, hi in zip(own.itertuples(), cuts, cuts[1:]):
            weeks = pd.to_datetime(g["week"]).dt.date.tolist()
            assert (row.first_week, row.last_week) == (weeks[lo], weeks[hi - 1])
            assert row.mean_revenue == pytest.approx(values[lo:hi].mean())
            assert pd.isna(row.change) if not before else row.change == pytest.approx(row.mean_revenue / before - 1)
            before = row.mean_revenue


def test_product_history(spark, folder):
    none = lambda v: None if pd.isna(v) else v
    lines = jobs.clean_sales_lines_job(spark, folder).where("product_id IS NOT NULL").toPandas().sort_values("row_id")
    stored = {r.product_id: (r.category, r.sub_category) for r in jobs.read_table(spark, folder, "stored_dim_product").collect()}
    days: dict = {p: {} for p in stored}
    for r in lines.itertuples():
        days.setdefault(r.product_id, {}).setdefault(r.order_date, (none(r.category), none(r.sub_category)))
    expected = set()
    sold = lines.groupby(["product_id", "order_date"])["sales"].agg(["size", "sum"]).to_dict("index")
    for product, own in days.items():
        dates = sorted(own)
        versions = [[stored[product], None]] if product in stored else [[own[dates[0]], dates[0]]]
        for day, following in zip(dates, dates[1:]):
            if own[day] != versions[-1][0] and own[day] == own[following]:
                versions.append([own[day], day])
        for no, (pair, since) in enumerate(versions, 1):
            until = versions[no][1] if no < len(versions) else None
            inside = [sold[product, d] for d in dates if (since is None or d >= since) and (until is None or d < until)]
            expected.add((product, no, *pair, since, until and until - pd.Timedelta(days=1), sum(int(x["size"]) for x in inside), round(sum(x["sum"] for x in inside), 1)))
    got = jobs.product_history_load(spark, folder)
    assert got.columns == ["product_id", "version_no", "category", "sub_category", "valid_from", "valid_to", "lines", "revenue"]
    rows = {(*r[:7], round(r.revenue, 1)) for r in got.collect()}
    assert {r[:7] for r in rows} == {r[:7] for r in expected}
    revenue = {r[:2]: r[7] for r in expected}
    assert all(abs(r[7] - revenue[r[:2]]) < 0.11 for r in rows)


def test_history_follows_changes_there_and_back(spark):
    from salesmart.operators.history import lines_by_version, product_versions

    # Made-up lines of one product: A, a slip to B, then B for good, back to A, and a last single C.
    pairs = ["A", "B", "A", "B", "B", None, "B", "A", "A", "C"]
    clean = spark.createDataFrame([("P", f"2022-01-{d:02}", d, c, "s") for d, c in enumerate(pairs, 1)] + [(None, "2022-01-01", 99, "A", "s")],
                                  "product_id string, order_date string, row_id long, category string, sub_category string")
    clean = clean.withColumn("order_date", clean.order_date.cast("date"))
    stored = spark.createDataFrame([("Q", None, "s")], "product_id string, category string, sub_category string")
    versions = product_versions(stored, clean)
    got = [(r.product_id, r.version_no, r.category, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day) for r in versions.orderBy("product_id", "version_no").collect()]
    assert got == [("P", 1, "A", 1, 3), ("P", 2, "B", 4, 7), ("P", 3, "A", 8, None), ("Q", 1, None, None, None)]
    from pyspark.sql import functions as F

    keyed_lines = lines_by_version(clean, versions.withColumn("product_version_sk", F.when(F.col("product_id") == "P", F.col("version_no"))))
    assert [r.product_version_sk for r in keyed_lines.orderBy("row_id").collect()] == [1, 1, 1, 2, 2, 2, 2, 3, 3, 3, None]


def test_delivery_drift(spark, folder):
    from salesmart.sources import feed as feedmod

    feed = jobs.open_feed(spark, folder)
    lines = feedmod.clean_typed_lines(feedmod.typed_lines(feed)).select("delivery_id", "sales", "quantity", "discount", "profit").toPandas()
    sent = feed.manifest.dropDuplicates(["delivery_id"]).toPandas().sort_values(["delivered_at", "delivery_id"])
    own, expected = {d: g for d, g in lines.groupby("delivery_id")}, {}
    for _, g in sent[sent.delivery_id.isin(own)].groupby("sender"):
        ids = g["delivery_id"].tolist()
        for i in range(1, len(ids)):
            past = pd.concat([own[d] for d in ids[max(0, i - 10):i]])
            for m in ("sales", "quantity", "discount", "profit"):
                a, b = np.sort(own[ids[i]][m].dropna().to_numpy(float)), np.sort(past[m].dropna().to_numpy(float))
                values = np.concatenate((a, b))
                off = np.abs(np.searchsorted(a, values, "right") / max(1, len(a)) - np.searchsorted(b, values, "right") / max(1, len(b)))
                expected[ids[i], m] = (len(a), len(b), off.max() if len(a) and len(b) else None)
    got = {(r.delivery_id, r.measure): r for r in jobs.delivery_drift(spark, folder).collect()}
    assert set(got) == set(expected) and got
    errors = []
    for k, (n, m, distance) in expected.items():
        r = got[k]
        assert (r.lines, r.baseline_lines) == (n, m)
        assert (r.distance is None) == (distance is None)
        if distance is not None:
            errors.append(abs(r.distance - distance))
        assert r.drifted == (distance is not None and r.distance > 0.05 and r.distance > 2 * sqrt(1 / n + 1 / m))
    assert max(errors) <= 0.02 and np.mean(np.array(errors) <= 0.01) >= 0.95


def test_planted_price_shift_is_reported(spark):
    import datetime as dt

    from salesmart.operators.sketches import delivery_drift

    # Made-up deliveries of one sender; the last but one has prices a fifth higher.
    draw = np.random.default_rng(3)
    rows = [(d, float(draw.normal(100, 20)) * (1.2 if d == 220 else 1), 1, 0.0, 1.0) for d in range(200, 222) for _ in range(400)]
    lines = spark.createDataFrame(rows, "delivery_id long, sales double, quantity int, discount double, profit double")
    manifest = spark.createDataFrame([(d, "s", dt.datetime(2022, 1, 1) + dt.timedelta(days=d)) for d in range(200, 222)], "delivery_id long, sender string, delivered_at timestamp_ntz")
    got = delivery_drift(lines, manifest).collect()
    assert len(got) == 21 * 4
    assert [(r.delivery_id, r.measure) for r in got if r.drifted] == [(220, "sales")]
