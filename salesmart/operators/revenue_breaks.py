"""Lasting changes in the level of weekly revenue."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.rounding import half_up_double, money, money_sum
from salesmart.operators.summary import cell_lines

STRETCHES = "region string, category string, stretch_no int, first_week date, last_week date, weeks int, mean_revenue double, change double"


def best_cuts(values: np.ndarray, shortest: int = 4, penalty: float = 3.0) -> list[int]:
    """Where to cut a series so that squared distances from each stretch's mean, plus a price per cut, are least.

    The price is ``penalty`` times the noise between neighbours times the logarithm of the
    length.  Among equally good splits the one with fewest, then earliest cuts is taken.
    Works backwards: the best split of the values from i on, for every i.
    """
    n = len(values)
    if n < 2 * shortest:
        return []
    x = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (x, x * x))
    price = penalty * np.mean(np.diff(x) ** 2) / 2 * np.log(n)
    equal = 1e-9 * squares[-1]
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -price
    for i in range(n - shortest, -1, -1):
        ends = np.arange(i + shortest, n + 1)
        own = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = own + price + cost[ends]
        near = ends[total <= total.min() + equal]
        number = cuts[near] + (near < n)
        best = near[np.argmin(number)]  # the earliest of those with fewest cuts
        cost[i], cuts[i], following[i] = total[best - i - shortest], number.min(), best
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


def _stretches(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("week")
    values = series["revenue"].to_numpy(float)
    cuts = [0, *best_cuts(values), len(values)]
    rows, before = [], None
    for no, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), 1):
        mean = float(values[lo:hi].mean())
        weeks = series["week"].iloc
        rows.append((series["region"].iloc[0], series["category"].iloc[0], no, weeks[lo], weeks[hi - 1], hi - lo, mean, mean / before - 1 if before else None))
        before = mean
    return pd.DataFrame(rows, columns=[c.split()[0] for c in STRETCHES.split(", ")])


def revenue_breaks(fact: DataFrame, dim_region: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each region and category's weekly revenue, cut into stretches of a lasting level.

    Facts are summed to weeks (from Monday) first, so a series has one value per week of
    history however many facts there are.  Weeks without facts are skipped, and facts with
    a null region or product key are left out.
    """
    weeks = cell_lines(fact, dim_region, dim_product).groupBy("region", "category", F.trunc("agg_date", "week").alias("week"))
    series = weeks.agg(half_up_double(money_sum(money("sales"))).alias("revenue"))
    return series.groupBy("region", "category").applyInPandas(_stretches, STRETCHES)
