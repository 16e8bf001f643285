"""The category pair of a first line: right for any order of lines, and found without sorting them."""

from salesmart.operators.dims import product_members
from salesmart.operators.history import product_versions

LINES = "row_id long, product_id string, order_date string, category string, sub_category string"


def plan_below_last_sort_aggregate(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().rsplit("SortAggregate", 1)[-1]


def lines(spark):
    rows = [(5, "P1", "2022-01-02", "B", "x"), (2, "P1", "2022-01-01", None, "y"), (3, "P1", "2022-01-01", "B", "x"),
            (9, "P2", "2022-01-01", "A", None), (4, "P2", "2022-01-03", "A", None), (1, None, "2022-01-01", "C", "z")]
    df = spark.createDataFrame(rows, LINES)
    return df.withColumn("order_date", df.order_date.cast("date"))


def test_product_takes_the_pair_of_its_first_line(spark):
    members = product_members(lines(spark))
    assert sorted(map(tuple, members.collect())) == [("P1", 2, None, "y"), ("P2", 4, "A", None)]
    assert "HashAggregate" in plan_below_last_sort_aggregate(members)


def test_history_reduces_lines_before_it_compares_them(spark):
    stored = spark.createDataFrame([("P1", "B", "x")], "product_id string, category string, sub_category string")
    versions = product_versions(stored, lines(spark))
    found = sorted((r.product_id, r.version_no, r.category, r.sub_category) for r in versions.collect())
    assert found == [("P1", 1, "B", "x"), ("P2", 1, "A", None)]
    assert "HashAggregate" in plan_below_last_sort_aggregate(versions)
