"""What tells a changed input from one already read."""

from __future__ import annotations

from salesmart.session import path_stamp


def test_stamp_changes_with_the_files(spark, tmp_path):
    folder = f"{tmp_path}/table.parquet"
    assert path_stamp(spark, folder) is None
    spark.range(3).write.parquet(folder)
    first = path_stamp(spark, folder)
    assert first == path_stamp(spark, f"file:{folder}") and sum(size for _, size, _ in first) > 0
    spark.range(3).write.mode("overwrite").parquet(folder)
    assert path_stamp(spark, folder) != first
