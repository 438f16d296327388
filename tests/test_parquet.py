"""Test partitioned Parquet writes."""

import pytest

from bunkhouse.sources.parquet import MAX_OPEN_FILES, MAX_OPEN_FILES_SETTING
from bunkhouse.sources.releases import Area
from tests.tables import to_sorted_tuples
from tests.work import counted_work


@pytest.mark.parametrize("parts", [7, MAX_OPEN_FILES + 8])
def test_write_skips_presort_for_few_or_many_partitions(spark, tmp_path, parts):
    df = spark.range(0, 1000, 1, 1).selectExpr("id", f"int(id % {parts}) AS part")
    with counted_work(spark) as metrics:
        path = Area(spark, str(tmp_path)).write("numbers", df, "part")
    assert metrics["buffered"] == 0
    assert to_sorted_tuples(spark.read.parquet(path)) == to_sorted_tuples(df)
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None
