"""Test that loads and refreshes avoid unnecessary processing of their largest tables."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from bunkhouse.functions import numbers
from bunkhouse.model.spec import Field, ForeignKey, TableSpec
from bunkhouse.operators.rows import create_small_dataframe
from bunkhouse.plans.batch import Batch, BatchRejectedError, Violation
from bunkhouse.plans.store_load import load_delivery
from bunkhouse.sources.deliveries import ROW_TYPES, Delivery
from bunkhouse.sources.releases import Area
from bunkhouse.sources.tables import open_tables
from tests.rows import student
from tests.tables import to_sorted_tuples, write_tables


def test_delivery_rejected_for_duplicate_students_does_not_read_events(spark, tmp_path):
    load_date = date(2026, 6, 8)
    duplicate_students = [
        student(7) | {"load_date": load_date, "row_type": "student"}
    ] * 2
    tables = open_tables(spark, write_tables(tmp_path, master_feed=duplicate_students))
    lines = {row_type: tables.lines(row_type) for row_type in ROW_TYPES}
    fail_on_read_df = spark.range(1).select(
        raise_error("read").cast("string").alias("payment_code")
    )
    lines["assignment"] = lines["assignment"].unionByName(
        fail_on_read_df, allowMissingColumns=True
    )
    load = load_delivery(
        Area(spark, str(tmp_path / "site")), Delivery(load_date, lines)
    )
    assert load.note["violations"] == [
        {"table": "students", "kind": "repeat", "column": "student_code", "count": 1}
    ]


@pytest.mark.parametrize(
    ("value", "has_dictionary"), [("id % 3", False), ("string(id % 3)", True)]
)
def test_partitioned_tables_use_dictionary_encoding_only_with_string_columns(
    spark, tmp_path, value, has_dictionary
):
    df = spark.range(0, 1000, 1, 1).selectExpr(
        f"{value} AS value", "int(id % 2) AS part"
    )
    path = Area(spark, str(tmp_path)).write("values", df, "part")
    chunks = (
        pq.read_metadata(file).row_group(0).column(0)
        for file in tmp_path.rglob("*.parquet")
    )
    assert {chunk.has_dictionary_page for chunk in chunks} == {has_dictionary}
    assert to_sorted_tuples(spark.read.parquet(path)) == to_sorted_tuples(df)


def test_monthly_table_counts_each_missing_parent_key_once(spark, tmp_path):
    months_spec = TableSpec("months", (Field("date_key", "int"),), "date_key")
    rooms_spec = TableSpec("rooms", (Field("room_key", "bigint"),), "room_key")
    foreign_keys = (
        ForeignKey("date_key", months_spec),
        ForeignKey("room_key", rooms_spec),
    )
    grid_spec = TableSpec(
        "grid",
        months_spec.fields + rooms_spec.fields,
        foreign_keys=foreign_keys,
        monthly="date_key",
    )
    grid_rows = [(month, room) for month in (20260101, 20260201) for room in (1, 2, 3)]
    batch = Batch(Area(spark, str(tmp_path)))
    for spec, rows in (
        (months_spec, [(20260101,)]),
        (rooms_spec, [(1,)]),
        (grid_spec, grid_rows),
    ):
        batch.replace(spec, create_small_dataframe(spark, rows, spec.schema))
    with pytest.raises(BatchRejectedError) as exc_info:
        batch.publish()
    missing_key_counts = {"date_key": 1, "room_key": 2}
    assert exc_info.value.violations == [
        Violation("grid", "parent", *item) for item in missing_key_counts.items()
    ]


def test_money_summed_in_cents_is_exact(spark):
    amounts_by_key = {
        1: ["9999999999.99", "9999999999.99", "0.01"],
        2: ["0.00", None],
        3: [None],
        4: ["-0.29", "0.07"],
    }
    rows = [
        (key, amount and Decimal(amount))
        for key, amounts in amounts_by_key.items()
        for amount in amounts
    ]
    grouped = create_small_dataframe(
        spark, rows, "key int, amount decimal(12,2)"
    ).groupBy("key")
    assert to_sorted_tuples(
        grouped.agg(numbers.sum_money("amount"))
    ) == to_sorted_tuples(grouped.agg(F.sum("amount")))
