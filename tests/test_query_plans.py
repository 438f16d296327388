"""Test the query plan properties that jobs need to scale to large tables."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from bunkhouse.analytics import maintenance, money
from bunkhouse.operators.merge import apply_changes, upsert_changes
from bunkhouse.plans import star
from bunkhouse.reports import store
from bunkhouse.sources.deliveries import stage_archived_deliveries
from bunkhouse.sources.scratch import materialize
from bunkhouse.sources.tables import open_tables


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def test_scan_pushes_down_run_date_filter_and_prunes_columns(spark, small_dir):
    plan = explain_plan(store.report_current_occupancy(spark, small_dir), "formatted")
    assert (
        "LessThanOrEqual(assigned_from,2026-06-01), GreaterThanOrEqual(assigned_to,2026-06-01)"
        in plan
    )
    assert "struct<room_id:bigint,assigned_from:date,assigned_to:date>" in plan


def test_delivery_scan_prunes_staged_archive_partitions(spark, small_dir):
    delivery = stage_archived_deliveries(open_tables(spark, small_dir))[0]
    maintenance_df = delivery.lines["maintenance"]
    assert re.search(
        f"PartitionFilters: .*{delivery.load_date}.*maintenance",
        explain_plan(maintenance_df, "formatted"),
    )
    assert not any(small_dir in path for path in maintenance_df.inputFiles())


def test_upsert_skips_aggregation_when_source_keys_are_unique(scattered, small_dir):
    payments_df = open_tables(scattered, small_dir)["payments"]
    assert "Aggregate" not in explain_plan(
        upsert_changes(
            payments_df,
            payments_df.drop("payment_id"),
            ["payment_code"],
            may_repeat=False,
        )
    )


def test_room_month_grid_is_exploded_after_last_shuffle(scattered, small_dir):
    tables = open_tables(scattered, small_dir)
    rooms_df = tables["rooms"].selectExpr(
        "*", "dormitory_id AS dormitory_key", "room_id AS room_key"
    )
    plan_after_explode, _ = explain_plan(
        star.build_occupancy_fact(tables, rooms_df)
    ).split("Generate explode")
    assert not re.search("Exchange|Join", plan_after_explode)


def test_small_change_set_is_applied_without_shuffling_target(spark, small_dir):
    payments_df = open_tables(spark, small_dir)["payments"]
    changes_df = materialize(
        upsert_changes(
            payments_df, payments_df.replace("Pending", "Paid"), ["payment_code"]
        ),
        "changes",
    )
    assert "hashpartitioning" not in explain_plan(
        apply_changes(payments_df, changes_df, ["payment_id"])
    )
