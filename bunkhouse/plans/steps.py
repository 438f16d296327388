"""Separate scheduler steps for the store load and the eight table builds. They share only a site's persisted tables."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from bunkhouse.model.spec import TableSpec
from bunkhouse.model.store import OPENING_DATE
from bunkhouse.model.warehouse import DIMENSIONS, WAREHOUSE
from bunkhouse.operators.rows import create_small_dataframe, union_by_name
from bunkhouse.plans.refresh import Refresh, refreshed_on
from bunkhouse.plans.site import Site
from bunkhouse.plans.store_load import get_last_accepted_load, load_date_of
from bunkhouse.reports.metastore import follow_refresh
from bunkhouse.sources.deliveries import Delivery, stage_archived_deliveries
from bunkhouse.sources.releases import Release
from bunkhouse.sources.scratch import scratch_folder
from bunkhouse.sources.tables import Tables, open_tables

# In dependency order: dimensions must be built before the tables that reference them.
TABLE_BUILDERS: dict[str, Callable[[Refresh], None]] = {
    "dim_date": Refresh.add_dates,
    "dim_dormitory": Refresh.overwrite_dormitories,
    "dim_room": Refresh.version_rooms,
    "dim_staff": Refresh.overwrite_staff,
    "dim_feature": Refresh.add_features,
    "fact_occupancy": lambda refresh: refresh.rebuild_occupancy(refresh.room_keys()),
    "fact_maintenance": lambda refresh: refresh.rebuild_maintenance(
        refresh.room_keys()
    ),
    "bridge_room_feature": Refresh.rebuild_bridge,
}
CHANGE_METRICS = ("added", "changed", "removed", "row_count")
MONTHS = range(1, 13)

# The warehouse releases before and after each refresh, keyed by round number.
RefreshReleases = Mapping[int, tuple[Release, Release]]


def load_step(spark: SparkSession, output_dir: str, delivery: Delivery) -> None:
    """Load a delivery into a site's store, unless it has already been accepted or rejected."""
    Site(spark, output_dir).run([delivery], refresh=False)


def build_step(
    spark: SparkSession, output_dir: str, table: str, run_date: date | None = None
) -> Release:
    """Build one warehouse table from a site's published tables. ``run_date`` defaults to today.

    A rule violation raises :class:`~bunkhouse.plans.batch.BatchRejectedError` and leaves the table unchanged. The step
    that completes all eight builds, in order and from the same store release, counts as a refresh and updates the
    persistent views.
    """
    site = Site(spark, output_dir)
    store_release = site.store.latest()
    refresh = Refresh(
        Tables.of_releases(spark, store_release),
        site.warehouse,
        run_date or date.today(),
    )
    TABLE_BUILDERS[table](refresh)

    base_metadata = refresh.batch.base.note
    step_index = list(TABLE_BUILDERS).index(table)
    steps_done = (
        base_metadata["steps_done"]
        if base_metadata.get("steps_read") == store_release.number
        else 0
    )
    steps_done += step_index == steps_done
    completion_metadata = (
        {"store_release": store_release.number}
        if steps_done == len(TABLE_BUILDERS)
        else {}
    )
    release = refresh.publish(
        steps_read=store_release.number, steps_done=steps_done, **completion_metadata
    )
    if completion_metadata:
        follow_refresh(site.warehouse)
    return release


def _before_and_after_digests(
    spark: SparkSession,
    spec: TableSpec,
    key_columns: Sequence[str],
    rounds: RefreshReleases,
) -> DataFrame:
    """Return each row's key and value hash (``digest``) before and after each refresh, ignoring fact surrogate keys."""
    value_columns = [
        column for column in spec.columns if column not in (spec.id, *key_columns)
    ]
    digest_sql = f"xxhash64({', '.join(value_columns) or 0}) AS digest"
    return union_by_name(
        release.read(spark, spec).selectExpr(
            f"{round_number} AS round_number",
            f"{is_new} AS is_new",
            *key_columns,
            digest_sql,
        )
        for round_number, releases in rounds.items()
        for is_new, release in zip((False, True), releases)
    )


def _row_change_metrics(
    spark: SparkSession, spec: TableSpec, rounds: RefreshReleases
) -> DataFrame:
    """Compute ``CHANGE_METRICS`` as 0/1 flags for each refresh and row."""
    key_columns = [spec.id] if spec in DIMENSIONS else spec.key
    digest_pairs = (
        _before_and_after_digests(spark, spec, key_columns, rounds)
        .groupBy("round_number", *key_columns)
        .agg(
            expr("max(IF(is_new, NULL, digest)) AS old"),
            expr("max(IF(is_new, digest, NULL)) AS new"),
        )
    )
    conditions = ("old IS NULL", "old != new", "new IS NULL", "new IS NOT NULL")
    return digest_pairs.selectExpr(
        "round_number",
        *(
            f"IF({condition}, 1, 0) AS {name}"
            for name, condition in zip(CHANGE_METRICS, conditions)
        ),
    )


def _yearly_change_metrics(
    spark: SparkSession, spec: TableSpec, rounds: RefreshReleases
) -> DataFrame:
    """Compute ``CHANGE_METRICS`` for a monthly table, aggregating each year's twelve rows into one before the shuffle.

    Published keys are unique, so the digests of a month present in both releases XOR to zero unless its values changed.
    """
    month_sql = f"int({spec.monthly} DIV 100 % 100)"
    other_key_columns = (column for column in spec.key if column != spec.monthly)
    yearly_aggregates = (
        _before_and_after_digests(spark, spec, spec.key, rounds)
        .selectExpr(
            "*", f"{month_sql} AS month", f"{spec.monthly} - 100 * {month_sql} AS year"
        )
        .groupBy("round_number", "year", *other_key_columns)
        .agg(
            expr("bit_or(IF(is_new, 0, shiftleft(1, month))) AS old"),
            expr("bit_or(IF(is_new, shiftleft(1, month), 0)) AS new"),
            *(
                expr(f"bit_xor(IF(month = {month}, digest, 0)) AS rest_{month}")
                for month in MONTHS
            ),
        )
    )
    diff_mask = " + ".join(f"IF(rest_{month} = 0, 0, {1 << month})" for month in MONTHS)
    masks = ("new & ~old", f"old & new & ({diff_mask})", "old & ~new", "new")
    return yearly_aggregates.selectExpr(
        "round_number",
        *(f"bit_count({mask}) AS {name}" for name, mask in zip(CHANGE_METRICS, masks)),
    )


def _table_change_metrics(
    spark: SparkSession, spec: TableSpec, rounds: RefreshReleases
) -> DataFrame:
    """Return partial ``CHANGE_METRICS`` that sum to a table's totals for each refresh.

    If the table was empty before a refresh, its rows are counted as added without a comparison.
    """
    rounds_to_compare = {
        round_number: releases
        for round_number, releases in rounds.items()
        if releases[0].files(spec).rows
    }
    metric_dfs = [
        after.read(spark, spec).selectExpr(
            f"{round_number} AS round_number",
            "count(*) AS added",
            "count(*) AS row_count",
        )
        for round_number, (_, after) in rounds.items()
        if round_number not in rounds_to_compare
    ]
    metric_dfs = [
        df.selectExpr("*", "0 AS changed", "0 AS removed") for df in metric_dfs
    ]
    if rounds_to_compare:
        metric_dfs.append(
            (_yearly_change_metrics if spec.monthly else _row_change_metrics)(
                spark, spec, rounds_to_compare
            )
        )
    return union_by_name(metric_dfs).withColumn("table_name", lit(spec.name))


def count_warehouse_changes(site: Site) -> DataFrame:
    """Count the rows added, changed and removed by each completed refresh by comparing a site's persisted tables."""
    history = site.warehouse.history()
    refreshes = {
        release.note["store_release"]: release
        for release in history
        if "store_release" in release.note
    }
    rounds = dict(enumerate(pairwise([history[0], *refreshes.values()])))
    key_columns = ["round_number", "table_name"]
    changes = union_by_name(
        _table_change_metrics(site.spark, spec, rounds) for spec in WAREHOUSE
    )
    counts = changes.groupBy(key_columns).agg(
        *(F.sum(name).alias(name) for name in CHANGE_METRICS)
    )
    spine_rows = [
        (round_number, refreshed_on(after), spec.name)
        for round_number, (_, after) in rounds.items()
        for spec in WAREHOUSE
    ]
    spine = create_small_dataframe(
        site.spark, spine_rows, "round_number int, run_date date, table_name string"
    )
    return (
        spine.join(counts, key_columns, "left")
        .select(*spine.columns, *CHANGE_METRICS)
        .fillna(0)
    )


def run_scheduled_steps(
    spark: SparkSession,
    data_dir: str,
    opening_date: date = OPENING_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the warehouse step by step, refresh it after each accepted delivery, and return change counts per refresh.

    Pass the ``output_dir`` of an earlier run, completed or interrupted, to resume from it.
    """
    tables = open_tables(spark, data_dir)
    site_dir = output_dir or scratch_folder(spark, "site")
    site = Site(spark, site_dir)
    site.start_from(tables)

    def refresh_if_stale() -> None:
        last_load = get_last_accepted_load(site.store)
        if site.warehouse.latest().note.get("store_release", 0) < (
            last_load.number if last_load else 1
        ):
            for table in TABLE_BUILDERS:
                build_step(
                    spark,
                    site_dir,
                    table,
                    load_date_of(last_load) if last_load else opening_date,
                )

    refresh_if_stale()
    for delivery in stage_archived_deliveries(tables):
        load_step(spark, site_dir, delivery)
        refresh_if_stale()
    return count_warehouse_changes(site)
