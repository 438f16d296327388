"""Standalone jobs that each maintain a single dimension.

Jobs publish to ``output_dir``, or to a new checkpoint folder by default. A later run with the same folder resumes from
the existing tables.
"""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bunkhouse.model.feeds import MASTER_FILES
from bunkhouse.model.spec import TableSpec
from bunkhouse.model.warehouse import (
    DIM_DATE,
    DIM_DORMITORY,
    DIM_FEATURE,
    DIM_ROOM,
    DIM_STAFF,
)
from bunkhouse.operators.ordered import with_row_number
from bunkhouse.plans import star
from bunkhouse.plans.batch import Batch, BatchRejectedError
from bunkhouse.plans.refresh import Refresh
from bunkhouse.sources.deliveries import stage_archived_deliveries
from bunkhouse.sources.releases import Area
from bunkhouse.sources.scratch import scratch_folder
from bunkhouse.sources.tables import Tables, open_tables

log = logging.getLogger(__name__)


def _merge_dimension_snapshots(
    spark: SparkSession,
    dimension: TableSpec,
    detect_changes: star.ChangeDetector,
    date_column: str,
    snapshots: Iterable[tuple[date | None, DataFrame]],
    output_dir: str | None,
) -> DataFrame:
    """Merge dated source snapshots into a dimension sequentially, skipping any that fail validation.

    ``date_column`` holds the date of the snapshot that last changed each row. Snapshots merged by an earlier run
    are skipped.
    """
    spec = dimension.with_date(date_column)
    area = Area(
        spark,
        f"{output_dir or scratch_folder(spark, 'dimension')}/maintained_{spec.name}",
    )
    merged_dates = {release.note["state"] for release in area.history()}
    for snapshot_date, snapshot in snapshots:
        batch = Batch(area)
        iso_date = (snapshot_date or date.min).isoformat()
        if iso_date in merged_dates:
            continue
        if iso_date < max(merged_dates, default=""):
            log.warning(
                "The state of %s was refused: a later one has been merged",
                snapshot_date,
            )
            continue
        changes = detect_changes(batch.stored(spec), snapshot)
        batch.merge(
            spec, changes.withColumn(date_column, lit(snapshot_date).cast("date"))
        )
        try:
            batch.publish(state=iso_date)
        except BatchRejectedError as error:
            log.warning("The refresh of %s was refused: %s", snapshot_date, error)
    return area.read(spec)


def _get_delivery_snapshots(
    tables: Tables, row_type: str
) -> list[tuple[date, DataFrame]]:
    deliveries = stage_archived_deliveries(
        tables, [row_type], MASTER_FILES[row_type].columns
    )
    return [(delivery.load_date, delivery.lines[row_type]) for delivery in deliveries]


def build_dim_date(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the sparse date dimension from the dates referenced by applications, room assignments and requests."""
    refresh = Refresh.of_job(open_tables(spark, data_dir), as_of, output_dir)
    refresh.add_dates()
    return refresh.publish().read(spark, DIM_DATE)


def build_dim_dormitory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the dormitory dimension from the store, then upsert each delivery (SCD Type 1), keeping surrogate keys."""
    tables = open_tables(spark, data_dir)
    snapshots = [
        (None, tables["dormitories"]),
        *_get_delivery_snapshots(tables, "dormitory"),
    ]
    return _merge_dimension_snapshots(
        spark,
        DIM_DORMITORY,
        star.dormitory_changes,
        "last_change_date",
        snapshots,
        output_dir,
    )


def build_dim_staff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the staff dimension from the store, then upsert each delivery's staff of known dormitories (SCD Type 1)."""
    tables = open_tables(spark, data_dir)
    dormitories = tables["dormitories"]
    delivery_snapshots = [
        (load_date, df.join(dormitories, "dorm_code", "left_semi"))
        for load_date, df in _get_delivery_snapshots(tables, "staff")
    ]
    snapshots = [(None, tables["staff"]), *delivery_snapshots]
    return _merge_dimension_snapshots(
        spark, DIM_STAFF, star.staff_changes, "last_change_date", snapshots, output_dir
    )


def build_dim_feature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the insert-only feature dimension from the built-in lists, then from each delivery's feature lists."""
    tables = open_tables(spark, data_dir)
    snapshots = [
        (None, star.built_in_feature_lists(tables["rooms"])),
        *_get_delivery_snapshots(tables, "room"),
    ]
    return _merge_dimension_snapshots(
        spark,
        DIM_FEATURE,
        star.feature_changes,
        "first_load_date",
        snapshots,
        output_dir,
    )


def with_version_number(dim_room: DataFrame) -> DataFrame:
    """Add ``version_number``, which numbers each room's versions from 1 in creation order."""
    numbered = with_row_number(dim_room, ["room_code"], ["room_key"], "version_number")
    return numbered.select(
        "room_key",
        "room_code",
        col("version_number").cast("int"),
        *DIM_ROOM.columns[2:],
    )


def build_dim_room(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the room dimension (SCD Type 2): expire the versions that differ from the store and insert new ones."""
    refresh = Refresh.of_job(open_tables(spark, data_dir), as_of, output_dir)
    refresh.version_rooms()
    return with_version_number(refresh.publish().read(spark, DIM_ROOM))
