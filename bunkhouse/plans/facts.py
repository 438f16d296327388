"""Jobs that build one fact or bridge table, with only the dimensions it needs. Results show natural keys.

Jobs publish to ``output_dir``, or to a new checkpoint folder by default. A later run with the same folder resumes from
the existing tables.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from bunkhouse.model.feeds import MAINTENANCE_LINE
from bunkhouse.model.spec import TableSpec, unconstrained_fields
from bunkhouse.model.warehouse import FACT_OCCUPANCY
from bunkhouse.operators.merge import CHANGE_TYPE_COLUMN, UNCHANGED, upsert_changes
from bunkhouse.operators.rows import last_per_key
from bunkhouse.plans import star
from bunkhouse.plans.batch import Batch, BatchRejectedError
from bunkhouse.plans.refresh import Refresh
from bunkhouse.session import run_steps_concurrently
from bunkhouse.sources.releases import Area
from bunkhouse.sources.scratch import scratch_folder
from bunkhouse.sources.tables import Tables, open_tables

log = logging.getLogger(__name__)

REQUEST_MEASURES = (
    "requests_count",
    "completed_requests",
    "repair_cost",
    "avg_completion_days",
)

# The maintenance fact with natural keys, so that feed records can be merged without a refresh.
DAILY_MAINTENANCE = TableSpec(
    "daily_maintenance",
    unconstrained_fields(
        request_date="date",
        dorm_code="string",
        room_code="string",
        staff_code="string",
        issue_type="string",
        requests_count="int",
        completed_requests="int",
        repair_cost="decimal(12,2)",
        avg_completion_days="decimal(10,2)",
    ),
    key=("request_date", "room_code", "staff_code", "issue_type"),
)


def build_fact_occupancy(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the monthly snapshot of occupied beds, available beds and revenue for every room.

    An occupancy rate of 1000 or more blocks publishing. The rows are still returned for debugging.
    """
    tables = open_tables(spark, data_dir)
    refresh = Refresh.of_job(tables, as_of, output_dir)
    rooms, _ = run_steps_concurrently(
        spark, refresh.key_rooms, partial(refresh.add_dates, ["room_assignments"])
    )
    refresh.rebuild_occupancy(rooms)
    try:
        fact = refresh.publish().read(spark, FACT_OCCUPANCY)
    except BatchRejectedError as error:
        log.warning("The occupancy fact was not published: %s", error)
        fact = star.build_occupancy_fact(tables, rooms)
    return fact.join(rooms, "room_key").selectExpr(
        "date_key",
        "dorm_code",
        "room_code",
        "CAST(occupied_beds AS int)",
        "room_capacity",
        "CAST(available_beds AS int)",
        "CAST(occupancy_rate AS decimal(12,2))",
        "CAST(monthly_revenue AS decimal(12,2))",
    )


def build_fact_maintenance(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the daily maintenance fact by room, staff member and issue type, attributed to the room's dormitory."""
    tables = open_tables(spark, data_dir)
    refresh = Refresh.of_job(tables, as_of, output_dir)
    add_dates = partial(refresh.add_dates, ["maintenance_requests"])
    rooms, *_ = run_steps_concurrently(
        spark, refresh.key_rooms, add_dates, refresh.overwrite_staff
    )
    refresh.rebuild_maintenance(rooms)
    warehouse = Tables.of_releases(spark, refresh.publish())
    fact_with_codes = (
        warehouse["fact_maintenance"]
        .join(rooms, "room_key")
        .join(warehouse["dim_staff"], "staff_key")
    )
    return fact_with_codes.select(
        "date_key",
        "dorm_code",
        "room_code",
        "staff_code",
        "issue_type",
        *REQUEST_MEASURES,
    )


def build_bridge_room_feature(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    output_dir: str | None = None,
    features: Sequence[str] = star.STANDARD_FEATURES,
) -> DataFrame:
    """Rebuild the bridge table between the current room versions and the given features."""
    tables = open_tables(spark, data_dir)
    refresh = Refresh.of_job(tables, as_of, output_dir)
    run_steps_concurrently(spark, refresh.add_features, refresh.version_rooms)
    refresh.rebuild_bridge(features)
    warehouse = Tables.of_releases(spark, refresh.publish())
    return (
        warehouse["bridge_room_feature"]
        .join(warehouse["dim_room"].filter("is_current"), "room_key")
        .join(warehouse["dim_feature"], "feature_key")
        .select("room_code", "feature_code", "effective_start_date")
    )


def _latest_usable_requests(tables: Tables) -> DataFrame:
    """Return each request's latest feed record, dropping those with missing fields, negative cost or reversed dates."""
    records = (
        tables.lines("maintenance")
        .dropna(subset=["maintenance_code"])
        .select("line_id", *MAINTENANCE_LINE.columns)
    )
    return (
        last_per_key(records, ["maintenance_code"], ["line_id"])
        .dropna(subset=["request_date", "issue_type"])
        .filter(
            "repair_cost >= 0 AND (completed_date IS NULL OR completed_date >= request_date)"
        )
        .withColumnsRenamed(
            {"reported_room_code": "room_code", "maintenance_staff_code": "staff_code"}
        )
    )


def merge_fact_maintenance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly delivered requests into the existing maintenance fact instead of rebuilding it.

    Incoming measures overwrite existing ones for the same day, room, staff member and issue type. The ``outcome``
    column holds each row's change type.
    """
    tables = open_tables(spark, data_dir)
    rooms = (
        tables["rooms"]
        .join(tables["dormitories"], "dormitory_id")
        .select("room_id", "room_code", "dorm_code")
    )
    staff = tables["staff"].select("staff_id", "staff_code")
    grain = list(DAILY_MAINTENANCE.key)
    area = Area(
        spark,
        f"{output_dir or scratch_folder(spark, 'fact')}/merged_{DAILY_MAINTENANCE.name}",
    )

    initial_batch = Batch(area)
    if not initial_batch.base.tables:
        initial_batch.replace(
            DAILY_MAINTENANCE,
            star.build_maintenance_fact(tables, rooms).join(staff, "staff_id"),
        )
        initial_batch.publish()

    incoming = star.summarize_requests(_latest_usable_requests(tables), *grain)
    matched = (
        incoming.join(rooms, "room_code")
        .join(staff, "staff_code")
        .select(*DAILY_MAINTENANCE.columns)
    )
    merge_batch = Batch(area)
    changes = merge_batch.merge(
        DAILY_MAINTENANCE,
        upsert_changes(
            merge_batch.stored(DAILY_MAINTENANCE, near=matched), matched, grain
        ),
    )
    fact = merge_batch.publish().read(spark, DAILY_MAINTENANCE)
    joined = fact.join(changes.select(*grain, CHANGE_TYPE_COLUMN), grain, "left")
    return joined.select(
        *DAILY_MAINTENANCE.columns,
        coalesce(CHANGE_TYPE_COLUMN, lit(UNCHANGED)).alias("outcome"),
    )
