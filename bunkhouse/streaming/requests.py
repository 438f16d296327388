"""Track maintenance requests from the event stream, where every delivery contains a full snapshot of the requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from bunkhouse.model.feeds import EVENT_FEED, MAINTENANCE_LINE
from bunkhouse.model.spec import MONEY, TOTAL, TableSpec, unconstrained_fields
from bunkhouse.operators.merge import (
    CHANGE_TYPE_COLUMN,
    INSERTED,
    increment_changes,
    versioned_upsert_changes,
)
from bunkhouse.operators.ordered import with_row_number, with_lag
from bunkhouse.operators.rows import union_by_name
from bunkhouse.plans.batch import Batch
from bunkhouse.session import run_steps_concurrently
from bunkhouse.sources.tables import Tables, open_tables
from bunkhouse.streaming.backfill import backfill_events
from bunkhouse.streaming.inbox import Stream, insert_new_rows

CODE_COLUMN = "maintenance_code"

REQUEST_STATES = TableSpec(
    "request_states", MAINTENANCE_LINE.fields, bucket_by=(CODE_COLUMN,)
)

# The contribution of each request's latest line to the weekly totals, stored so that a correction can retract it.
CONTRIBUTIONS = TableSpec(
    "contributions",
    unconstrained_fields(
        maintenance_code="string",
        line_id="bigint",
        dorm_code="string",
        week_start="date",
        requests_count="bigint",
        completed_requests="bigint",
        repair_cost=MONEY,
    ),
    key=(CODE_COLUMN,),
)
WEEKLY_TOTALS = TableSpec(
    "weekly_totals",
    unconstrained_fields(
        dorm_code="string",
        week_start="date",
        requests_count="bigint",
        completed_requests="bigint",
        repair_cost=TOTAL,
    ),
    key=("dorm_code", "week_start"),
)

LAST_STATUS = TableSpec(
    "last_status",
    unconstrained_fields(
        maintenance_code="string", last_status="string", changes_so_far="int"
    ),
    key=(CODE_COLUMN,),
)
STATUS_CHANGES = TableSpec(
    "status_changes",
    unconstrained_fields(
        line_id="bigint",
        load_date="date",
        maintenance_code="string",
        old_status="string",
        new_status="string",
        change_number="int",
        reopened="boolean",
    ),
    bucket_by=(CODE_COLUMN,),
)


def maintenance_lines(stream: Stream) -> DataFrame:
    return stream.lines(EVENT_FEED).filter("row_type = 'maintenance'")


def drop_resent_lines(stream: Stream) -> StreamingQuery:
    """Deduplicate maintenance lines by content across batches, appending only the first occurrence."""
    states = maintenance_lines(stream).select(*REQUEST_STATES.columns)
    return stream.merge_batches(
        states, lambda batch, batch_df: insert_new_rows(batch, REQUEST_STATES, batch_df)
    )


def total_by_week(stream: Stream, store: Tables) -> StreamingQuery:
    """Incrementally update weekly totals per dormitory, counting each request once using its latest line."""
    key_columns = list(WEEKLY_TOTALS.key)
    measures = WEEKLY_TOTALS.columns[2:]

    def stage_changes(batch: Batch, batch_df: DataFrame) -> None:
        rooms = (
            store["rooms"]
            .join(store["dormitories"], "dormitory_id")
            .select("room_code", "dorm_code")
        )
        previous = batch.stored(CONTRIBUTIONS, near=batch_df)
        latest = versioned_upsert_changes(
            previous, batch_df, [CODE_COLUMN], "line_id"
        ).join(rooms, "room_code", "left")
        upserts = batch.merge(CONTRIBUTIONS, latest)
        retractions = previous.join(upserts, CODE_COLUMN, "left_semi").withColumns(
            {name: -col(name) for name in measures}
        )
        deltas = union_by_name([upserts, retractions]).dropna(subset=key_columns)
        totals = batch.stored(WEEKLY_TOTALS, near=deltas)
        batch.merge(
            WEEKLY_TOTALS,
            increment_changes(totals, deltas, key_columns, "requests_count"),
        )

    lines = (
        maintenance_lines(stream)
        .dropna(subset=[CODE_COLUMN])
        .selectExpr(
            CODE_COLUMN,
            "line_id",
            "reported_room_code AS room_code",
            "trunc(request_date, 'week') AS week_start",
            "1L AS requests_count",
            "IF(maintenance_status = 'Completed', 1L, 0L) AS completed_requests",
            f"CAST(coalesce(repair_cost, 0) AS {MONEY}) AS repair_cost",
        )
    )
    return stream.merge_batches(lines, stage_changes)


def track_status_changes(stream: Stream) -> StreamingQuery:
    """Append a row whenever a request's status differs from its previous line. Lines must arrive in order."""

    def stage_changes(batch: Batch, batch_df: DataFrame) -> None:
        stored = batch.stored(LAST_STATUS, near=batch_df)
        transitions = (
            with_lag(batch_df, [CODE_COLUMN], ["line_id"], "new_status", "old_status")
            .filter("old_status IS DISTINCT FROM new_status")
            .join(stored, CODE_COLUMN, "left")
            .withColumn("old_status", coalesce("old_status", "last_status"))
            .filter("old_status IS DISTINCT FROM new_status")
        )
        # A request's first line gets change_number 0: it sets the initial status but does not count as a change.
        numbered = with_row_number(
            transitions, [CODE_COLUMN], ["line_id"], "turn"
        ).selectExpr(
            "*",
            "int(coalesce(changes_so_far, -1) + turn) AS change_number",
            "old_status = 'Completed' AND new_status = 'Open' AS reopened",
        )
        statuses = numbered.selectExpr(
            CODE_COLUMN, "new_status AS last_status", "change_number AS changes_so_far"
        )
        changes = numbered.filter("change_number > 0").withColumn(
            CHANGE_TYPE_COLUMN, lit(INSERTED)
        )
        run_steps_concurrently(
            stream.spark,
            lambda: batch.merge(STATUS_CHANGES, changes),
            lambda: batch.merge(
                LAST_STATUS,
                versioned_upsert_changes(
                    stored, statuses, [CODE_COLUMN], "changes_so_far"
                ),
            ),
        )

    lines = maintenance_lines(stream).selectExpr(
        "line_id", "load_date", CODE_COLUMN, "maintenance_status AS new_status"
    )
    return stream.merge_batches(lines.dropna(), stage_changes)


def stream_drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived event lines, and return the distinct states of each maintenance request."""
    stream = backfill_events(
        open_tables(spark, data_dir), drop_resent_lines, REQUEST_STATES.columns
    )
    return stream.area.read(REQUEST_STATES)


def stream_maintenance_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived event lines, and return the maintenance totals per dormitory and week."""
    tables = open_tables(spark, data_dir)
    columns = [
        CODE_COLUMN,
        "reported_room_code",
        "request_date",
        "maintenance_status",
        "repair_cost",
    ]
    return backfill_events(
        tables, partial(total_by_week, store=tables), columns
    ).area.read(WEEKLY_TOTALS)


def stream_request_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived event lines, and return every request status change, including reopenings."""
    stream = backfill_events(
        open_tables(spark, data_dir),
        track_status_changes,
        [CODE_COLUMN, "maintenance_status"],
    )
    return stream.area.read(STATUS_CHANGES)
