"""Detect maintenance issues in the event stream that warrant an alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from bunkhouse.model.feeds import EVENT_FEED
from bunkhouse.model.spec import TableSpec, unconstrained_fields
from bunkhouse.operators.merge import replace_changes
from bunkhouse.operators.periods import sessionize_periods, join_points_to_periods
from bunkhouse.operators.rows import union_by_name
from bunkhouse.plans.batch import Batch
from bunkhouse.session import run_steps_concurrently
from bunkhouse.sources.tables import open_tables
from bunkhouse.streaming.backfill import backfill_events
from bunkhouse.streaming.inbox import Stream, insert_new_rows

ROOM_KEY = ("room_code",)
REPORTS = TableSpec(
    "reports",
    unconstrained_fields(
        maintenance_code="string", room_code="string", request_date="date"
    ),
    bucket_by=ROOM_KEY,
)
STAYS = TableSpec(
    "stays",
    unconstrained_fields(
        assignment_code="string", room_code="string", first_day="date", last_day="date"
    ),
    bucket_by=ROOM_KEY,
)
MATCHES = TableSpec(
    "matches",
    unconstrained_fields(
        maintenance_code="string",
        assignment_code="string",
        room_code="string",
        request_date="date",
    ),
    bucket_by=ROOM_KEY,
)
BURSTS = TableSpec(
    "bursts",
    unconstrained_fields(
        room_code="string", first_day="date", last_day="date", reports="bigint"
    ),
    key=("room_code", "first_day"),
    bucket_by=ROOM_KEY,
)

REPORT_COLUMNS = ("maintenance_code", "reported_room_code", "request_date")
STAY_COLUMNS = ("assignment_code", "room_code", "assigned_from", "assigned_to")


def _insert_complete_rows(batch: Batch, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Insert and return the rows that have no nulls and are not yet in the table. Columns are matched by position."""
    return insert_new_rows(batch, spec, df.toDF(*spec.columns).dropna())


def _filter_to_affected_rooms(df: DataFrame, new_rows: DataFrame) -> DataFrame:
    return df.join(new_rows.select("room_code").distinct(), "room_code", "left_semi")


def match_requests_to_stays(stream: Stream) -> StreamingQuery:
    """Match requests to stays by room and date range, appending each match once regardless of arrival order."""

    def process_batch(batch: Batch, lines: DataFrame) -> None:
        new_reports, new_stays = run_steps_concurrently(
            stream.spark,
            lambda: _insert_complete_rows(
                batch,
                REPORTS,
                lines.filter("row_type = 'maintenance'").select(*REPORT_COLUMNS),
            ),
            lambda: _insert_complete_rows(
                batch,
                STAYS,
                lines.filter("row_type = 'assignment'").select(*STAY_COLUMNS),
            ),
        )
        join_inputs = [
            (
                new_reports,
                _filter_to_affected_rooms(
                    batch.table(STAYS, near=new_reports), new_reports
                ),
            ),
            (
                _filter_to_affected_rooms(
                    batch.stored(REPORTS, near=new_stays), new_stays
                ),
                new_stays,
            ),
        ]
        matches = union_by_name(
            join_points_to_periods(reports, stays, ["room_code"], "request_date")
            for reports, stays in join_inputs
        )
        _insert_complete_rows(batch, MATCHES, matches.select(*MATCHES.columns))

    return stream.merge_batches(
        stream.lines(EVENT_FEED).select("row_type", *REPORT_COLUMNS, *STAY_COLUMNS),
        process_batch,
    )


def detect_bursts(stream: Stream, gap_days: int = 7) -> StreamingQuery:
    """Maintain a table of bursts per room: two or more reports, each at most ``gap_days`` after the previous one.

    Only rooms with a new report are recomputed. A late-arriving report may merge two bursts into one.
    """

    def process_batch(batch: Batch, lines: DataFrame) -> None:
        new_reports = _insert_complete_rows(batch, REPORTS, lines)
        daily_counts = (
            _filter_to_affected_rooms(
                batch.table(REPORTS, near=new_reports), new_reports
            )
            .groupBy("room_code", "request_date")
            .count()
        )
        periods = daily_counts.selectExpr(
            "room_code",
            "request_date AS first_day",
            "request_date AS last_day",
            "count",
        )
        bursts = (
            sessionize_periods(
                periods, ["room_code"], gap_days, F.sum("count").alias("reports")
            )
            .groupBy("room_code", col("chain_start").alias("first_day"))
            .agg(F.max("last_day").alias("last_day"), F.sum("reports").alias("reports"))
            .filter("reports > 1")
        )
        batch.merge(
            BURSTS,
            replace_changes(
                _filter_to_affected_rooms(
                    batch.stored(BURSTS, near=new_reports), new_reports
                ),
                bursts,
            ),
        )

    reports = (
        stream.lines(EVENT_FEED)
        .filter("row_type = 'maintenance'")
        .select(*REPORT_COLUMNS)
    )
    return stream.merge_batches(reports, process_batch)


def stream_requests_during_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived event lines, and return every match of a request with a stay in the same room."""
    stream = backfill_events(
        open_tables(spark, data_dir),
        match_requests_to_stays,
        REPORT_COLUMNS + STAY_COLUMNS,
    )
    return stream.area.read(MATCHES)


def stream_fault_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived event lines, and return the bursts of closely spaced requests per room."""
    return backfill_events(
        open_tables(spark, data_dir), detect_bursts, REPORT_COLUMNS
    ).area.read(BURSTS)
