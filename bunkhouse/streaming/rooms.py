"""Incrementally build SCD Type 2 room history from incoming deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, isnull, lag, lead, struct
from pyspark.sql.streaming import StreamingQuery

from bunkhouse.model.feeds import MASTER_FEED
from bunkhouse.model.spec import MONEY, TableSpec, unconstrained_fields
from bunkhouse.operators.history import CURRENT, END, START
from bunkhouse.operators.merge import replace_changes
from bunkhouse.plans.batch import Batch
from bunkhouse.sources.tables import open_tables
from bunkhouse.streaming.backfill import backfill_deliveries
from bunkhouse.streaming.inbox import Stream, insert_new_rows

TRACKED_COLUMNS = (
    "dorm_code",
    "room_type_name",
    "capacity",
    "monthly_price",
    "room_status",
)

ROOM_HISTORY = TableSpec(
    "room_history",
    unconstrained_fields(
        room_code="string",
        effective_start_date="date",
        dorm_code="string",
        room_type_name="string",
        capacity="int",
        monthly_price=MONEY,
        room_status="string",
        effective_end_date="date",
        is_current="boolean",
    ),
    key=("room_code", "effective_start_date"),
    bucket_by=("room_code",),
)

# All distinct room lines seen so far, used to distinguish duplicates from late-arriving lines.
ROOM_OBSERVATIONS = TableSpec(
    "sightings",
    (
        *unconstrained_fields(room_code="string", load_date="date"),
        *(f for f in ROOM_HISTORY.fields if f.name in TRACKED_COLUMNS),
    ),
    bucket_by=("room_code",),
)


def _build_room_versions(observations: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions for each room, ignoring deliveries with conflicting lines for that room."""
    state = struct(*TRACKED_COLUMNS)
    window = Window.partitionBy("room_code").orderBy(START)
    by_delivery = observations.groupBy("room_code", col("load_date").alias(START))
    consistent_states = by_delivery.agg(
        F.max(state).alias("state"), count("*").alias("states")
    ).filter("states = 1")
    changes = consistent_states.withColumn("before", lag("state").over(window)).filter(
        "before IS DISTINCT FROM state"
    )
    versions = changes.select(
        "room_code", START, "state.*", date_sub(lead(START).over(window), 1).alias(END)
    )
    return versions.withColumn(CURRENT, isnull(END))


def keep_room_history(stream: Stream) -> StreamingQuery:
    """Close and open room versions as deliveries arrive, handling partial, late and duplicate deliveries.

    History is recomputed only for rooms with a previously unseen line.
    """

    def stage_changes(batch: Batch, batch_df: DataFrame) -> None:
        affected_rooms = (
            insert_new_rows(batch, ROOM_OBSERVATIONS, batch_df)
            .select("room_code")
            .distinct()
        )
        observations = batch.table(ROOM_OBSERVATIONS, near=affected_rooms).join(
            affected_rooms, "room_code", "left_semi"
        )
        stale_versions = batch.stored(ROOM_HISTORY, near=affected_rooms).join(
            affected_rooms, "room_code", "left_semi"
        )
        batch.merge(
            ROOM_HISTORY,
            replace_changes(stale_versions, _build_room_versions(observations)),
        )

    lines = stream.lines(MASTER_FEED).filter(
        "row_type = 'room' AND room_code IS NOT NULL"
    )
    return stream.merge_batches(lines.select(*ROOM_OBSERVATIONS.columns), stage_changes)


def stream_room_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived room deliveries into a new history table, and return its versions."""
    stream = backfill_deliveries(
        open_tables(spark, data_dir), keep_room_history, ["room_code", *TRACKED_COLUMNS]
    )
    return stream.area.read(ROOM_HISTORY)
