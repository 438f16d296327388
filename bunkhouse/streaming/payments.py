"""Upsert payments from the event stream into the payments table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bunkhouse.model.feeds import EVENT_FEED, MAPPINGS
from bunkhouse.model.spec import TableSpec, unconstrained_fields
from bunkhouse.model.store import PAYMENTS
from bunkhouse.operators.keys import resolve_codes
from bunkhouse.operators.merge import versioned_upsert_changes
from bunkhouse.operators.rows import any_of
from bunkhouse.plans.batch import Batch, bootstrap_area
from bunkhouse.sources.tables import Tables, open_tables
from bunkhouse.streaming.backfill import backfill_events
from bunkhouse.streaming.inbox import Stream

LIVE_PAYMENTS = TableSpec(
    PAYMENTS.name,
    PAYMENTS.fields[1:] + unconstrained_fields(last_line_id="bigint"),
    key=PAYMENTS.key,
)


def upsert_payments(stream: Stream, store: Tables) -> StreamingQuery:
    """Bootstrap from the store, then upsert each payment's latest valid line that references a stored assignment."""
    mapping = MAPPINGS[PAYMENTS.name]
    bootstrap_area(stream.area, store, [LIVE_PAYMENTS])

    def stage_changes(batch: Batch, batch_df: DataFrame) -> None:
        payments = resolve_codes(batch_df, mapping.lookups, store.read)
        stored_payments = batch.stored(LIVE_PAYMENTS, near=batch_df)
        batch.merge(
            LIVE_PAYMENTS,
            versioned_upsert_changes(
                stored_payments, payments, PAYMENTS.key, "last_line_id"
            ),
        )

    is_invalid = any_of(
        rule.broken for rule in PAYMENTS.rules if rule.column in mapping.copied_columns
    )
    valid_lines = (
        stream.lines(EVENT_FEED).filter("row_type = 'assignment'").filter(~is_invalid)
    )
    return stream.merge_batches(
        valid_lines.selectExpr(*mapping.feed_columns, "line_id AS last_line_id"),
        stage_changes,
    )


def stream_upsert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived event lines into the payments table, and return it."""
    tables = open_tables(spark, data_dir)
    stream = backfill_events(
        tables,
        partial(upsert_payments, store=tables),
        MAPPINGS[PAYMENTS.name].feed_columns,
    )
    return stream.area.read(LIVE_PAYMENTS)
