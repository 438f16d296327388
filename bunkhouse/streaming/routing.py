"""Route event lines to output partitions by row type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when
from pyspark.sql.streaming import StreamingQuery

from bunkhouse.functions.numbers import total
from bunkhouse.model.feeds import (
    ASSIGNMENT_LINE,
    EVENT_FEED,
    EVENT_ROW_TYPES,
    MAINTENANCE_LINE,
)
from bunkhouse.sources.tables import open_tables
from bunkhouse.streaming.backfill import backfill_events
from bunkhouse.streaming.inbox import Stream


def route_events(stream: Stream) -> StreamingQuery:
    """Append each line as is, exactly once, partitioned by route (assignment, maintenance or ignored) and load date."""
    route = when(col("row_type").isin(*EVENT_ROW_TYPES), col("row_type")).otherwise(
        "ignored"
    )
    writer = (
        stream.lines(EVENT_FEED)
        .withColumn("route", route)
        .writeStream.partitionBy("route", "load_date")
    )
    return stream.start(
        writer.format("parquet").option("path", f"{stream.output_dir}/lines")
    )


def read_routed_lines(stream: Stream) -> DataFrame:
    """Read the lines of all committed batches, including their ``route`` column."""
    return stream.spark.read.schema(f"{EVENT_FEED.schema}, route string").parquet(
        f"{stream.output_dir}/lines"
    )


def stream_route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the archived event lines as a stream, and return control totals for the output."""
    columns = ASSIGNMENT_LINE.columns + MAINTENANCE_LINE.columns
    stream = backfill_events(open_tables(spark, data_dir), route_events, columns)
    amount = expr(
        "CASE route WHEN 'assignment' THEN amount_paid WHEN 'maintenance' THEN repair_cost END"
    )
    return (
        read_routed_lines(stream)
        .groupBy("load_date", "route")
        .agg(
            count("*").alias("line_count"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            total(amount).alias("amount"),
        )
    )
