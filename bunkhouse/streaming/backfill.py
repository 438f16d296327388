"""Backfill a streaming job by replaying a feed archive in batches."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lpad, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from bunkhouse.model.feeds import EVENT_FEED, MASTER_FEED
from bunkhouse.sources import folders
from bunkhouse.sources.scratch import scratch_folder
from bunkhouse.sources.tables import Tables
from bunkhouse.streaming.inbox import Stream

EVENT_BATCHES = 3

Job = Callable[[Stream], StreamingQuery]


def _backfill(lines: DataFrame, batch_key: Column, job: Job) -> Stream:
    """Partition lines into batches in one pass, then replay them, restarting the job from its checkpoint for each."""
    spark = lines.sparkSession
    stream = Stream.in_scratch(spark)
    staging_dir = scratch_folder(spark, "backfill")
    lines.withColumn("batch", batch_key).write.partitionBy("batch").parquet(staging_dir)
    batch_names = folders.list_names(spark, staging_dir)
    for name in batch_names:
        folders.move(spark, f"{staging_dir}/{name}", stream.inbox, uuid4().hex)
        job(stream).awaitTermination()
    if not batch_names:
        job(stream).awaitTermination()
    return stream


def backfill_events(
    tables: Tables, job: Job, columns: Sequence[str], num_batches: int = EVENT_BATCHES
) -> Stream:
    """Replay all archived event lines through a job in arrival order, using new scratch folders.

    Only ``columns`` are read, in addition to ``line_id``, ``load_date`` and ``row_type``.
    """
    lines = tables.read(EVENT_FEED).selectExpr(
        "line_id", "load_date", "row_type", *columns
    )
    quantiles = [(index + 1) / num_batches for index in range(num_batches)]
    ((upper_bounds,),) = lines.agg(
        percentile_approx("line_id", quantiles, 100)
    ).collect()
    batch_id = sum(
        ((col("line_id") > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        lit(0),
    )
    return _backfill(
        lines, lpad(batch_id.cast("string"), len(str(num_batches)), "0"), job
    )


def backfill_deliveries(tables: Tables, job: Job, columns: Sequence[str]) -> Stream:
    """Like :func:`backfill_events`, but replay the master archive with one batch per delivery."""
    lines = tables.read(MASTER_FEED).selectExpr("load_date", "row_type", *columns)
    return _backfill(lines, col("load_date"), job)
