"""Read incoming feed files as a stream and apply each micro-batch exactly once.

These jobs accept arbitrarily late data, so a watermark cannot bound their state. State is kept in published Parquet
tables instead of executor memory, which makes it queryable and lets each batch be aggregated before the shuffle.
For large tables, a batch reads and rewrites only the buckets that its rows belong to.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bunkhouse.model.spec import TableSpec
from bunkhouse.operators.merge import CHANGE_TYPE_COLUMN, insert_changes
from bunkhouse.plans.batch import Batch
from bunkhouse.sources import folders
from bunkhouse.sources.releases import Area
from bunkhouse.sources.scratch import scratch_folder


def insert_new_rows(batch: Batch, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Insert the rows that are not already in the table, and return them."""
    # Pack the columns into one struct to get a null-safe join key.
    content = struct(*spec.columns).alias("content")
    inserts = insert_changes(
        batch.stored(spec, near=df).select(content), df.select(content), ["content"]
    )
    return batch.merge(spec, inserts.select("content.*", CHANGE_TYPE_COLUMN)).drop(
        CHANGE_TYPE_COLUMN
    )


@dataclass(frozen=True)
class Stream:
    """An input directory for a feed's Parquet files and an output directory for one job's tables and checkpoint.

    A job processes the available files and stops, unless a trigger ``interval`` such as "1 minute" keeps it polling.
    Restarting it with the same directories resumes from the checkpoint.
    """

    spark: SparkSession
    inbox: str
    output_dir: str
    interval: str | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Stream":
        return cls(
            spark, scratch_folder(spark, "inbox"), scratch_folder(spark, "stream")
        )

    @property
    def area(self) -> Area:
        return Area(self.spark, self.output_dir)

    def lines(self, feed: TableSpec) -> DataFrame:
        """Stream feed lines from the inbox and its subdirectories. Columns missing from a file are read as null."""
        folders.create_folder(self.spark, self.inbox)
        return (
            self.spark.readStream.schema(feed.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.inbox)
        )

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.output_dir}/progress")
            .trigger(**trigger)
            .start()
        )

    def merge_batches(
        self, stream_df: DataFrame, stage_changes: Callable[[Batch, DataFrame], None]
    ) -> StreamingQuery:
        """Call ``stage_changes`` on each micro-batch, and publish its table changes in a single release.

        The release records the batch ID, so a batch that Spark replays after a restart is not applied twice.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = Batch(self.area)
            if batch_id > batch.base.note.get("batch_id", -1):
                stage_changes(batch, batch_df)
                batch.publish(batch_id=batch_id)

        return self.start(stream_df.writeStream.foreachBatch(process_batch))
