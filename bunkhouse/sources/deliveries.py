"""Stage deliveries. A delivery holds the lines of the five feeds for one load date."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set

from bunkhouse.model.feeds import EVENT_ROW_TYPES, MASTER_FILES, get_archive_spec
from bunkhouse.operators.rows import union_by_name
from bunkhouse.session import run_concurrently
from bunkhouse.sources.parquet import write_parquet
from bunkhouse.sources.scratch import scratch_folder
from bunkhouse.sources.tables import Tables

ROW_TYPES = (*MASTER_FILES, *EVENT_ROW_TYPES)


@dataclass(frozen=True)
class Delivery:
    """Typed, unvalidated feed lines by row type."""

    load_date: date
    lines: Mapping[str, DataFrame]


def collect_load_dates(*feeds: DataFrame) -> list[date]:
    """Return the sorted distinct load dates across the feeds. Collects at most one row per calendar day."""
    load_dates = union_by_name(feed.select("load_date") for feed in feeds).distinct()
    return sorted(row.load_date for row in load_dates.collect())


def stage_archive(
    archive: DataFrame, row_types: Sequence[str], columns: Sequence[str]
) -> tuple[list[date], DataFrame]:
    """Stage an archive in one scan, and return its load dates and its lines partitioned by load date and row type.

    Lines are filtered to ``row_types``. If ``columns`` is given, only those and the partition columns are kept.
    """
    spark = archive.sparkSession
    partition_by = ["load_date", "row_type"]
    observation = Observation()
    lines = archive.select(*partition_by, *columns) if columns else archive
    observed = lines.observe(
        observation, collect_set(col("load_date").cast("string")).alias("days")
    )
    staging_dir = scratch_folder(spark, "staged-archive")
    write_parquet(
        observed.filter(col("row_type").isin(*row_types)), staging_dir, *partition_by
    )
    return sorted(map(date.fromisoformat, observation.get["days"])), spark.read.schema(
        lines.schema
    ).parquet(staging_dir)


def stage_archived_deliveries(
    tables: Tables, row_types: Sequence[str] = ROW_TYPES, columns: Sequence[str] = ()
) -> list[Delivery]:
    """Stage all deliveries in the archives for ``row_types``, oldest first, including those with no matching lines."""
    archive_names = sorted({get_archive_spec(row_type).name for row_type in row_types})
    load_dates, lines = zip(
        *run_concurrently(
            tables.spark,
            lambda name: stage_archive(tables[name], row_types, columns),
            archive_names,
        )
    )

    def read_partition(load_date: date, row_type: str) -> DataFrame:
        return lines[archive_names.index(get_archive_spec(row_type).name)].filter(
            f"load_date = '{load_date}' AND row_type = '{row_type}'"
        )

    return [
        Delivery(
            load_date,
            {row_type: read_partition(load_date, row_type) for row_type in row_types},
        )
        for load_date in sorted(set().union(*load_dates))
    ]
