"""Occupancy metrics computed from full stay periods at daily granularity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    least,
    lit,
    month,
    year,
)

from bunkhouse.analytics.stays import rooms_with_free_beds, stay_periods
from bunkhouse.functions.dates import month_length, months_spanning
from bunkhouse.functions.numbers import or_zero, percentage, rounded_ratio
from bunkhouse.operators.densify import densify
from bunkhouse.operators.history import validity_periods
from bunkhouse.operators.ordered import with_rank
from bunkhouse.operators.periods import (
    count_active_periods,
    sessionize_periods,
    days,
    overlap_days_in_month,
)
from bunkhouse.operators.rows import last_per_key
from bunkhouse.sources.tables import open_tables

SUMMER_FIRST_DAY = date(2026, 6, 10)
SUMMER_LAST_DAY = date(2026, 7, 31)

# Months per bitmask, at one bit per month; must fit in a 64-bit integer.
MONTHS_PER_BLOCK = 60


def bed_day_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute used and offered bed-days and peak occupancy per dormitory and month, over the date range of all stays."""
    tables = open_tables(spark, data_dir)
    stays = stay_periods(tables)
    rooms = tables["rooms"]
    monthly_usage = (
        count_active_periods(stays.join(rooms, "room_id"), ["dormitory_id"])
        .filter("active > 0")
        .withColumn("month_start", explode(months_spanning("first_day", "last_day")))
        .groupBy("dormitory_id", "month_start")
        .agg(
            F.sum(col("active") * overlap_days_in_month()).alias("used_bed_days"),
            F.max("active").alias("peak_beds"),
        )
    )
    bed_counts = rooms.groupBy("dormitory_id").agg(F.sum("capacity").alias("beds"))
    months = stays.agg(months_spanning(F.min("first_day"), F.max("last_day"))).scalar()
    offered_bed_days = (col("beds") * month_length("month_start")).alias(
        "offered_bed_days"
    )
    return (
        densify(
            monthly_usage,
            "dormitory_id",
            "month_start",
            months,
            bed_counts.join(tables["dormitories"], "dormitory_id"),
        )
        .select(
            "dorm_code",
            "month_start",
            or_zero("used_bed_days"),
            offered_bed_days,
            or_zero("peak_beds"),
        )
        .withColumn(
            "occupancy_rate", percentage(col("used_bed_days"), col("offered_bed_days"))
        )
    )


def overbooked_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous periods in which a room's active stays exceeded its capacity."""
    tables = open_tables(spark, data_dir)
    room_cols = ["room_id", "room_code", "capacity"]
    intervals = (
        count_active_periods(stay_periods(tables), ["room_id"])
        .filter("active > 1")
        .join(tables["rooms"], "room_id")
    )
    peak = F.max("active").alias("peak")
    excess = F.sum((col("active") - col("capacity")) * days()).alias("excess")
    return (
        sessionize_periods(
            intervals.filter("active > capacity"), room_cols, 1, peak, excess
        )
        .groupBy(*room_cols, "chain_start")
        .agg(
            F.max("last_day").alias("last_day"),
            F.max("peak").alias("peak_stays"),
            F.sum("excess").alias("excess_bed_days"),
        )
        .selectExpr(
            "room_code",
            "chain_start AS first_day",
            "last_day",
            "capacity",
            "peak_stays",
            "excess_bed_days",
        )
    )


def vacancy_periods(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find each room's contiguous vacant periods, from the earliest stay start across all rooms to ``as_of``."""
    tables = open_tables(spark, data_dir)
    as_of = tables.run_date(as_of)
    stays = stay_periods(tables)
    rooms = tables["rooms"]
    # Add a sentinel period per room covering the full date range; the room is vacant where only the sentinel is active.
    sentinel_periods = rooms.select(
        "room_id", stays.agg(F.min("first_day")).scalar(), lit(as_of)
    )
    periods = stays.select(
        "room_id", "first_day", least("last_day", lit(as_of)).alias("last_day")
    ).union(sentinel_periods)
    vacancies = count_active_periods(
        periods.filter("first_day <= last_day"), ["room_id"]
    ).filter("active = 1")
    return vacancies.join(rooms, "room_id").select(
        "room_code", "first_day", "last_day", days().alias("empty_days")
    )


def free_beds_for_period(
    spark: SparkSession,
    data_dir: str,
    first_day: date = SUMMER_FIRST_DAY,
    last_day: date = SUMMER_LAST_DAY,
) -> DataFrame:
    """Return the rooms with a free bed on every day of the period, ranked by price within their city."""
    tables = open_tables(spark, data_dir)
    available_rooms = (
        rooms_with_free_beds(tables, first_day, last_day)
        .join(tables["dormitories"], "dormitory_id")
        .join(tables["room_types"], "room_type_id")
        .select(
            "room_code",
            "dorm_code",
            "city",
            "room_type_name",
            "monthly_price",
            "free_beds",
        )
    )
    return with_rank(available_rooms, ["city"], "monthly_price", "price_rank")


def _month_number(date_col: Column) -> Column:
    return year(date_col) * 12 + month(date_col) - 1


def _with_effective_months(versions: DataFrame) -> DataFrame:
    """Add a ``months`` bitmask per version and ``block``, marking the months not superseded by a later room version.

    Encoding each block of months as a bitmask resolves overlaps without exploding versions into one row per month.
    """
    block_size = MONTHS_PER_BLOCK
    low_bit = f"greatest(first_month - block * {block_size}, 0)"
    high_bit = f"least(last_month - block * {block_size}, {block_size - 1})"
    blocks = versions.withColumn(
        "block",
        expr(
            f"explode(sequence(first_month DIV {block_size}, last_month DIV {block_size}))"
        ),
    )
    validity_masks = blocks.withColumn(
        "months",
        expr(f"shiftleft(2L, int({high_bit})) - shiftleft(1L, int({low_bit}))"),
    )
    # Deduplicate to one version per month range so window partitions stay small however many versions a room has.
    latest_versions = last_per_key(
        validity_masks.drop("first_month", "last_month"),
        ["room_code", "block", "months"],
        ["room_key"],
    )
    version_window = Window.partitionBy("room_code", "block").orderBy(desc("room_key"))
    superseded_mask = bit_or("months").over(
        version_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return latest_versions.withColumn("taken", superseded_mask).withColumn(
        "months", expr("months & ~coalesce(taken, 0)")
    )


def room_stock_by_month(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute room count, bed count and mean price per room type on the first of each month from the room history.

    If several versions of a room are valid on the same day, the most recently created one takes precedence.
    """
    tables = open_tables(spark, data_dir)
    as_of = tables.run_date(as_of)
    versions = validity_periods(tables["dim_room"]).select(
        (_month_number(date_sub("first_day", 1)) + 1).alias("first_month"),
        _month_number(least("last_day", lit(as_of))).alias("last_month"),
        "room_code",
        "room_key",
        "room_type_name",
        "capacity",
        "monthly_price",
        "room_status",
    )
    measures = {
        "rooms_count": count("*"),
        "beds": F.sum("capacity"),
        "under_maintenance": count_if(col("room_status") == "Maintenance"),
        "prices": F.sum("monthly_price"),
    }
    return (
        _with_effective_months(versions.filter("first_month <= last_month"))
        .groupBy("room_type_name", "block", "months")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .selectExpr("*", f"explode(sequence(0, {MONTHS_PER_BLOCK - 1})) AS bit")
        .filter("bit_get(months, bit) = 1")
        .withColumn("month", expr(f"int(block * {MONTHS_PER_BLOCK} + bit)"))
        .groupBy(
            expr("make_date(int(month DIV 12), month % 12 + 1, 1) AS month_start"),
            "room_type_name",
        )
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn("avg_price", rounded_ratio(col("prices"), col("rooms_count")))
        .drop("prices")
    )
