"""Operators on periods of whole days, given as the columns ``first_day`` and ``last_day``, both inclusive.

Every window here runs over rows pre-aggregated to one per key and day. The size of a window partition is therefore
bounded by the number of calendar days, however many periods the key has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from bunkhouse.operators.rows import union_by_name
from bunkhouse.sources.scratch import materialize

# Sentinel ``last_day`` for open-ended periods.
OPEN_END_DATE = date.max

BIN_DAYS = 64
MAX_BINS = 64


def count_active_periods(periods: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Split each key's timeline into segments with a constant number of ``active`` periods.

    Segments are contiguous from the key's first day to its last, so gaps between periods have a count of 0.
    Adjacent segments always have different counts.
    """
    deltas = periods.selectExpr(
        *key_columns,
        "stack(2, first_day, 1, date_add(last_day, 1), -1) AS (first_day, step)",
    )
    net_deltas = (
        deltas.groupBy(*key_columns, "first_day")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    window = Window.partitionBy(*key_columns).orderBy("first_day")
    segments = net_deltas.select(
        *key_columns,
        "first_day",
        date_sub(lead("first_day").over(window), 1).alias("last_day"),
        F.sum("step")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("active"),
    )
    return segments.dropna(subset=["last_day"])


def sessionize_periods(
    periods: DataFrame,
    key_columns: Sequence[str],
    max_gap_days: int = 0,
    *aggregates: Column,
) -> DataFrame:
    """Group each key's periods into sessions, splitting where one starts over ``max_gap_days`` after all earlier ones end.

    Returns one row per key and ``first_day``, with the latest ``last_day`` and the ``aggregates`` of the periods that
    start on that day, plus ``chain_start``, the first day of their session.
    """
    starts = periods.groupBy(*key_columns, "first_day").agg(
        F.max("last_day").alias("last_day"), *aggregates
    )
    window = Window.partitionBy(*key_columns).orderBy("first_day")
    previous_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        datediff("first_day", previous_max_end) > max_gap_days, lit(True)
    )
    flagged = starts.withColumn("chain_start", when(is_session_start, col("first_day")))
    session_start = F.max("chain_start").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return flagged.withColumn("chain_start", session_start)


def merge_periods(periods: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent periods."""
    merged = (
        sessionize_periods(periods, key_columns, 1)
        .groupBy(*key_columns, "chain_start")
        .agg(F.max("last_day").alias("last_day"))
    )
    return merged.withColumnRenamed("chain_start", "first_day")


def days() -> Column:
    """Return the number of days in a period."""
    return datediff("last_day", "first_day") + 1


def overlap_days_in_month() -> Column:
    """Return the number of a period's days in the month of ``month_start``. The period must overlap that month."""
    return expr(
        "datediff(least(last_day, last_day(month_start)), greatest(first_day, month_start)) + 1"
    )


def _date_bin(date_column: Column | str) -> Column:
    return floor(unix_date(date_column) / BIN_DAYS)


def join_points_to_periods(
    points: DataFrame, periods: DataFrame, key_columns: Sequence[str], date_column: str
) -> DataFrame:
    """Range-join each point to the periods of the same key that contain its date. Reversed periods match nothing.

    Periods are exploded into one row per date bin they overlap, and the bin is part of the join key. A point is
    therefore compared only with nearby periods, and a hot key is spread across its bins. Very long periods, such as
    open-ended ones, are replicated only to the bins in which their key has points.
    """
    first_bin = _date_bin("first_day")
    last_bin = _date_bin("last_day")
    is_long = last_bin - first_bin >= MAX_BINS
    short_period_bins = when(
        expr("first_day <= last_day") & ~is_long, sequence(first_bin, last_bin)
    )
    points = points.withColumn("_bin", _date_bin(date_column))
    long_periods = periods.filter(is_long).join(
        points.select(*key_columns, "_bin").distinct(), list(key_columns)
    )
    binned = union_by_name(
        [
            periods.withColumn("_bin", explode(short_period_bins)),
            long_periods.filter(col("_bin").between(first_bin, last_bin)),
        ]
    )
    candidates = points.join(binned, [*key_columns, "_bin"])
    return candidates.filter(f"{date_column} BETWEEN first_day AND last_day").drop(
        "_bin"
    )


def find_overlapping_pairs(
    periods: DataFrame, key_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Find each pair of overlapping periods within a key exactly once.

    Returns the key, the two rows as the structs ``earlier`` and ``later``, and the ``first_day`` and ``last_day`` of
    the overlap. ``id_column`` must be unique among periods with the same key and start day. Two periods overlap if
    and only if one contains the start of the other, so cost scales with the overlaps, not with all pairs of a key.
    """
    row_struct = struct(
        *(column for column in periods.columns if column not in key_columns)
    )
    starts = periods.select(
        *key_columns, col("first_day").alias("_start"), row_struct.alias("later")
    )
    ranges = periods.select(
        *key_columns, "first_day", "last_day", row_struct.alias("earlier")
    )
    pairs = join_points_to_periods(starts, ranges, key_columns, "_start").filter(
        f"first_day < _start OR earlier.{id_column} < later.{id_column}"
    )
    return pairs.selectExpr(
        *key_columns,
        "earlier",
        "later",
        "_start AS first_day",
        "least(last_day, later.last_day) AS last_day",
    )


def with_slot_range(periods: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Number each key's distinct start days from 1, and add the ``first_slot`` and ``last_slot`` a period covers.

    This is coordinate compression: two periods of a key overlap if and only if they share a slot, and there are far
    fewer slots than days.
    """
    endpoints = periods.selectExpr(
        *key_columns, "stack(2, first_day, 1, last_day, 0) AS (day, starts)"
    )
    running_window = (
        Window.partitionBy(*key_columns)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start_flags = endpoints.groupBy(*key_columns, "day").agg(
        F.max("starts").alias("starts")
    )
    slots = start_flags.select(
        *key_columns,
        "day",
        F.sum("starts").over(running_window).cast("int").alias("slot"),
    )
    for bound in ("first", "last"):
        periods = periods.join(
            slots.toDF(*key_columns, f"{bound}_day", f"{bound}_slot"),
            [*key_columns, f"{bound}_day"],
        )
    return periods


def min_overlapping_value(
    periods: DataFrame,
    value_periods: DataFrame,
    key_columns: Sequence[str],
    value_column: str,
) -> DataFrame:
    """Add the minimum ``value_column`` of the ``value_periods`` each period overlaps, dropping periods with none.

    Both inputs must come from the same :func:`with_slot_range` result. To avoid a pairwise join, the values are
    aggregated into one array per key, indexed by slot, and each period takes the minimum of its own slice.
    """
    exploded = value_periods.selectExpr(
        *key_columns, value_column, "explode(sequence(first_slot, last_slot)) AS slot"
    )
    min_by_slot = exploded.groupBy(*key_columns, "slot").agg(
        F.min(value_column).alias(value_column)
    )
    sparse_arrays = min_by_slot.groupBy(*key_columns).agg(
        sort_array(collect_list(struct("slot", value_column))).alias("known")
    )
    padding_sql = (
        "array_repeat(NULL, entry.slot - coalesce(get(known, place - 1).slot, 0) - 1)"
    )
    dense_array_sql = f"flatten(transform(known, (entry, place) -> concat({padding_sql}, array(entry.{value_column}))))"
    dense_arrays = sparse_arrays.selectExpr(
        *key_columns, f"{dense_array_sql} AS _lowest"
    )
    range_min = expr(
        "array_min(slice(_lowest, first_slot, last_slot - first_slot + 1))"
    )
    joined = periods.join(
        materialize(dense_arrays, "slots"), list(key_columns)
    ).withColumn(value_column, range_min)
    return joined.drop("_lowest").dropna(subset=[value_column])
