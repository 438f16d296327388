"""Skew-resistant window operations: running totals, ranks and lags within groups of any size.

Spark evaluates a window over a group in one task, however large the group. These operators first range-partition
the rows evenly by group and sort order, so a hot group spans many partitions. The window then runs per partition,
and state from each partition's last row is carried forward. That state is at most one row per partition, so it can
always be broadcast.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    last,
    lit,
    posexplode,
    spark_partition_id,
    struct,
)

from bunkhouse.sources.scratch import materialize, materialize_with_metric

_PARTITION_COLUMN = "_slice"
_last_non_null = partial(last, ignorenulls=True)


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Return the range-partitioned rows with their partition id, and an ordered window per partition and group."""
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        _PARTITION_COLUMN, spark_partition_id()
    )
    return partitioned, Window.partitionBy(_PARTITION_COLUMN, *group_by).orderBy(
        *order_by
    )


def _carry_column_name(column: str) -> str:
    return f"_handed_on_{column}"


def _carry_across_partitions(
    partitioned: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Add carry columns aggregating ``columns`` over the group's rows that end earlier partitions, or null if none."""
    # Range boundaries are based on sampling, so materialize once to keep the partition ids stable.
    partitioned, max_partition_id = materialize_with_metric(
        partitioned, "slices", F.max(_PARTITION_COLUMN)
    )
    if not max_partition_id:
        return partitioned.withColumns(
            {_carry_column_name(column): lit(None) for column in columns}
        )
    row = struct(*group_by, *order_by, struct(*columns).alias("_values"))
    bounds = partitioned.groupBy(_PARTITION_COLUMN).agg(
        array(F.min(row), F.max(row)).alias("ends")
    )
    boundary_rows = bounds.select(
        _PARTITION_COLUMN, posexplode("ends").alias("_is_last", "row")
    ).select(_PARTITION_COLUMN, "_is_last", "row.*")
    running_window = Window.partitionBy(*group_by).orderBy(
        _PARTITION_COLUMN, "_is_last"
    )
    last_values = expr("IF(_is_last = 1, _values, NULL)")
    carry_columns = {
        _carry_column_name(column): agg_func(last_values[column]).over(running_window)
        for column in columns
    }
    carry_df = (
        boundary_rows.withColumns(carry_columns)
        .filter("_is_last = 0")
        .select(_PARTITION_COLUMN, *group_by, *carry_columns)
    )
    return partitioned.join(broadcast(carry_df), [_PARTITION_COLUMN, *group_by], "left")


def with_preceding_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: Column | str,
    output_column: str,
) -> DataFrame:
    """Add the sum of ``weight`` over the group's preceding rows. Requires no nulls and no ties in ``order_by``."""
    weight = col(weight) if isinstance(weight, str) else weight
    partitioned, window = _range_partition(df, group_by, order_by)
    running_sums = partitioned.withColumn(
        output_column,
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    preceding_sum = (
        col(output_column)
        - weight
        + coalesce(_carry_column_name(output_column), lit(0))
    )
    return _carry_across_partitions(
        running_sums, group_by, order_by, [output_column], F.sum
    ).select(*df.columns, preceding_sum.alias(output_column))


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_preceding_sum(df, group_by, order_by, lit(1), output_column).withColumn(
        output_column, col(output_column) + 1
    )


def with_lag(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    column: str,
    output_column: str,
) -> DataFrame:
    """Add the previous row's value of a non-null ``column`` within each group, or null for the first row."""
    partitioned, window = _range_partition(df, group_by, order_by)
    lagged = partitioned.withColumn(output_column, lag(column).over(window))
    with_carry = _carry_across_partitions(
        lagged, group_by, order_by, [column], _last_non_null
    )
    return with_carry.select(
        *df.columns,
        coalesce(output_column, _carry_column_name(column)).alias(output_column),
    )


def fill_forward(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Forward-fill nulls in ``columns`` with the last preceding non-null value in the group."""
    partitioned, window = _range_partition(df, group_by, order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    filled = partitioned.withColumns(
        {column: _last_non_null(column).over(running_window) for column in columns}
    )
    with_carry = _carry_across_partitions(
        filled, group_by, order_by, columns, _last_non_null
    )
    return with_carry.withColumns(
        {column: coalesce(column, _carry_column_name(column)) for column in columns}
    ).select(df.columns)


def value_counts(
    df: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Return the row ``count`` and the number of rows with a ``smaller`` value, per group and distinct value."""
    return with_preceding_sum(
        df.groupBy(*group_by, value_column).count(),
        group_by,
        [value_column],
        "count",
        "smaller",
    )


def with_rank(
    df: DataFrame, group_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a smaller non-null value. Ties share a rank."""
    df = materialize(df, "ranked")
    ranks = value_counts(df, group_by, value_column).select(
        *group_by, value_column, (col("smaller") + 1).alias(output_column)
    )
    return df.join(ranks, [*group_by, value_column]).select(*df.columns, output_column)
