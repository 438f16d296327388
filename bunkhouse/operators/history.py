"""Slowly changing dimensions (SCD Type 2): one row per version of a key, with inclusive start and end dates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
)

from bunkhouse.operators.merge import CHANGE_TYPE_COLUMN, INSERTED, UPDATED
from bunkhouse.operators.periods import OPEN_END_DATE
from bunkhouse.operators.rows import differs_from_struct

START = "effective_start_date"
END = "effective_end_date"
CURRENT = "is_current"


def scd2_changes(
    history: DataFrame, source: DataFrame, key: Sequence[str], as_of: date
) -> DataFrame:
    """Return the SCD Type 2 change set that merges ``source``, which has one row per key, into ``history``.

    All non-key columns of ``source`` are tracked using null-safe comparison. A current version that differs is closed
    the day before ``as_of``, even if it only started on ``as_of``. Each source key then without a current version gets
    one effective from ``as_of``, with nulls in the remaining columns, such as its id. Keys absent from ``source`` are
    left unchanged.
    """
    tracked_columns = [column for column in source.columns if column not in key]
    current = history.filter(CURRENT).select(
        *key, struct(*history.columns).alias("_version")
    )

    closed_version = (
        col("_version")
        .withField(END, lit(as_of - timedelta(days=1)))
        .withField(CURRENT, lit(False))
        .withField(CHANGE_TYPE_COLUMN, lit(UPDATED))
    )
    values = {field.name: lit(None).cast(field.dataType) for field in history.schema}
    values |= {column: col(column) for column in source.columns}
    values |= {START: lit(as_of), CURRENT: lit(True), CHANGE_TYPE_COLUMN: lit(INSERTED)}
    new_version = struct(*(value.alias(name) for name, value in values.items()))

    changed = source.join(current, list(key), "left").filter(
        isnull("_version") | differs_from_struct("_version", tracked_columns)
    )
    return changed.select(inline(array_compact(array(closed_version, new_version))))


def validity_periods(history: DataFrame) -> DataFrame:
    """Return the versions with a non-empty validity period, adding its bounds as ``first_day`` and ``last_day``."""
    periods = history.withColumns(
        {"first_day": col(START), "last_day": coalesce(END, lit(OPEN_END_DATE))}
    )
    return periods.filter("first_day <= last_day")
