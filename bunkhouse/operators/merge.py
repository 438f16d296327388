"""Merge operations for tables that cannot be updated in place.

A merge has two phases. The first computes a *change set*: the table's columns plus ``change``, which marks each row
as inserted, updated or deleted. The second applies it. In between, the change set can be written, counted and
validated. Most incoming rows are unchanged, so it is usually far smaller than the table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, when

from bunkhouse.operators.rows import any_of, differs_from_struct, last_per_key

CHANGE_TYPE_COLUMN = "change"
KEY_COUNT_COLUMN = "copies"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deterministically keep one row per key, recording the key's original row count in ``copies``."""
    value_columns = [column for column in df.columns if column not in key]
    if not value_columns:
        return df.groupBy(*key).agg(count("*").alias(KEY_COUNT_COLUMN))
    deduplicated = df.groupBy(*key).agg(
        expr(f"max(struct({', '.join(value_columns)})) AS _row"),
        count("*").alias(KEY_COUNT_COLUMN),
    )
    return deduplicated.selectExpr(*key, "_row.*", KEY_COUNT_COLUMN)


def classify_changes(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Classify each source row as inserted, updated or unchanged by comparing the columns common to both sides.

    The comparison is null-safe. Target-only columns, such as the id, are carried over and are null for new keys.
    """
    common_columns = [
        column
        for column in source.columns
        if column in target.columns and column not in key
    ]
    target_only_columns = [
        column for column in target.columns if column not in source.columns
    ]
    existing = target.selectExpr(
        *key, *target_only_columns, f"struct({', '.join(common_columns)}) AS _stored"
    )
    change_type = (
        when(isnull("_stored"), INSERTED)
        .when(differs_from_struct("_stored", common_columns), UPDATED)
        .otherwise(UNCHANGED)
    )
    return (
        source.join(existing, list(key), "left")
        .withColumn(CHANGE_TYPE_COLUMN, change_type)
        .drop("_stored")
    )


def upsert_changes(
    target: DataFrame, source: DataFrame, key: Sequence[str], may_repeat: bool = True
) -> DataFrame:
    """Return the change set that inserts new keys and overwrites existing ones, including with nulls.

    A duplicate source key yields one row with ``copies`` above 1, so the caller can reject it. Deduplication runs
    before the join, so a hot key cannot overload one task. It sorts entire rows, so pass ``may_repeat=False`` to skip
    it when the source keys are known to be unique.
    """
    if not may_repeat:
        return classify_changes(target, source, key).filter(
            f"{CHANGE_TYPE_COLUMN} != '{UNCHANGED}'"
        )
    classified = classify_changes(target, deduplicate_by_key(source, key), key)
    return classified.filter(
        f"{CHANGE_TYPE_COLUMN} != '{UNCHANGED}' OR {KEY_COUNT_COLUMN} > 1"
    )


def insert_changes(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the change set that inserts new keys only. Existing rows are kept, and the source is deduplicated."""
    new_rows = (
        deduplicate_by_key(source, key)
        .drop(KEY_COUNT_COLUMN)
        .join(target, list(key), "left_anti")
    )
    return new_rows.withColumn(CHANGE_TYPE_COLUMN, lit(INSERTED))


def versioned_upsert_changes(
    target: DataFrame, source: DataFrame, key: Sequence[str], version_column: str
) -> DataFrame:
    """Return the change set that upserts the highest version of each key, regardless of arrival order.

    An existing row with a null version is overwritten by any matching source row.
    """
    existing = target.select(*key, struct(version_column).alias("_stored"))
    latest = last_per_key(source, key, [version_column]).join(
        existing, list(key), "left"
    )
    newer = latest.filter(
        f"_stored.{version_column} IS NULL OR _stored.{version_column} < {version_column}"
    )
    return newer.withColumn(
        CHANGE_TYPE_COLUMN, when(col("_stored").isNull(), INSERTED).otherwise(UPDATED)
    ).drop("_stored")


def increment_changes(
    totals: DataFrame, deltas: DataFrame, key: Sequence[str], count_column: str
) -> DataFrame:
    """Return the change set that adds ``deltas``, which may be negative, to the totals for each key.

    Only keys with a non-zero net delta are looked up. A row is deleted when its ``count_column`` reaches 0.
    """
    measures = [column for column in totals.columns if column not in key]
    net_deltas = deltas.groupBy(*key).agg(
        *(F.sum(name).alias(f"_{name}") for name in measures)
    )
    changed = net_deltas.filter(any_of(f"_{name} != 0" for name in measures)).join(
        totals, list(key), "left"
    )
    change_type = f"IF({count_column} IS NULL, '{INSERTED}', IF({count_column} + _{count_column} = 0, '{DELETED}', '{UPDATED}')) AS {CHANGE_TYPE_COLUMN}"
    return changed.selectExpr(
        *key,
        *(f"coalesce({name}, 0) + _{name} AS {name}" for name in measures),
        change_type,
    )


def delete_changes(
    target: DataFrame, snapshot: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the change set that deletes target rows whose key is missing from a full snapshot."""
    snapshot_keys = snapshot.select(*key).distinct()
    return target.join(snapshot_keys, list(key), "left_anti").withColumn(
        CHANGE_TYPE_COLUMN, lit(DELETED)
    )


def replace_changes(outdated: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the change set that deletes ``outdated`` and inserts ``recomputed`` without comparing them."""
    return outdated.withColumn(CHANGE_TYPE_COLUMN, lit(DELETED)).unionByName(
        recomputed.withColumn(CHANGE_TYPE_COLUMN, lit(INSERTED))
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply a change set to the target. The target is not shuffled as long as Spark can broadcast the changed keys."""
    unchanged = target.join(changes, list(key), "left_anti").selectExpr(*target.columns)
    return unchanged.union(
        changes.filter(f"{CHANGE_TYPE_COLUMN} != '{DELETED}'").selectExpr(
            *target.columns
        )
    )
