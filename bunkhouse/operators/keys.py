"""Surrogate id generation and lookup by natural key."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from bunkhouse.model.spec import Lookup, TableSpec

ID_BUCKETS = 16384

# Returns the parent table's DataFrame for key lookups.
ParentReader = Callable[[TableSpec], DataFrame]


def assign_ids(
    df: DataFrame, id_column: str, key: Sequence[str], last_id: int
) -> DataFrame:
    """Assign a unique id above ``last_id`` to every row without one. ``key`` must uniquely identify those rows.

    Rows are hash-bucketed by key, and ids within a bucket increase in steps of the bucket count. This takes one
    evenly distributed shuffle, and the ids are deterministic regardless of partitioning or task retries.
    They are not consecutive.
    """
    if id_column not in df.columns:
        df = df.withColumn(id_column, lit(None).cast("bigint"))
    bucket = f"pmod(xxhash64({', '.join(key)}), {ID_BUCKETS})"
    row_number = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {id_column}, {', '.join(key)})"
    new_id = expr(
        f"{last_id}L + (bigint({row_number}) - 1) * {ID_BUCKETS} + {bucket} + 1"
    )
    return df.withColumn(id_column, coalesce(id_column, new_id))


def resolve_codes(
    df: DataFrame, lookups: Iterable[Lookup], read_parent: ParentReader
) -> DataFrame:
    """Replace natural keys with the parents' surrogate ids, dropping rows with a null or unmatched key.

    These are deliberately plain inner joins: Spark broadcasts a small parent table and otherwise splits skewed
    partitions.
    """
    for lookup in lookups:
        parent = lookup.parent
        parent_ids = read_parent(parent).selectExpr(
            f"{parent.code} AS {lookup.code_column}",
            f"{parent.id} AS {lookup.id_column}",
        )
        df = df.join(parent_ids, lookup.code_column).drop(lookup.code_column)
    return df
