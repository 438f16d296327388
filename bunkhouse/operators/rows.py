"""Helpers for unioning, comparing and deduplicating rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def any_of(predicates: Iterable[str]) -> Column:
    """Combine SQL predicates with OR. The result is false if there are none."""
    return expr(" OR ".join(f"({predicate})" for predicate in predicates) or "false")


def differs_from_struct(struct_column: str, columns: Iterable[str]) -> Column:
    """Check whether any column differs from the struct field of the same name, using null-safe comparison."""
    return any_of(
        f"{struct_column}.{column} IS DISTINCT FROM {column}" for column in columns
    )


def differing_fields_sql(left: str, right: str, fields: Iterable[str]) -> str:
    """Build SQL for a comma-separated list of the fields that differ between two structs, using null-safe comparison."""
    name_exprs = (
        f"IF({left}.{field} <=> {right}.{field}, NULL, '{field}')" for field in fields
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


def last_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each key's row with the highest ``order_by``. Unlike a window, an aggregate reduces hot keys map-side."""
    return _deduplicate_by_key(df, key_columns, order_by, F.max)


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each key's row with the lowest ``order_by``."""
    return _deduplicate_by_key(df, key_columns, order_by, F.min)


def _deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    other_columns = [
        column for column in df.columns if column not in (*key_columns, *order_by)
    ]
    deduplicated = df.groupBy(*key_columns).agg(
        agg_func(struct(*order_by, *other_columns)).alias("_row")
    )
    return deduplicated.select(*key_columns, "_row.*").select(*df.columns)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows. Uses Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
