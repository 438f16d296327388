"""Hash-partition large tables into plain Parquet folders, so that a small change rewrites few files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from bunkhouse.model.spec import TableSpec
from bunkhouse.operators.rows import union_by_name
from bunkhouse.sources import folders
from bunkhouse.sources.releases import Area, TableFiles

ROWS_PER_BUCKET = 2_000_000


def bucket_count(row_count: int) -> int:
    """Return the number of buckets needed, rounded up to a power of two so a growing table is rarely rebucketed."""
    return 1 << (max(row_count - 1, 0) // ROWS_PER_BUCKET).bit_length()


def _bucket_id(spec: TableSpec, num_buckets: int) -> Column:
    return pmod(xxhash64(*(spec.bucket_by or spec.key)), lit(num_buckets)).alias(
        "bucket"
    )


def affected_bucket_paths(
    files: TableFiles, spec: TableSpec, df: DataFrame
) -> list[str]:
    """Return the paths of the buckets that the rows hash to. Collects at most one id per bucket to the driver."""
    if files.buckets == 1:
        return files.paths
    partition_names = {
        f"bucket={bucket_id}"
        for (bucket_id,) in df.select(_bucket_id(spec, files.buckets))
        .distinct()
        .collect()
    }
    return [path for path in files.paths if path.rpartition("/")[2] in partition_names]


def write_buckets(
    area: Area,
    spec: TableSpec,
    df: DataFrame,
    num_buckets: int,
    retained: DataFrame | None = None,
) -> list[str]:
    """Write rows to new folders, one per non-empty bucket. A skewed bucket is written by several tasks.

    Existing rows passed as ``retained`` are included in the same write without being shuffled.
    """
    retained_dfs = [] if retained is None else [retained]
    if num_buckets == 1:
        return [area.write(spec.name, union_by_name([df, *retained_dfs]))]
    bucketed, *retained_dfs = (
        part.select("*", _bucket_id(spec, num_buckets)) for part in (df, *retained_dfs)
    )
    path = area.write(
        spec.name,
        union_by_name([bucketed.hint("rebalance", "bucket"), *retained_dfs]),
        "bucket",
    )
    return [f"{path}/{name}" for name in folders.list_names(area.spark, path)]
