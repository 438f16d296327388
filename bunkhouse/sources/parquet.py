"""Write large Parquet tables with compact encoding, avoiding the sort on partitioned writes."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

MAX_OPEN_FILES = 32
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers until the last overlapping write ends, unless the session sets its own limit."""
    with _lock:
        manages_setting = (
            spark in _active_writes
            or spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None
        )
        if manages_setting:
            spark.conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if manages_setting:
            with _lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(MAX_OPEN_FILES_SETTING)


def _compact_encoding_options(df: DataFrame) -> dict[str, bool]:
    """Return options that disable size statistics and, for tables without strings, dictionary encoding.

    Spark does not read size statistics, and zstd alone compresses numeric tables about as well as dictionaries.
    """
    has_strings = any("string" in dtype for _, dtype in df.dtypes)
    return {"parquet.size.statistics.enabled": False} | (
        {} if has_strings else {"parquet.enable.dictionary": False}
    )


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write rows to a new folder. A task sorts them only if it writes more than ``MAX_OPEN_FILES`` partitions."""
    options = _compact_encoding_options(df) if partition_by else {}
    with _concurrent_file_writers(df.sparkSession) if partition_by else nullcontext():
        df.write.options(**options).partitionBy(*partition_by).parquet(
            path, compression="zstd"
        )
