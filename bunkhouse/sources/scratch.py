"""Materialize intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from bunkhouse.sources.parquet import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="bunkhouse-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path under ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    return f"{_checkpoint_root(spark)}/bunkhouse/{label}-{uuid4().hex}"


def write_with_metrics(df: DataFrame, path: str, **metrics: Column) -> dict:
    """Write rows to a new Parquet folder and return the named aggregate metrics, computed in the same pass."""
    observation = Observation()
    df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    ).write.parquet(path)
    return observation.get


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss and gives Spark accurate sizes for planning later joins.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_compact(df: DataFrame, label: str) -> DataFrame:
    """Like :func:`materialize`, with stronger compression for intermediate tables about as large as the job's input."""
    path = scratch_folder(df.sparkSession, label)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, object]:
    """Like :func:`materialize`, but also return one aggregate metric without a second scan."""
    path = scratch_folder(df.sparkSession, label)
    value = write_with_metrics(df, path, value=metric)["value"]
    return df.sparkSession.read.schema(df.schema).parquet(path), value
