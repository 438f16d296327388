"""Densification of sparse measures to one row per entity and period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    struct,
)


def densify(
    measures: DataFrame,
    key_column: str,
    period_column: str,
    periods: Column,
    entities: DataFrame | None = None,
    cluster_by: str | None = None,
) -> DataFrame:
    """Return one row per entity and period, filling missing measures with nulls.

    ``measures`` must have at most one row per key and period. ``periods`` is an array of calendar periods, such as a
    scalar subquery, and must include every period in ``measures``. Without ``entities``, only the keys present in
    ``measures`` are densified.

    Each entity's measures are collected into one array, bounded by the number of periods, and exploded last. The
    dense grid, by far the largest table here, is therefore never joined or shuffled. ``cluster_by`` first co-locates
    entities with the same value, splitting hot values across partitions, so that sums over the grid benefit from
    map-side aggregation.
    """
    measure_columns = [
        column
        for column in measures.columns
        if column not in (key_column, period_column)
    ]
    entry = struct(
        col(period_column).alias("period"), struct(*measure_columns).alias("found")
    )
    # Repartition first: collecting before the shuffle would wrap nearly every measure in a single-element array.
    collected = (
        measures.repartition(key_column)
        .groupBy(key_column)
        .agg(collect_list(entry).alias("_measures"))
    )
    if entities is not None:
        collected = entities.join(collected, key_column, "left")
    if cluster_by is not None:
        collected = collected.repartitionByRange(
            cluster_by, key_column
        ).sortWithinPartitions(cluster_by, key_column)
    entity_columns = [column for column in collected.columns if column != "_measures"]
    # array_union lists periods with measures first, so arrays_zip aligns those and pads the rest with nulls.
    entries = coalesce("_measures", array())
    cells = arrays_zip(
        array_union(entries["period"], periods).alias("period"),
        entries["found"].alias("found"),
    )
    grid = collected.select(*entity_columns, explode(cells).alias("_cell"))
    return grid.select(
        *entity_columns, col("_cell.period").alias(period_column), "_cell.found.*"
    )
