"""Bin packing of document pieces into as few training sequences as possible.

Pieces are hash-partitioned into pools of bounded size, and each pool is packed by an island-model genetic algorithm.
Each island runs as a task, and after every epoch its best packing migrates to the next island in a ring. The best
packing per pool is selected. Partially filled sequences are then repacked across pools so that unused capacity does
not accumulate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count_if,
    dense_rank,
    explode,
    expr,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bunkhouse.llm.genetic import Island
from bunkhouse.operators.rows import union_by_name
from bunkhouse.sources.scratch import materialize, materialize_with_metric

INDIVIDUAL_SCHEMA = pa.schema(
    {
        "pool": pa.int64(),
        "island": pa.int32(),
        "is_elite": pa.bool_(),
        "cost": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int32()),
        "bin_of": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm. Each island of each pool generates ``children`` packings per epoch."""

    pool_pieces: int = 8192
    islands: int = 2
    population: int = 4
    epochs: int = 2
    children: int = 40

    def __post_init__(self):
        if self.population < 2 or min(self.pool_pieces, self.islands, self.epochs) < 1:
            raise ValueError(
                "An evolution needs a pool, an island, an epoch and a population of two"
            )


def _run_epoch(
    individuals: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run one epoch on every island. The first epoch adds an initial population alongside the input packing."""

    def evolve_island(table: pa.Table) -> pa.Table:
        pool_id = table["pool"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths = table["lengths"].drop_null()[0].values.to_numpy()
        island = Island(
            lengths.astype(np.int64), capacity, seed=f"{pool_id}/{island_id}/{epoch}"
        )
        population = [
            island.packing(bins.values.to_numpy()) for bins in table["bin_of"]
        ]
        if not epoch:
            population += [
                island.founder(tighten=bool(island_id or i))
                for i in range(config.population)
            ]
        # Row order is nondeterministic, so break ties on the bin assignments.
        population.sort(key=lambda packing: (packing.cost(), packing.bin_of.tobytes()))
        evolved = [
            {
                "pool": pool_id,
                "island": island_id,
                "cost": packing.cost(),
                "bin_of": packing.bin_of.astype(np.int32),
            }
            for packing in island.evolve(
                population[: config.population], config.children
            )
        ]
        evolved[0].update(is_elite=True, lengths=lengths)
        return pa.Table.from_pylist(evolved, INDIVIDUAL_SCHEMA)

    return individuals.groupBy("pool", "island").applyInArrow(
        evolve_island, from_arrow_schema(INDIVIDUAL_SCHEMA)
    )


def _find_best_packings(
    pools: DataFrame, num_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the lowest-cost bin assignment (``bin_of``) found across the islands of each pool."""
    # This stage is compute-heavy on little data, so set the partition count explicitly instead of relying on AQE.
    num_partitions = min(
        num_pools * config.islands,
        int(pools.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    island_ids = explode(lit(list(range(config.islands))))
    individuals = pools.select("pool", island_ids.alias("island"), "lengths", "bin_of")
    next_island = (col("island") + 1) % config.islands
    destinations = when(col("is_elite"), array("island", next_island)).otherwise(
        array("island")
    )
    for epoch in range(config.epochs):
        if epoch:
            individuals = individuals.withColumn("island", explode(destinations))
        individuals = _run_epoch(
            individuals.repartition(num_partitions, "pool", "island"),
            epoch,
            capacity,
            config,
        )
    best_packing = min_by("bin_of", struct("cost", "island"))
    return (
        individuals.filter("is_elite").groupBy("pool").agg(best_packing.alias("bin_of"))
    )


def _repack(
    unfilled: DataFrame, num_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Repack partially filled sequences in ``num_pools`` pools, seeding each pool with its current packing."""
    pooled = unfilled.withColumn("pool", pmod(xxhash64("sequence_id"), lit(num_pools)))
    binned = pooled.withColumn(
        "bin", dense_rank().over(Window.partitionBy("pool").orderBy("sequence_id"))
    )
    grouped = binned.groupBy("pool").agg(
        sort_array(collect_list(struct("length", "key", "bin"))).alias("rows")
    )
    pool_arrays = grouped.selectExpr(
        "pool", "rows.key AS keys", "rows.length AS lengths", "rows.bin AS bin_of"
    )
    pools = materialize(pool_arrays, "pools")
    solved = pools.drop("bin_of").join(
        _find_best_packings(pools, num_pools, capacity, config), "pool"
    )
    placements = solved.select(
        "pool",
        inline(arrays_zip("keys", "lengths", "bin_of")).alias("key", "length", "bin"),
    )
    running_window = Window.partitionBy("pool", "bin").orderBy("key")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return placements.select(
        "key",
        "length",
        F.min("key").over(full_window).alias("sequence_id"),
        (F.sum("length").over(running_window) - col("length")).alias("offset"),
        (F.sum("length").over(full_window) == capacity).alias("is_full"),
    )


def pack(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` so that every sequence is contiguous from offset 0.

    Every row, including duplicates, is assigned exactly once, and other columns are preserved. The job fails if a
    ``length`` is null or not between 1 and ``capacity``. Each pool's packing is at least as good as best-fit decreasing.
    """
    length_error = raise_error(f"A piece must have 1 to {capacity} tokens")
    length = when(
        col("length").between(1, capacity), col("length").cast("int")
    ).otherwise(length_error)
    key = monotonically_increasing_id()
    rows = pieces.select(
        key.alias("key"), length.alias("length"), struct("*").alias("piece")
    )
    keyed, num_pending = materialize_with_metric(
        rows, "pieces", count_if(col("length") < capacity)
    )
    placements = keyed.selectExpr(
        "key",
        "length",
        "key AS sequence_id",
        "0L AS offset",
        f"length = {capacity} AS is_full",
    )
    finalized = []
    while num_pending:
        finalized.append(placements.filter("is_full"))
        num_pools = -(-num_pending // config.pool_pieces)
        repacked = _repack(
            placements.filter("NOT is_full"), num_pools, capacity, config
        )
        placements, num_remaining = materialize_with_metric(
            repacked, "placements", expr("count_if(NOT is_full)")
        )
        # Another pass is only worthwhile if it combines leftovers from multiple pools and has much less input.
        num_pending = (
            num_remaining if num_pools > 1 and num_remaining <= num_pending // 2 else 0
        )
    joined = keyed.join(
        union_by_name([*finalized, placements]).select("key", "sequence_id", "offset"),
        "key",
    )
    piece = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return joined.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and their ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
