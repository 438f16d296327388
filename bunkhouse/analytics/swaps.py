"""Bed swaps that move residents into their preferred room type."""

import sys
from datetime import date

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    pandas_udf,
    sort_array,
    struct,
)

from bunkhouse.functions.dates import is_stay_active
from bunkhouse.operators.ordered import with_row_number
from bunkhouse.sources.scratch import materialize
from bunkhouse.sources.tables import open_tables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SwapRequest = tuple[int, int]


def _find_improving_cycle(
    demand: dict[SwapRequest, int], granted: dict[SwapRequest, int]
) -> list[tuple[SwapRequest, int]]:
    """Use Bellman-Ford to find a cycle of room types that grants (+1) more requests than it revokes (-1)."""
    residual_edges = [
        (*request, request, 1)
        for request in demand
        if granted[request] < demand[request]
    ]
    residual_edges += [
        (*reversed(request), request, -1) for request in demand if granted[request]
    ]
    gain = {room_type: 0 for request in demand for room_type in request}
    predecessors, updated_node = {}, None
    for _ in gain:
        updated_node = None
        for source, target, request, sign in residual_edges:
            if gain[source] + sign > gain[target]:
                gain[target], predecessors[target], updated_node = (
                    gain[source] + sign,
                    (source, request, sign),
                    target,
                )
    if updated_node is None:
        return []
    path = []
    while updated_node not in path:
        path.append(updated_node)
        updated_node = predecessors[updated_node][0]
    return [
        predecessors[room_type][1:] for room_type in path[path.index(updated_node) :]
    ]


def maximize_swaps(demand: dict[SwapRequest, int]) -> dict[SwapRequest, int]:
    """Grant as many swap requests as possible such that every vacated bed is refilled.

    Both ``demand`` and the result map (current room type, preferred room type) to a number of residents.
    """
    granted = dict.fromkeys(demand, 0)
    while cycle := _find_improving_cycle(demand, granted):
        bottleneck = min(
            demand[request] - granted[request] if sign > 0 else granted[request]
            for request, sign in cycle
        )
        for request, sign in cycle:
            granted[request] += sign * bottleneck
    return granted


def _compute_swap_quotas(request_counts: DataFrame) -> DataFrame:
    """Replace the ``count`` of each dormitory's swap requests with the number that can be granted.

    A dormitory has at most one entry per pair of room types, so its entries fit in one row regardless of how many
    residents it has.
    """

    @pandas_udf("array<bigint>")
    def granted_counts_udf(batch: pd.Series) -> pd.Series:
        def grant_requests(rows) -> list[int]:
            demand = {
                (row["room_type_id"], row["preferred_room_type_id"]): row["count"]
                for row in rows
            }
            return list(maximize_swaps(demand).values())

        return batch.map(grant_requests)

    requests = sort_array(
        collect_list(struct("room_type_id", "preferred_room_type_id", "count"))
    )
    dormitories = (
        request_counts.groupBy("dormitory_id")
        .agg(requests.alias("wishes"))
        .filter("size(wishes) > 1")
    )
    requests_with_quotas = arrays_zip("wishes", granted_counts_udf("wishes"))
    quotas = dormitories.select(
        "dormitory_id", inline(requests_with_quotas).alias("wish", "count")
    )
    return quotas.select(
        "dormitory_id", "wish.room_type_id", "wish.preferred_room_type_id", "count"
    )


def room_swap_cycles(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Plan bed swap cycles within each dormitory that give as many residents as possible their preferred room type.

    Quotas are computed from aggregate counts per dormitory and pair of room types, then filled in ``assignment_id``
    order. The nth resident to enter a room type takes the bed of the nth resident to leave it.
    """
    tables = open_tables(spark, data_dir)
    as_of = tables.run_date(as_of)
    swap_keys = ["dormitory_id", "room_type_id", "preferred_room_type_id"]
    residents = (
        tables["room_assignments"]
        .filter(is_stay_active(as_of))
        .join(tables["applications"], "application_id")
    )
    mismatched = residents.join(tables["rooms"], "room_id").filter(
        "room_type_id != preferred_room_type_id"
    )
    candidates = with_row_number(
        mismatched.select("assignment_id", *swap_keys),
        swap_keys,
        ["assignment_id"],
        "place",
    )

    quotas = _compute_swap_quotas(candidates.groupBy(*swap_keys).count())
    for offset_col, partition_col, order_col in (
        ("left_before", "room_type_id", "preferred_room_type_id"),
        ("entered_before", "preferred_room_type_id", "room_type_id"),
    ):
        window = Window.partitionBy("dormitory_id", partition_col).orderBy(order_col)
        quotas = quotas.withColumn(
            offset_col, F.sum("count").over(window) - col("count")
        )

    selected = candidates.join(materialize(quotas, "swap-quotas"), swap_keys).filter(
        "place <= count"
    )
    move_outs = selected.selectExpr(
        "dormitory_id",
        "room_type_id AS bed_type",
        "left_before + place AS bed",
        "assignment_id AS takes_bed_of",
    )
    move_ins = selected.selectExpr(
        "dormitory_id",
        "preferred_room_type_id AS bed_type",
        "entered_before + place AS bed",
        "assignment_id",
    )
    swaps = move_ins.join(move_outs, ["dormitory_id", "bed_type", "bed"]).select(
        "assignment_id", "takes_bed_of"
    )
    return candidates.join(swaps, "assignment_id", "left").select(
        "assignment_id", *swap_keys, "takes_bed_of"
    )
