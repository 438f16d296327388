"""Graph algorithms as iterative joins. Each iteration is checkpointed to shared storage to survive executor loss."""

import sys
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from bunkhouse.operators.rows import union_by_name
from bunkhouse.sources.scratch import materialize, materialize_with_metric

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of Arrow edge batches a task processes at once, which bounds its memory use.
MAX_BUFFERED_BATCHES = 200


def min_component_labels(a: np.ndarray, b: np.ndarray, num_vertices: int) -> np.ndarray:
    """Label each vertex index below ``num_vertices`` with the smallest index in its connected component."""
    root = np.arange(num_vertices)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each local connected component as a star centred on the vertex with the lowest hash."""
    while chunk := list(islice(batches, MAX_BUFFERED_BATCHES)):
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        vertices, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.concatenate([hash_a, hash_b])[first_indices])
        vertices = vertices[hash_order]
        endpoints = np.argsort(hash_order)[endpoints]
        centres = vertices[min_component_labels(*np.split(endpoints, 2), len(vertices))]
        yield pa.record_batch(
            {"a": centres[centres != vertices], "b": vertices[centres != vertices]}
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``vertex`` of the undirected edges (``a``, ``b``) with a representative vertex as its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every vertex into the one
    with the lowest hash among itself and its neighbours. On average this removes a constant fraction of the vertices,
    so even a long chain converges in a logarithmic number of iterations. Each task first resolves the components of
    its own edges locally, which saves most of the final iterations.
    """
    mappings = []

    def simplify_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
        canonical = (
            edges_df.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        hashed = canonical.selectExpr(
            "*",
            *(
                f"xxhash64({len(mappings)}, {column}) AS hash_{column}"
                for column in canonical.columns
            ),
        )
        return materialize_with_metric(
            hashed.mapInArrow(_to_star_edges, canonical.schema), "edges", count("*")
        )

    edges, num_edges = simplify_edges(edges)
    while num_edges:
        candidates = edges.selectExpr("explode(array(a, b)) AS vertex", "a AS offer")
        representative = expr(
            f"min_by(offer, xxhash64({len(mappings)}, offer)) AS component"
        )
        mapping = materialize(
            candidates.groupBy("vertex").agg(representative), "merges"
        )
        mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges, num_edges = simplify_edges(
            relabelled.selectExpr("new_a AS a", "new_b AS b")
        )

    labels = mappings.pop() if mappings else edges.toDF("vertex", "component")
    for mapping in reversed(mappings):
        resolved = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = resolved.selectExpr(
            "vertex", "coalesce(final, component) AS component"
        )
    return labels


def nearest_sources(
    sources: DataFrame, expand_frontier: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a multi-source breadth-first search of an undirected graph from each ``vertex`` in ``sources``.

    ``expand_frontier`` takes rows of ``vertex`` and ``source`` and propagates each source to the vertex's neighbours,
    so no explicit edge list is needed. Returns each reachable ``vertex`` with its distance in ``hops`` and the lowest
    ``source`` at that distance. Runs one iteration per hop until the frontier is empty.
    """
    levels = []
    next_frontier = sources.selectExpr("vertex", "vertex AS source").distinct()
    while True:
        frontier, frontier_size = materialize_with_metric(
            next_frontier, "frontier", count("*")
        )
        levels.append(frontier)
        if not frontier_size:
            return union_by_name(
                level.withColumn("hops", lit(hops)) for hops, level in enumerate(levels)
            )
        # A visited neighbour is at most one level back, so the anti join only needs the last two levels.
        neighbours = (
            expand_frontier(frontier)
            .groupBy("vertex")
            .agg(F.min("source").alias("source"))
        )
        next_frontier = neighbours.join(
            union_by_name(levels[-2:]), "vertex", "left_anti"
        )


def page_rank(
    vertices: DataFrame, edges: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank score of each ``vertex`` over edges of ``origin``, ``destination`` and ``weight``.

    Scores of dangling vertices (no outgoing edges) are redistributed uniformly, so all scores sum to 1. The score
    not propagated along edges is thus the same for every vertex and is carried between iterations as a scalar.
    """
    out_weights = materialize(
        edges.groupBy("origin").agg(F.sum("weight").alias("outflow")), "outflow"
    )
    damped_weight = (col("weight") / col("outflow") * damping).alias("share")
    transitions = materialize(
        edges.join(out_weights, "origin").select(
            "origin", "destination", damped_weight
        ),
        "shares",
    )
    num_vertices = max(vertices.count(), 1)
    base_score = 1 / num_vertices
    contributions = vertices.selectExpr("vertex", "0D AS received").filter("false")
    for _ in range(num_iterations):
        joined = transitions.join(
            contributions.toDF("origin", "received"), "origin", "left"
        )
        contribution_sum = expr("sum(share * score) AS received")
        scored = joined.withColumn("score", coalesce("received", lit(0.0)) + base_score)
        by_vertex = scored.groupBy(col("destination").alias("vertex")).agg(
            contribution_sum
        )
        contributions, total_contribution = materialize_with_metric(
            by_vertex, "scores", F.sum("received")
        )
        base_score = (1 - (total_contribution or 0)) / num_vertices
    return vertices.join(contributions, "vertex", "left").select(
        *vertices.columns, (coalesce("received", lit(0.0)) + base_score).alias("score")
    )
