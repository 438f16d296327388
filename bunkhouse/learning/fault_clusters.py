"""Clustering of rooms by their distribution of maintenance issues.

Issue types are free text, so they do not map to a fixed-length feature vector. Instead, k-means runs on a long-format
table of (room, issue, share). Centroids are also a DataFrame, and only a few values per cluster reach the driver.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    zip_with,
)

from bunkhouse.functions.text import normalize_text
from bunkhouse.sources.scratch import materialize, materialize_with_metric
from bunkhouse.sources.tables import open_tables

# Convergence tolerance: stop once reassignment would reduce the total squared distance by less than this fraction.
MIN_IMPROVEMENT = 0.005
ROUNDING_ERROR = 1e-12
# Fixed-point scale. Distance terms are summed as integers so that identical profiles get exactly equal distances.
SCALE = 1e18


def _aggregate_per_cluster(clusters: int, agg_template: str) -> Column:
    return array(
        *(expr(agg_template.format(cluster=cluster)) for cluster in range(clusters))
    )


def _materialize_clusters(
    members: DataFrame, clusters: int
) -> tuple[DataFrame, Column]:
    """Materialize ``members`` and return it with an array of room counts per cluster. Each room's shares sum to one."""
    room_counts = _aggregate_per_cluster(
        clusters, "round(sum(IF(cluster_id = {cluster}, share, 0)))"
    )
    members, sizes = materialize_with_metric(members, "cluster-members", room_counts)
    return members, lit([size or 1.0 for size in sizes])


def _initialize_clusters(shares: DataFrame, clusters: int) -> tuple[DataFrame, Column]:
    """Initialize clusters by variance partitioning (Su and Dy, 2007).

    Repeatedly find the cluster and issue with the largest sum of squared errors (SSE), and split that cluster at its
    mean share of the issue.
    """
    members, sizes = _materialize_clusters(
        shares.withColumn("cluster_id", lit(0)), clusters
    )
    for new_id in range(1, clusters):
        mean = F.sum("share") / sizes[col("cluster_id")]
        sse = F.round(expr("sum(share * share)") - F.sum("share") * mean, 9)
        issue_stats = members.groupBy("cluster_id", "issue").agg(
            mean.alias("mean"), sse.alias("spread")
        )
        split = (
            issue_stats.filter("spread > 0")
            .orderBy(desc("spread"), "cluster_id", "issue")
            .first()
        )
        if split is None:
            break
        in_split = (col("cluster_id") == split.cluster_id) & (
            col("issue") == split.issue
        )
        above_mean = members.filter(in_split & (col("share") > split.mean)).select(
            "room_id", lit(new_id).alias("new")
        )
        reassigned = members.join(above_mean, "room_id", "left").withColumn(
            "cluster_id", coalesce("new", "cluster_id")
        )
        members, sizes = _materialize_clusters(reassigned.drop("new"), clusters)
    return members, sizes


def _squared_distances(members: DataFrame, sizes: Column, clusters: int) -> DataFrame:
    """Return each room with ``squares``, an array of its squared distances to every cluster centroid."""
    sums = _aggregate_per_cluster(clusters, "sum(IF(cluster_id = {cluster}, share, 0))")
    means = members.groupBy("issue").agg(
        zip_with(sums, sizes, lambda total, size: total / size).alias("centre")
    )
    squared_norms = _aggregate_per_cluster(
        clusters, "coalesce(sum(centre[{cluster}] * centre[{cluster}]), 0)"
    )
    centroids, norms = materialize_with_metric(means, "centres", squared_norms)
    # An issue missing from a room contributes its squared centroid coordinate. Start from the centroid's squared norm
    # and correct for the issues that are present.
    corrections = _aggregate_per_cluster(
        clusters,
        f"sum(bigint(share * (share - 2 * centre[{{cluster}}]) * {SCALE})) / {SCALE}",
    )
    squares = zip_with(
        lit(norms),
        corrections,
        lambda norm, correction: greatest(norm + correction, lit(0.0)),
    )
    return (
        members.join(centroids, "issue")
        .groupBy("room_id", "cluster_id")
        .agg(squares.alias("squares"))
    )


def cluster_rooms_by_faults(
    spark: SparkSession, data_dir: str, clusters: int = 4, min_requests: int = 5
) -> DataFrame:
    """Cluster rooms with at least ``min_requests`` requests by issue distribution, to plan preventive maintenance.

    ``distance`` is the Euclidean distance to the cluster centroid over all issues, including rare ones.
    """
    requests = open_tables(spark, data_dir)["maintenance_requests"]
    totals = requests.groupBy("room_id").agg(count("*").alias("requests_count"))
    eligible_rooms = materialize(
        totals.filter(col("requests_count") >= min_requests), "busy-rooms"
    )
    counts = requests.groupBy(
        "room_id", normalize_text("issue_type").alias("issue")
    ).count()
    shares = counts.join(eligible_rooms, "room_id").selectExpr(
        "room_id", "issue", "count / requests_count AS share"
    )

    members, sizes = _initialize_clusters(shares, clusters)
    costs = expr(
        "array(coalesce(sum(squares[cluster_id]), 0), coalesce(sum(array_min(squares)), 0))"
    )
    while True:
        rooms, (cost, best_cost) = materialize_with_metric(
            _squared_distances(members, sizes, clusters), "distances", costs
        )
        if cost - best_cost <= MIN_IMPROVEMENT * cost + ROUNDING_ERROR:
            distance = "sqrt(squares[cluster_id]) AS distance"
            return rooms.join(eligible_rooms, "room_id").selectExpr(
                "room_id", "requests_count", "cluster_id", distance
            )
        nearest = rooms.selectExpr(
            "room_id",
            "int(array_position(squares, array_min(squares))) - 1 AS cluster_id",
        )
        members, sizes = _materialize_clusters(
            members.drop("cluster_id").join(nearest, "room_id"), clusters
        )
