"""Roommate graph analytics. Two students are roommates if their stays in the same room overlap by at least a day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, least

from bunkhouse.analytics.stays import resident_stays
from bunkhouse.operators.graph import connected_components, nearest_sources
from bunkhouse.operators.periods import (
    sessionize_periods,
    days,
    min_overlapping_value,
    merge_periods,
    find_overlapping_pairs,
    with_slot_range,
)
from bunkhouse.sources.scratch import materialize
from bunkhouse.sources.tables import open_tables


def roommate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of roommates with the number of distinct days and rooms they shared."""
    merged_stays = merge_periods(
        resident_stays(open_tables(spark, data_dir)), ["room_id", "student_id"]
    )
    overlaps = find_overlapping_pairs(merged_stays, ["room_id"], "student_id").select(
        least("earlier.student_id", "later.student_id").alias("first_student_id"),
        greatest("earlier.student_id", "later.student_id").alias("second_student_id"),
        "room_id",
        "first_day",
        "last_day",
    )
    overlaps = materialize(overlaps, "meetings")
    pair_keys = ["first_student_id", "second_student_id"]
    room_counts = overlaps.groupBy(*pair_keys).agg(
        count_distinct("room_id").alias("shared_rooms")
    )
    return (
        merge_periods(overlaps, pair_keys)
        .groupBy(*pair_keys)
        .agg(
            F.sum(days()).alias("shared_days"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
        .join(room_counts, pair_keys)
        .select(*pair_keys, "shared_days", "shared_rooms", "first_day", "last_day")
    )


def roommate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group students into connected components of the roommate graph, each identified by its lowest student id.

    Overlapping stays in a room are sessionized, and all students in a session are connected. One edge per stay, to a
    representative student of its session, therefore yields the same components as the full set of roommate pairs.
    """
    tables = open_tables(spark, data_dir)
    stays = resident_stays(tables)
    sessions = sessionize_periods(
        stays, ["room_id"], 0, F.min("student_id").alias("lowest")
    )
    representative = F.min("lowest").over(Window.partitionBy("room_id", "chain_start"))
    edges = stays.join(
        sessions.select("room_id", "first_day", representative.alias("b")),
        ["room_id", "first_day"],
    )
    components = connected_components(edges.selectExpr("student_id AS a", "b")).toDF(
        "student_id", "component"
    )

    members = materialize(components, "members")
    groups = members.groupBy("component").agg(
        F.min("student_id").alias("lowest"), count("*").alias("size")
    )
    student_groups = members.join(materialize(groups, "groups"), "component")
    return (
        tables["students"]
        .join(student_groups, "student_id", "left")
        .selectExpr(
            "student_id",
            "coalesce(lowest, student_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def pest_contact_distance(
    spark: SparkSession, data_dir: str, issue_type: str = "Pests"
) -> DataFrame:
    """Compute each student's roommate hops to the nearest reporter of an issue, to prioritize inspections."""
    tables = open_tables(spark, data_dir)
    stays_with_slots = with_slot_range(resident_stays(tables), ["room_id"])
    unvisited = stays_with_slots.selectExpr(
        "student_id AS vertex", "room_id", "first_slot", "last_slot"
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        # Frontier students already have their final distance, so exclude their stays from later hops.
        nonlocal unvisited
        labeled = materialize(unvisited.join(frontier, "vertex", "left"), "stays")
        unvisited = labeled.filter("source IS NULL").drop("source")
        return min_overlapping_value(
            unvisited, labeled.filter("source IS NOT NULL"), ["room_id"], "source"
        )

    reports = tables["maintenance_requests"].filter(col("issue_type") == issue_type)
    distances = nearest_sources(
        reports.selectExpr("reported_by_student_id AS vertex"), expand_frontier
    )
    return distances.selectExpr(
        "vertex AS student_id", "hops", "source AS nearest_source_id"
    )
