"""Resident analytics: application funnel, stays, cohort retention and moves between dormitories."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    datediff,
    explode,
    expr,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    sequence,
    year,
)

from bunkhouse.analytics.stays import resident_stays
from bunkhouse.functions.dates import housing_year, month_start
from bunkhouse.functions.numbers import exact_mean, or_zero, percentage
from bunkhouse.functions.sketches import distinct_sketch
from bunkhouse.operators.graph import page_rank
from bunkhouse.operators.ordered import with_lag
from bunkhouse.operators.periods import days, find_overlapping_pairs
from bunkhouse.sources.scratch import materialize
from bunkhouse.sources.tables import open_tables


def overlapping_student_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stays for the same student that overlap by at least one day."""
    tables = open_tables(spark, data_dir)
    pairs = find_overlapping_pairs(
        resident_stays(tables), ["student_id"], "assignment_id"
    )
    return pairs.join(tables["students"], "student_id").select(
        least("earlier.assignment_id", "later.assignment_id").alias(
            "first_assignment_id"
        ),
        greatest("earlier.assignment_id", "later.assignment_id").alias(
            "second_assignment_id"
        ),
        "student_code",
        col("first_day").alias("overlap_from"),
        col("last_day").alias("overlap_to"),
        days().alias("overlap_days"),
        expr("earlier.room_id = later.room_id AS same_room"),
    )


def application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications at each funnel stage (applied, approved, housed, paid) by month and preferred room type."""
    tables = open_tables(spark, data_dir)
    paid_assignments = (
        tables["payments"]
        .filter("payment_status = 'Paid'")
        .selectExpr("assignment_id", "true AS paid")
        .distinct()
    )
    stays = (
        tables["room_assignments"]
        .join(paid_assignments, "assignment_id", "left")
        .join(tables["rooms"], "room_id")
    )
    preferred_types = tables["room_types"].selectExpr(
        "room_type_id AS preferred_room_type_id", "room_type_name"
    )
    return (
        tables["applications"]
        .join(stays, "application_id", "left")
        .join(preferred_types, "preferred_room_type_id")
        .groupBy(month_start("application_date").alias("month_start"), "room_type_name")
        .agg(
            count("*").alias("applied"),
            expr("count_if(application_status = 'Approved') AS approved"),
            count("assignment_id").alias("housed"),
            expr("count_if(room_type_id = preferred_room_type_id) AS got_preferred"),
            count("paid").alias("paid"),
            exact_mean(datediff("assigned_from", "application_date")).alias(
                "avg_wait_days"
            ),
        )
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by first housing year and study program, counting residents in each year they start a stay."""
    tables = open_tables(spark, data_dir)
    cohort_keys = ["cohort_year", "study_program"]
    return (
        resident_stays(tables)
        .groupBy("student_id")
        .agg(collect_set(housing_year("first_day")).alias("years"))
        .join(tables["students"], "student_id")
        .select(
            "study_program",
            array_min("years").alias("cohort_year"),
            explode("years").alias("year"),
        )
        .groupBy(*cohort_keys, expr("year - cohort_year AS years_later"))
        .agg(count("*").alias("residents"))
        .withColumn(
            "cohort_size", F.max("residents").over(Window.partitionBy(*cohort_keys))
        )
        .withColumn(
            "retention_rate",
            percentage(col("residents"), col("cohort_size"), precision=10),
        )
    )


def approx_distinct_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct residents per city and calendar year, merging materialized HLL sketches for the subtotals."""
    tables = open_tables(spark, data_dir)
    room_locations = tables["rooms"].join(tables["dormitories"], "dormitory_id")
    years = explode(sequence(year("first_day"), year("last_day")))
    residents = (
        resident_stays(tables)
        .join(room_locations, "room_id")
        .select("city", "student_id", years.alias("year_number"))
    )
    sketches = residents.groupBy("city", "year_number").agg(
        distinct_sketch("student_id").alias("sketch")
    )
    return (
        materialize(sketches, "resident-sketches")
        .cube("city", "year_number")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'city_year', 'city', 'year', 'all') AS level_name"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("residents"),
        )
        .select("level_name", "city", "year_number", "residents")
    )


def dormitory_move_rank(
    spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score dormitories with PageRank over the graph of moves between each student's consecutive stays."""
    tables = open_tables(spark, data_dir)
    stays = resident_stays(tables).join(tables["rooms"], "room_id")
    destinations = stays.selectExpr(
        "student_id", "first_day", "assignment_id", "dormitory_id AS destination"
    )
    transitions = with_lag(
        destinations,
        ["student_id"],
        ["first_day", "assignment_id"],
        "destination",
        "origin",
    )
    grouped_moves = transitions.filter("origin != destination").groupBy(
        "origin", "destination"
    )
    edges = materialize(grouped_moves.agg(count("*").alias("weight")), "moves")

    endpoints = edges.selectExpr(
        "stack(2, destination, weight, 0L, origin, 0L, weight) AS (vertex, arrived, departed)"
    )
    weighted_degrees = endpoints.groupBy("vertex").agg(
        F.sum("arrived").alias("moves_in"), F.sum("departed").alias("moves_out")
    )
    vertices = tables["dormitories"].selectExpr("dormitory_id AS vertex", "dorm_code")
    scored = page_rank(vertices, edges, steps, damping).join(
        weighted_degrees, "vertex", "left"
    )
    return scored.select(
        "dorm_code", or_zero("moves_in"), or_zero("moves_out"), "score"
    )
