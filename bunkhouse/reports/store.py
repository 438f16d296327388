"""Reports that read the operational store directly."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from bunkhouse.functions.dates import is_stay_active
from bunkhouse.functions.numbers import total
from bunkhouse.plans.star import summarize_requests
from bunkhouse.sources.tables import open_tables


def report_current_occupancy(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count rooms, active stays and beds as of a date, by dormitory name and room type.

    ``total_beds`` counts a room's capacity once per active stay, and once if it has none.
    """
    tables = open_tables(spark, data_dir)
    as_of = tables.run_date(as_of)
    active_stays = (
        tables["room_assignments"]
        .filter(is_stay_active(as_of))
        .groupBy("room_id")
        .agg(count("*").alias("stays"))
    )
    return (
        tables["rooms"]
        .join(active_stays, "room_id", "left")
        .join(tables["dormitories"], "dormitory_id")
        .join(tables["room_types"].drop("capacity"), "room_type_id")
        .groupBy("dorm_name", "room_type_name")
        .agg(
            count("*").alias("rooms_count"),
            F.sum(coalesce("stays", lit(0))).alias("active_assignments"),
            F.sum(coalesce("stays", lit(1)) * col("capacity")).alias("total_beds"),
        )
        .orderBy("dorm_name", "room_type_name")
    )


def report_payments_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum payments by status and billing month as stored, so a mid-month date forms its own group."""
    return (
        open_tables(spark, data_dir)["payments"]
        .groupBy("payment_month", "payment_status")
        .agg(
            count("*").alias("payments_count"),
            total("amount_paid").alias("total_amount"),
        )
        .orderBy("payment_month", "payment_status")
    )


def report_maintenance_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts and mean days to completion by issue type, ordered by descending request count."""
    requests = open_tables(spark, data_dir)["maintenance_requests"]
    by_issue = summarize_requests(requests, "issue_type").drop("repair_cost")
    return by_issue.orderBy(desc("requests_count"), "issue_type")
