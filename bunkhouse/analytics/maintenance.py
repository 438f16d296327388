"""Maintenance backlog, repeat faults, workload and cost. Request duration is derived from dates, not status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lead,
    percentile_approx,
    struct,
)

from bunkhouse.functions.dates import completion_days, month_start, months_spanning
from bunkhouse.functions.numbers import or_zero
from bunkhouse.model.feeds import MAINTENANCE_LINE
from bunkhouse.model.spec import MONEY
from bunkhouse.operators.densify import densify
from bunkhouse.operators.ordered import value_counts, with_rank
from bunkhouse.operators.rows import (
    differing_fields_sql,
    last_per_key,
    create_small_dataframe,
)
from bunkhouse.sources.deliveries import collect_load_dates
from bunkhouse.sources.scratch import materialize
from bunkhouse.sources.tables import open_tables

# Bounds the relative rank error of approximate percentiles at 0.1%.
PERCENTILE_ACCURACY = 1000


def request_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive snapshots to build a change log of added, removed and changed requests."""
    tables = open_tables(spark, data_dir)
    key_col, *attribute_cols = MAINTENANCE_LINE.columns
    load_dates = collect_load_dates(tables["event_feed"])
    load_calendar = create_small_dataframe(
        spark,
        list(zip([None, *load_dates], load_dates, [*load_dates[1:], None])),
        "date_before date, load_date date, date_after date",
    )
    feed_rows = tables.lines("maintenance").dropna(subset=[key_col])
    states = feed_rows.select(
        "load_date", key_col, "line_id", struct(*attribute_cols).alias("state")
    )

    # Deduplication leaves one row per request and delivery, so window partitions are small.
    request_window = Window.partitionBy(key_col).orderBy("load_date")
    transitions = last_per_key(states, ["load_date", key_col], ["line_id"]).select(
        "*",
        lag("state").over(request_window).alias("before"),
        lag("load_date").over(request_window).alias("seen_before"),
        lead("load_date").over(request_window).alias("seen_after"),
    )
    changed_cols_expr = differing_fields_sql("state", "before", attribute_cols)
    events = transitions.join(broadcast(load_calendar), "load_date").selectExpr(
        key_col,
        f"""stack(3,
            seen_before IS DISTINCT FROM date_before, load_date, 'added', NULL,
            seen_before = date_before AND state != before, load_date, 'changed', {changed_cols_expr},
            seen_after IS DISTINCT FROM date_after, date_after, 'removed', NULL
        ) AS (happened, day, change_type, changed_columns)""",
    )
    return events.filter("happened").selectExpr(
        "day AS load_date", key_col, "change_type", "changed_columns"
    )


def maintenance_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests opened, closed and still open per dormitory at each month end, with the oldest open date."""
    tables = open_tables(spark, data_dir)
    requests = tables["maintenance_requests"]
    latest_date = F.max(greatest("request_date", "completed_date"))
    months = requests.agg(months_spanning(F.min("request_date"), latest_date)).scalar()
    # Pre-aggregate requests that open and close in the same months, since they affect the backlog identically.
    cohorts = (
        requests.withColumns(
            {
                "opens": month_start("request_date"),
                "closes": month_start("completed_date"),
            }
        )
        .groupBy("room_id", "opens", "closes")
        .agg(count("*").alias("requests"), F.min("request_date").alias("oldest"))
        .join(tables["rooms"].join(tables["dormitories"], "dormitory_id"), "room_id")
        .groupBy("dorm_code", "opens", "closes")
        .agg(F.sum("requests").alias("requests"), F.min("oldest").alias("oldest"))
    )
    monthly = (
        cohorts.withColumn("until", coalesce("closes", array_max(months)))
        .withColumn("month_start", explode(months_spanning("opens", "until")))
        .groupBy("dorm_code", "month_start")
        .agg(
            expr("sum(requests) FILTER (WHERE opens = month_start) AS opened"),
            expr("sum(requests) FILTER (WHERE closes = month_start) AS closed"),
            expr(
                "sum(requests) FILTER (WHERE closes IS DISTINCT FROM month_start) AS backlog"
            ),
            expr(
                "min(oldest) FILTER (WHERE closes IS DISTINCT FROM month_start) AS oldest_open_date"
            ),
        )
    )
    return densify(monthly, "dorm_code", "month_start", months).select(
        "dorm_code",
        "month_start",
        or_zero("opened"),
        or_zero("closed"),
        or_zero("backlog"),
        "oldest_open_date",
    )


def repeat_faults(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Find requests raised up to ``within_days`` after a repair of the same room and issue, with the latest such repair."""
    requests = open_tables(spark, data_dir)["maintenance_requests"]
    fault_keys = ["room_id", "issue_type"]
    repair_expr = "struct(completed_date, maintenance_id, assigned_staff_id)"
    unpivot_expr = f"stack(2, request_date, NULL, completed_date, {repair_expr}) AS (request_date, repair)"
    events = requests.selectExpr(*fault_keys, unpivot_expr)
    # Aggregate to one row per fault and day so window partitions stay small even if requests are skewed to one room.
    daily = (
        events.dropna(subset=["request_date"])
        .groupBy(*fault_keys, "request_date")
        .agg(F.max("repair").alias("repair"))
    )
    preceding_window = (
        Window.partitionBy(*fault_keys)
        .orderBy("request_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recent_repairs = (
        daily.withColumn("repair", F.max("repair").over(preceding_window))
        .withColumn(
            "days_since_repair", datediff("request_date", "repair.completed_date")
        )
        .filter(col("days_since_repair") <= within_days)
    )
    return requests.join(recent_repairs, [*fault_keys, "request_date"]).selectExpr(
        "maintenance_id",
        *fault_keys,
        "request_date",
        "repair.maintenance_id AS previous_maintenance_id",
        "repair.assigned_staff_id AS previous_staff_id",
        "days_since_repair",
    )


def _median_days(requests: DataFrame) -> DataFrame:
    """Compute the exact median duration per ``staff_id`` from a histogram, as durations in days have low cardinality."""
    counts = (
        requests.select("staff_id", completion_days().alias("days"))
        .dropna()
        .groupBy("staff_id", "days")
        .count()
    )
    staff_window = Window.partitionBy("staff_id")
    cumulative_counts = counts.select(
        "*",
        F.sum("count").over(staff_window.orderBy("days")).alias("so_far"),
        F.sum("count").over(staff_window).alias("n"),
    )
    middle_sum_expr = "min(days) FILTER (WHERE 2 * so_far >= n) + min(days) FILTER (WHERE 2 * so_far > n)"
    return cumulative_counts.groupBy("staff_id").agg(
        expr(f"CAST(({middle_sum_expr}) * 0.5 AS decimal(10,2)) AS median_days")
    )


def staff_workload_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all staff within their home dormitory by the stays they assigned plus the requests they handled."""
    tables = open_tables(spark, data_dir)
    staff = tables["staff"].select("staff_id", "staff_code", "dormitory_id")
    requests = tables["maintenance_requests"].withColumnRenamed(
        "assigned_staff_id", "staff_id"
    )
    stays = tables["room_assignments"].withColumnRenamed(
        "assigned_by_staff_id", "staff_id"
    )
    request_counts = (
        requests.groupBy("staff_id", "room_id")
        .agg(
            count("*").alias("requests"),
            expr("count_if(maintenance_status = 'Open') AS open"),
        )
        .join(
            tables["rooms"].selectExpr("room_id", "dormitory_id AS site_id"), "room_id"
        )
        .join(staff, "staff_id")
        .groupBy("staff_id")
        .agg(
            F.sum("requests").alias("requests_count"),
            F.sum("open").alias("open_requests"),
            expr(
                "sum(requests) FILTER (WHERE site_id != dormitory_id) AS away_requests"
            ),
        )
    )
    count_cols = map(
        or_zero, ("stays_assigned", "requests_count", "open_requests", "away_requests")
    )
    workloads = (
        staff.join(
            stays.groupBy("staff_id").agg(count("*").alias("stays_assigned")),
            "staff_id",
            "left",
        )
        .join(request_counts, "staff_id", "left")
        .join(_median_days(requests), "staff_id", "left")
        .join(tables["dormitories"], "dormitory_id")
        .select("staff_code", "dorm_code", *count_cols, "median_days")
        .withColumn("idleness", -(col("stays_assigned") + col("requests_count")))
    )
    return with_rank(workloads, ["dorm_code"], "idleness", "workload_rank").drop(
        "idleness"
    )


def repair_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repairs whose cost exceeds Q3 + 3 * IQR for their issue type.

    Quartiles are exact and use the nearest-rank method: the sorted costs at positions ceil(n / 4) and ceil(3n / 4).
    """
    requests = open_tables(spark, data_dir)["maintenance_requests"]
    issue_counts = materialize(
        requests.groupBy("issue_type").agg(count("*").alias("n")), "issue-sizes"
    )
    thresholds = (
        value_counts(requests, ["issue_type"], "repair_cost")
        .join(issue_counts, "issue_type")
        .groupBy("issue_type")
        .agg(
            expr("max(repair_cost) FILTER (WHERE 4 * smaller < n) AS lower_quartile"),
            expr(
                "max(repair_cost) FILTER (WHERE 4 * smaller < 3 * n) AS upper_quartile"
            ),
        )
        .selectExpr(
            "*",
            "CAST(upper_quartile + 3 * (upper_quartile - lower_quartile) AS decimal(12,2)) AS cost_limit",
        )
    )
    outliers = requests.join(
        materialize(thresholds, "cost-limits"), "issue_type"
    ).filter("repair_cost > cost_limit")
    return outliers.select(
        "maintenance_id",
        "issue_type",
        "repair_cost",
        "lower_quartile",
        "upper_quartile",
        "cost_limit",
    )


def approx_repair_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of repair time and cost per issue type, in one pass."""
    requests = open_tables(spark, data_dir)["maintenance_requests"]
    measures = [
        completion_days().cast(MONEY).alias("days"),
        col("repair_cost").alias("cost"),
    ]
    return (
        requests.unpivot("issue_type", measures, "measure_name", "value")
        .dropna(subset=["value"])
        .groupBy("issue_type", "measure_name")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias(
                "p"
            ),
        )
        .selectExpr(
            "issue_type",
            "measure_name",
            "value_count",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
        )
    )
