"""Revenue, receivables and margin analytics. Revenue is the billed amount, whether paid or pending."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    when,
    year,
)

from bunkhouse.analytics.stays import resident_stays, stay_periods
from bunkhouse.functions.dates import month_length, month_start, months_spanning
from bunkhouse.functions.numbers import or_zero, percentage, rounded_ratio, total
from bunkhouse.model.spec import TOTAL
from bunkhouse.operators.densify import densify
from bunkhouse.operators.history import validity_periods
from bunkhouse.operators.periods import overlap_days_in_month, join_points_to_periods
from bunkhouse.operators.rows import last_per_key, union_by_name
from bunkhouse.sources.scratch import materialize
from bunkhouse.sources.tables import Tables, open_tables

# SQL predicate for each aging bucket, with age measured in days since the billing month.
AGE_BANDS = {
    "not_due": "age < 0",
    "days_0_30": "age BETWEEN 0 AND 30",
    "days_31_90": "age BETWEEN 31 AND 90",
    "days_over_90": "age > 90",
}


def stay_payments(tables: Tables) -> DataFrame:
    """Join payments to their room assignments."""
    return tables["payments"].join(tables["room_assignments"], "assignment_id")


def _prices_as_of(tables: Tables, room_dates: DataFrame, date_col: str) -> DataFrame:
    """Look up the point-in-time ``room_key`` and ``price_then`` for distinct (room code, date) pairs.

    Dates with no valid room version are dropped. If versions overlap, the highest ``room_key`` takes precedence.
    """
    versions = validity_periods(tables["dim_room"]).selectExpr(
        "room_code", "first_day", "last_day", "room_key", "monthly_price AS price_then"
    )
    periods = last_per_key(
        versions, ["room_code", "first_day", "last_day"], ["room_key"]
    )
    matched_versions = join_points_to_periods(
        room_dates, periods, ["room_code"], date_col
    ).drop("first_day", "last_day")
    return materialize(
        last_per_key(matched_versions, ["room_code", date_col], ["room_key"]), "prices"
    )


def payments_at_historic_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payment with its room's price on the billing date, which is null if no version was valid then."""
    tables = open_tables(spark, data_dir)
    payments = stay_payments(tables).join(tables["rooms"], "room_id")
    join_keys = ["room_code", "payment_month"]
    payments = materialize(
        payments.select("payment_id", *join_keys, "amount_paid", "monthly_price"),
        "payments",
    )
    prices = _prices_as_of(
        tables, payments.select(*join_keys).distinct(), "payment_month"
    )
    return payments.join(prices, join_keys, "left").selectExpr(
        "payment_id",
        *join_keys,
        "amount_paid",
        "room_key",
        "price_then",
        "monthly_price AS price_now",
        "CAST(amount_paid - price_then AS decimal(12,2)) AS difference",
    )


def pending_payment_aging(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the outstanding balance by aging bucket for each student with a pending payment."""
    tables = open_tables(spark, data_dir)
    as_of = tables.run_date(as_of)
    is_pending = col("payment_status") == "Pending"
    amount = col("amount_paid")
    month = col("payment_month")
    measures = {
        "pending_count": count_if(is_pending),
        "pending_total": total(when(is_pending, amount)),
        **{
            bucket: total(when(is_pending & expr(predicate), amount))
            for bucket, predicate in AGE_BANDS.items()
        },
        "oldest_month": F.min(when(is_pending, month)),
        "last_paid_month": F.max(when(col("payment_status") == "Paid", month)),
    }
    return (
        tables["payments"]
        .join(resident_stays(tables), "assignment_id")
        .withColumn("age", datediff(lit(as_of), month))
        .groupBy("student_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .filter("pending_count > 0")
        .join(tables["students"], "student_id")
        .select("student_code", *measures)
    )


def dormitory_margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly revenue, repair cost and margin at the dormitory, district, city and overall levels.

    Revenue is attributed to the year the stay starts, and repair cost to the year of the request.
    """
    tables = open_tables(spark, data_dir)
    entries = union_by_name(
        [
            stay_payments(tables).selectExpr(
                "room_id",
                "year(assigned_from) AS year_number",
                "amount_paid AS revenue",
            ),
            tables["maintenance_requests"].selectExpr(
                "room_id", "year(request_date) AS year_number", "repair_cost"
            ),
        ]
    )
    sums = [
        total("revenue").alias("revenue"),
        total("repair_cost").alias("repair_cost"),
    ]
    by_room = entries.groupBy("room_id", "year_number").agg(*sums)
    by_dormitory = (
        by_room.join(tables["rooms"], "room_id")
        .groupBy("dormitory_id", "year_number")
        .agg(*sums)
    )
    rollup_cols = ["year_number", "city", "district", "dorm_code"]
    level_expr = "CASE grouping_id() WHEN 0 THEN 'dormitory' WHEN 1 THEN 'district' WHEN 3 THEN 'city' ELSE 'all' END"
    return (
        by_dormitory.join(tables["dormitories"], "dormitory_id")
        .select(*rollup_cols, "revenue", "repair_cost")
        .groupingSets(
            [rollup_cols[:depth] for depth in range(1, len(rollup_cols) + 1)],
            *rollup_cols,
        )
        .agg(expr(level_expr).alias("level_name"), *sums)
        .select("year_number", "level_name", *rollup_cols[1:], "revenue", "repair_cost")
        .withColumn("margin", (col("revenue") - col("repair_cost")).cast(TOTAL))
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per dormitory and billing month, with year-to-date, trailing-year and year-over-year metrics."""
    tables = open_tables(spark, data_dir)
    billed = (
        stay_payments(tables)
        .join(tables["rooms"].join(tables["dormitories"], "dormitory_id"), "room_id")
        .groupBy("dorm_code", month_start("payment_month").alias("month_start"))
        .agg(total("amount_paid").alias("revenue"))
    )
    months = (
        tables["payments"]
        .agg(months_spanning(F.min("payment_month"), F.max("payment_month")))
        .scalar()
    )
    monthly = densify(billed, "dorm_code", "month_start", months).select(
        "dorm_code", "month_start", or_zero("revenue")
    )

    dorm_window = Window.partitionBy("dorm_code").orderBy("month_start")
    ytd_window = Window.partitionBy("dorm_code", year("month_start")).orderBy(
        "month_start"
    )
    trend = monthly.select(
        "*",
        F.sum("revenue").over(ytd_window).cast(TOTAL).alias("year_to_date"),
        F.sum("revenue")
        .over(dorm_window.rowsBetween(-11, 0))
        .cast(TOTAL)
        .alias("trailing_year"),
        lag("revenue", 12).over(dorm_window).alias("year_before"),
    )
    growth = percentage(
        col("revenue") - col("year_before"), col("year_before"), precision=20
    )
    return trend.withColumn("growth_rate", growth)


def _priced_occupancy_intervals(tables: Tables) -> DataFrame:
    """Return each room's occupied intervals, split wherever the ``active`` stay count or ``price_then`` may change."""
    rooms = tables["rooms"].select("room_id", "room_code", "dormitory_id")
    boundary_template = (
        "stack(2, first_day, {0}, date_add(last_day, 1), -{0}) AS (day, step)"
    )
    stay_events = stay_periods(tables).selectExpr(
        "room_id", boundary_template.format(1)
    )
    price_events = (
        validity_periods(tables["dim_room"])
        .join(rooms, "room_code")
        .selectExpr("room_id", boundary_template.format(0))
    )
    deltas = (
        stay_events.union(price_events)
        .groupBy("room_id", "day")
        .agg(F.sum("step").alias("step"))
    )
    room_window = Window.partitionBy("room_id").orderBy("day")
    running_counts = deltas.withColumns(
        {
            "active": F.sum("step").over(room_window),
            "next_day": lead("day").over(room_window),
        }
    )
    intervals = materialize(
        running_counts.filter("active > 0").join(rooms, "room_id"), "stretches"
    )
    join_keys = ["room_code", "day"]
    priced = intervals.join(
        _prices_as_of(tables, intervals.select(join_keys), "day"), join_keys, "left"
    )
    return priced.withColumns(
        {"first_day": col("day"), "last_day": date_sub("next_day", 1)}
    )


def rent_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile earned and billed rent for each dormitory and month that has either, to detect revenue leakage.

    Rent is prorated daily from the monthly price in the room history. If versions overlap, the highest ``room_key``
    takes precedence. Days with no valid version earn no rent and are counted as ``unpriced_bed_days``.
    """
    tables = open_tables(spark, data_dir)
    rooms = tables["rooms"]
    # Intervals with the same dates are prorated identically, so aggregate them before exploding into months.
    earned = (
        _priced_occupancy_intervals(tables)
        .groupBy("dormitory_id", "first_day", "last_day")
        .agg(
            expr("sum(active * price_then) AS rent"),
            expr("sum(IF(price_then IS NULL, active, 0)) AS unpriced"),
        )
        .withColumn("month_start", explode(months_spanning("first_day", "last_day")))
        .withColumns(
            {
                f"{name}_days": col(name) * overlap_days_in_month()
                for name in ("rent", "unpriced")
            }
        )
    )
    billed = (
        stay_payments(tables)
        .join(rooms, "room_id")
        .select(
            "dormitory_id",
            month_start("payment_month").alias("month_start"),
            "amount_paid",
        )
    )
    prorated_rent = rounded_ratio(
        coalesce(F.sum("rent_days"), lit(0)), month_length("month_start"), precision=20
    )
    return (
        union_by_name([earned, billed])
        .groupBy("dormitory_id", "month_start")
        .agg(
            prorated_rent.alias("earned"),
            total("amount_paid").alias("billed"),
            F.sum("unpriced_days").alias("unpriced"),
        )
        .join(tables["dormitories"], "dormitory_id")
        .selectExpr(
            "dorm_code",
            "month_start",
            "earned",
            "billed",
            f"CAST(earned - billed AS {TOTAL}) AS unbilled",
            "coalesce(unpriced, 0) AS unpriced_bed_days",
        )
    )
