"""Repair duration prediction and maintenance request forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    expr,
    get,
    lit,
    log1p,
    months_between,
    when,
)

from bunkhouse.functions.dates import completion_days, month_start
from bunkhouse.functions.numbers import or_zero
from bunkhouse.functions.text import normalize_text
from bunkhouse.learning.effects import add_effects
from bunkhouse.learning.payment_risk import CURRENT_YEAR_START
from bunkhouse.operators.densify import densify
from bunkhouse.sources.scratch import materialize, materialize_with_metric
from bunkhouse.sources.tables import open_tables

DURATION_FACTORS = (["issue"], ["month"], ["assigned_staff_id"])
DURATION_SHRINKAGE = 3

FORECAST_START = date(2025, 6, 1)
# Number of requests at which an issue's own seasonality gets the same weight as the global seasonality.
SEASON_SHRINKAGE = 50


def predict_completion_days(
    spark: SparkSession, data_dir: str, cutoff: date = CURRENT_YEAR_START
) -> DataFrame:
    """Predict the duration of each request made on or after ``cutoff``, training on repairs completed before it.

    Issue, month and staff member each have a multiplicative effect on a baseline duration. Fitting on a log scale
    keeps a few very slow repairs from inflating the predictions.
    """
    requests = open_tables(spark, data_dir)["maintenance_requests"].select(
        "maintenance_id",
        "request_date",
        "assigned_staff_id",
        normalize_text("issue_type").alias("issue"),
        F.month("request_date").alias("month"),
        completion_days().alias("actual_days"),
        when(col("completed_date") < cutoff, log1p(completion_days())).alias("label"),
    )
    requests, baseline = materialize_with_metric(requests, "durations", avg("label"))
    fitted = add_effects(
        requests.withColumn("estimate", lit(baseline or 0.0)),
        DURATION_FACTORS,
        DURATION_SHRINKAGE,
    )
    return fitted.filter(col("request_date") >= cutoff).selectExpr(
        "maintenance_id",
        "actual_days",
        "greatest(expm1(estimate), 0) AS predicted_days",
    )


def forecast_monthly_requests(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast requests per issue for twelve months from ``start`` (the first of a month), alongside the actuals.

    An issue's annual level is its request count over the last twelve months, scaled by a damped trend: half the
    overall year-over-year growth on a log scale. That total is distributed across months by the issue's seasonality,
    blended with the global seasonality.
    """
    requests = open_tables(spark, data_dir)["maintenance_requests"]
    month_offset = (
        months_between(month_start("request_date"), lit(start))
        .cast("int")
        .alias("ahead")
    )
    by_month = (
        requests.select(normalize_text("issue_type").alias("issue"), month_offset)
        .groupBy("issue", expr("pmod(ahead, 12) AS month"))
        .agg(
            expr("count_if(ahead < 0) AS past"),
            expr("count_if(ahead BETWEEN -12 AND -1) AS last_year"),
            expr("count_if(ahead BETWEEN -24 AND -13) AS year_before"),
            expr("count_if(ahead BETWEEN 0 AND 11) AS actual_requests"),
        )
    )
    by_month = materialize(by_month, "monthly-requests")
    growth = by_month.selectExpr(
        "sqrt(least(coalesce(try_divide(sum(last_year), sum(year_before)), 1), 2))"
    ).scalar()
    global_seasonality = by_month.selectExpr(
        f"array({', '.join(f'try_divide(sum(IF(month = {month}, past, 0)), sum(past))' for month in range(12))})"
    ).scalar()

    issues = by_month.groupBy("issue").agg(
        F.sum("past").alias("seen"), F.sum("last_year").alias("level")
    )
    grid = densify(
        by_month, "issue", "month", expr("sequence(0, 11)"), issues.filter("seen > 0")
    )
    smoothed_count = (
        coalesce("past", lit(0)) + get(global_seasonality, "month") * SEASON_SHRINKAGE
    )
    return grid.select(
        "issue",
        add_months(lit(start), "month").alias("month_start"),
        or_zero("actual_requests"),
        (
            col("level") * growth * smoothed_count / (col("seen") + SEASON_SHRINKAGE)
        ).alias("forecast_requests"),
    )
