"""Transformations that derive the star schema from the operational store. This module does no file I/O."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    month,
    quarter,
    sort_array,
    when,
    year,
)

from bunkhouse.functions.dates import completion_days, date_key, month_start
from bunkhouse.functions.numbers import exact_mean, sum_money, percentage
from bunkhouse.functions.text import split_distinct, readable_name
from bunkhouse.model.warehouse import DIM_DATE, DIM_DORMITORY, DIM_FEATURE, DIM_STAFF
from bunkhouse.operators.densify import densify
from bunkhouse.operators.merge import insert_changes, upsert_changes
from bunkhouse.operators.rows import any_of, union_by_name
from bunkhouse.sources.tables import Tables

# The store has no room feature data, so the warehouse uses these built-in lists.
STANDARD_FEATURES = ("WIFI", "DESK")
SPECIAL_ROOM_FEATURES = {"R101": ("WIFI", "DESK", "PRIVATE_BATH")}

# The date expressions that populate the date dimension, by store table.
DATE_SOURCES = {
    "applications": ("application_date",),
    "room_assignments": ("assigned_from", "trunc(assigned_from, 'month')"),
    "maintenance_requests": ("request_date",),
}

# Takes a dimension and its source rows, and returns the change set that brings the dimension up to date.
ChangeDetector = Callable[[DataFrame, DataFrame], DataFrame]


def get_distinct_dates(
    store: Tables, table_names: Iterable[str] = DATE_SOURCES
) -> DataFrame:
    """Return the distinct dates in the given store tables as ``full_date``. Gaps are not filled."""
    dates = union_by_name(
        store[table].selectExpr(
            f"explode(array({', '.join(DATE_SOURCES[table])})) AS full_date"
        )
        for table in table_names
    )
    return dates.distinct()


def with_date_parts(dates: DataFrame) -> DataFrame:
    extractors = {
        "date_key": date_key,
        "month_number": month,
        "quarter_number": quarter,
        "year_number": year,
    }
    return dates.withColumns(
        {name: extract("full_date") for name, extract in extractors.items()}
    )


def find_date_changes(dim_date: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the change set that inserts missing dates into the date dimension. Dates are never deleted."""
    return with_date_parts(insert_changes(dim_date, dates, DIM_DATE.key))


def dormitory_changes(dim_dormitory: DataFrame, dormitories: DataFrame) -> DataFrame:
    """Return the SCD Type 1 change set for the dormitory dimension, which excludes the address."""
    return upsert_changes(
        dim_dormitory,
        dormitories.select("dorm_code", "dorm_name", "city", "district"),
        DIM_DORMITORY.key,
    )


def staff_changes(dim_staff: DataFrame, staff: DataFrame) -> DataFrame:
    """Return the SCD Type 1 change set for the staff dimension. ``full_name`` is null if either name part is null."""
    source_rows = staff.selectExpr(
        "staff_code", "concat(first_name, ' ', last_name) AS full_name", "position_name"
    )
    return upsert_changes(dim_staff, source_rows, DIM_STAFF.key)


def build_room_snapshot(store: Tables) -> DataFrame:
    """Return each room's code and its five SCD Type 2 tracked attributes."""
    return (
        store["rooms"]
        .join(store["dormitories"], "dormitory_id")
        .join(store["room_types"].drop("capacity"), "room_type_id")
        .select(
            "room_code",
            "dorm_name",
            "room_type_name",
            "capacity",
            "monthly_price",
            "room_status",
        )
    )


def built_in_feature_lists(rooms: DataFrame) -> DataFrame:
    """Return each room's built-in features as ``feature_codes``, pipe-delimited as in the room feed."""
    codes = lit("|".join(STANDARD_FEATURES))
    for room_code, features in SPECIAL_ROOM_FEATURES.items():
        codes = when(col("room_code") == room_code, "|".join(features)).otherwise(codes)
    return rooms.select(codes.alias("feature_codes"))


def extract_feature_codes(lists: DataFrame) -> DataFrame:
    """Explode ``feature_codes`` into distinct ``feature_code`` rows, dropping codes that exceed the length limit."""
    codes = lists.select(explode(split_distinct("feature_codes")).alias("feature_code"))
    is_invalid = any_of(
        rule.broken for rule in DIM_FEATURE.rules if rule.column == "feature_code"
    )
    return codes.filter(~is_invalid).distinct()


def with_feature_names(features: DataFrame) -> DataFrame:
    return features.withColumn("feature_name", readable_name("feature_code"))


def feature_changes(dim_feature: DataFrame, lists: DataFrame) -> DataFrame:
    """Return the change set that adds new features from ``lists`` to the insert-only feature dimension."""
    return with_feature_names(
        insert_changes(dim_feature, extract_feature_codes(lists), DIM_FEATURE.key)
    )


def rooms_with_dimension_keys(
    store: Tables, dim_dormitory: DataFrame, dim_room: DataFrame
) -> DataFrame:
    """Return each room's id and capacity, with the codes and surrogate keys of its dormitory and current version."""
    dormitories = store["dormitories"].join(dim_dormitory, "dorm_code")
    current_versions = dim_room.filter("is_current").select("room_code", "room_key")
    rooms = (
        store["rooms"]
        .join(dormitories, "dormitory_id")
        .join(current_versions, "room_code")
    )
    return rooms.select(
        "room_id", "capacity", "dorm_code", "dormitory_key", "room_code", "room_key"
    )


def _with_start_month(stays: DataFrame) -> DataFrame:
    return stays.withColumn("date_key", date_key(month_start("assigned_from")))


def start_month_keys(store: Tables) -> Column:
    """Return a sorted array of date keys for the months in which any stay starts. It is bounded at one key per month."""
    start_dates = store["room_assignments"].select("assigned_from").distinct()
    return (
        _with_start_month(start_dates).agg(sort_array(collect_set("date_key"))).scalar()
    )


def aggregate_billed_stays(store: Tables) -> DataFrame:
    """Aggregate ``occupied_beds`` and ``monthly_revenue`` for each ``room_id`` and ``date_key`` with billed stays.

    A stay counts in its start month only, once per payment, whether paid or pending.
    """
    return (
        _with_start_month(store["room_assignments"])
        .join(store["payments"], "assignment_id")
        .groupBy("room_id", "date_key")
        .agg(
            count("*").alias("occupied_beds"),
            sum_money("amount_paid").alias("monthly_revenue"),
        )
    )


def occupancy_rate() -> Column:
    """Return ``occupied_beds`` as a percentage of the room's ``capacity``. The result can exceed 100."""
    return percentage(col("occupied_beds"), col("capacity"), precision=18)


def build_occupancy_fact(store: Tables, rooms: DataFrame) -> DataFrame:
    """Build one row per room in :func:`rooms_with_dimension_keys` and month in :func:`start_month_keys`.

    Occupancy and revenue default to 0 where nothing was billed.
    """
    room_months = densify(
        aggregate_billed_stays(store),
        "room_id",
        "date_key",
        start_month_keys(store),
        rooms,
        cluster_by="dormitory_key",
    )
    return room_months.withColumn("rate", occupancy_rate()).selectExpr(
        "date_key",
        "dormitory_key",
        "room_key",
        "coalesce(occupied_beds, 0) AS occupied_beds",
        "capacity AS room_capacity",
        "capacity - least(coalesce(occupied_beds, 0), capacity) AS available_beds",
        "coalesce(rate, 0) AS occupancy_rate",
        "coalesce(monthly_revenue, 0) AS monthly_revenue",
    )


def summarize_requests(requests: DataFrame, *grain: str) -> DataFrame:
    """Aggregate request counts, repair cost and average completion time at the given grain.

    Completion is based on status and duration on dates, even where the two are inconsistent.
    """
    return requests.groupBy(*grain).agg(
        count("*").alias("requests_count"),
        count_if(col("maintenance_status") == "Completed").alias("completed_requests"),
        F.sum("repair_cost").alias("repair_cost"),
        exact_mean(completion_days()).alias("avg_completion_days"),
    )


def build_maintenance_fact(store: Tables, rooms: DataFrame) -> DataFrame:
    """Aggregate requests by day, room, ``staff_id`` and issue type, with keys from :func:`rooms_with_dimension_keys`.

    Aggregating before the join avoids skew when one room has a large share of all requests.
    """
    requests = store["maintenance_requests"].withColumnRenamed(
        "assigned_staff_id", "staff_id"
    )
    daily_summary = summarize_requests(
        requests, "request_date", "room_id", "staff_id", "issue_type"
    )
    return daily_summary.join(rooms, "room_id").withColumn(
        "date_key", date_key("request_date")
    )


def build_room_feature_bridge(
    dim_room: DataFrame, dim_feature: DataFrame, feature_codes: Sequence[str]
) -> DataFrame:
    """Link every current room version to each of the given features that exists in ``dim_feature``."""
    feature_keys = (
        dim_feature.filter(col("feature_code").isin(list(feature_codes)))
        .agg(collect_list("feature_key"))
        .scalar()
    )
    return dim_room.filter("is_current").select(
        "room_key", explode(feature_keys).alias("feature_key")
    )
