"""Allocate free beds to applicants by numbering both and joining on queue position."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from bunkhouse.analytics.stays import resident_stays, rooms_with_free_beds
from bunkhouse.operators.ordered import with_row_number, with_preceding_sum
from bunkhouse.operators.periods import with_slot_range
from bunkhouse.operators.rows import (
    first_per_key,
    last_per_key,
    create_small_dataframe,
    union_by_name,
)
from bunkhouse.sources.scratch import materialize, materialize_with_metric
from bunkhouse.sources.tables import Tables, open_tables

PRIORITY_ORDER = ("application_date", "application_id")
ROOMMATE_GROUP_KEY = ["room_type_id", "old_room_id", "slot"]


def _waitlisted_applicants(tables: Tables, *statuses: str) -> DataFrame:
    """Return each student's earliest application that has one of ``statuses`` and no stay.

    The preferred room type is aliased to ``room_type_id``.
    """
    unassigned = (
        tables["applications"]
        .filter(col("application_status").isin(*statuses))
        .join(tables["room_assignments"], "application_id", "left_anti")
        .selectExpr(
            "student_id", *PRIORITY_ORDER, "preferred_room_type_id AS room_type_id"
        )
    )
    return first_per_key(unassigned, ["student_id"], PRIORITY_ORDER)


def allocate_by_priority(
    queue: DataFrame, rooms: DataFrame, capacity_expr: str, group_cols: Sequence[str]
) -> DataFrame:
    """Allocate rooms in application order, cheapest first, adding ``queue_position`` and ``room_id``.

    Queue entries are matched to rooms on ``group_cols``. The SQL expression ``capacity_expr`` gives the number of
    entries a room can take. ``room_id`` is null once capacity is exhausted.
    """
    available_rooms = rooms.selectExpr(
        *group_cols, "monthly_price", "room_id", f"{capacity_expr} AS places"
    ).filter("places > 0")
    room_offsets = with_preceding_sum(
        available_rooms, group_cols, ["monthly_price", "room_id"], "places", "before"
    )
    slots = room_offsets.selectExpr(
        *group_cols,
        "room_id",
        "explode(sequence(before + 1, before + places)) AS queue_position",
    )
    return with_row_number(queue, group_cols, PRIORITY_ORDER, "queue_position").join(
        slots, [*group_cols, "queue_position"], "left"
    )


def allocate_waiting_applications(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Allocate the beds free on ``as_of`` to pending applicants by preferred room type, in application order."""
    tables = open_tables(spark, data_dir)
    as_of = tables.run_date(as_of)
    rooms = rooms_with_free_beds(tables, as_of, as_of)
    return (
        allocate_by_priority(
            _waitlisted_applicants(tables, "Pending"),
            rooms,
            "free_beds",
            ["room_type_id"],
        )
        .join(tables["room_types"], "room_type_id")
        .join(tables["rooms"], "room_id", "left")
        .select(
            "application_id",
            "student_id",
            "room_type_name",
            "queue_position",
            "room_code",
            "monthly_price",
        )
    )


def _remaining_capacity(rooms: DataFrame, allocations: DataFrame) -> DataFrame:
    """Subtract the allocated beds from each room's ``free_beds``."""
    joined = rooms.join(allocations.groupBy("room_id").count(), "room_id", "left")
    return joined.withColumn("free_beds", expr("free_beds - coalesce(count, 0)")).drop(
        "count"
    )


def _assign_room_types(applicants: DataFrame, rooms: DataFrame) -> DataFrame:
    """Assign applicants their preferred ``room_type_id``, falling back to the type of the cheapest remaining bed."""
    first_pass = materialize(
        allocate_by_priority(applicants, rooms, "free_beds", ["room_type_id"]), "wishes"
    )
    matched = first_pass.dropna(subset=["room_id"])
    unmatched = first_pass.filter("room_id IS NULL").select(
        "student_id", *PRIORITY_ORDER, lit(0).alias("anywhere")
    )
    remaining_rooms = _remaining_capacity(rooms, matched).withColumn("anywhere", lit(0))
    fallback = allocate_by_priority(
        unmatched, remaining_rooms, "free_beds", ["anywhere"]
    ).join(rooms, "room_id")
    return materialize(
        union_by_name(df.select(*applicants.columns) for df in (matched, fallback)),
        "admitted",
    )


def _roommate_groups(admitted: DataFrame, stays: DataFrame) -> DataFrame:
    """Group admitted applicants of the same room type who shared a room on any of their move-in dates.

    Two such applicants were roommates if and only if they share a group, which avoids enumerating pairs.
    """
    slotted_stays = with_slot_range(
        materialize(admitted.join(stays, "student_id"), "homes"),
        ["room_type_id", "room_id"],
    )
    slot_expr = "explode(sequence(first_slot, last_slot)) AS slot"
    return slotted_stays.selectExpr(
        *admitted.columns, "room_id AS old_room_id", slot_expr
    ).distinct()


def _allocate_largest_groups(candidates: DataFrame, rooms: DataFrame) -> DataFrame:
    """Allocate rooms to the largest subgroups of each room type, keeping one roommate group per applicant.

    Groups are ranked identically for all applicants, so the top group keeps all its members and at least one
    subgroup is allocated.
    """
    max_sizes = candidates.groupBy("room_type_id").agg(F.max("party").alias("party"))
    largest_groups = candidates.join(max_sizes, ["room_type_id", "party"]).withColumn(
        "lot", xxhash64(*ROOMMATE_GROUP_KEY)
    )
    deduplicated = last_per_key(
        largest_groups, ["student_id"], ["lot", *ROOMMATE_GROUP_KEY]
    )
    subgroups = (
        with_row_number(deduplicated, ROOMMATE_GROUP_KEY, PRIORITY_ORDER, "place")
        .groupBy(*ROOMMATE_GROUP_KEY, "party", expr("(place - 1) DIV party"))
        .agg(
            sort_array(collect_list("student_id")).alias("members"),
            F.min(struct(*PRIORITY_ORDER)).alias("senior"),
        )
        .filter("size(members) = party")
        .select("room_type_id", "members", "senior.*")
    )
    allocations = allocate_by_priority(
        subgroups,
        rooms.join(max_sizes, "room_type_id"),
        "free_beds DIV party",
        ["room_type_id"],
    )
    allocated_members = allocations.dropna(subset=["room_id"]).selectExpr(
        "*", "posexplode(members) AS (place, student_id)"
    )
    return allocated_members.selectExpr(
        "room_id",
        "student_id",
        "members[(place + 1) % size(members)] AS former_roommate_id",
    )


def _allocate_former_roommates(
    admitted: DataFrame, stays: DataFrame, rooms: DataFrame
) -> DataFrame:
    """Iteratively allocate shared rooms to former roommates until no remaining pair fits in a room.

    ``party`` is the subgroup size: the roommate group's size, capped at the most free beds in any room of its type.
    Unallocated applicants are retried in a smaller subgroup or another roommate group.
    """
    unallocated = materialize(_roommate_groups(admitted, stays), "households")
    allocations = [
        create_small_dataframe(
            rooms.sparkSession,
            [],
            "room_id bigint, student_id bigint, former_roommate_id bigint",
        )
    ]
    while True:
        max_free_beds = rooms.groupBy("room_type_id").agg(
            F.max("free_beds").alias("beds")
        )
        group_sizes = (
            unallocated.groupBy(*ROOMMATE_GROUP_KEY)
            .count()
            .join(max_free_beds, "room_type_id")
        )
        subgroup_sizes = group_sizes.selectExpr(
            *ROOMMATE_GROUP_KEY, "least(count, beds) AS party"
        ).filter("party > 1")
        candidates, candidate_count = materialize_with_metric(
            unallocated.join(subgroup_sizes, ROOMMATE_GROUP_KEY), "options", count("*")
        )
        if not candidate_count:
            return union_by_name(allocations)
        allocations.append(
            materialize(_allocate_largest_groups(candidates, rooms), "reunited")
        )
        unallocated = candidates.drop("party").join(
            allocations[-1], "student_id", "left_anti"
        )
        rooms = materialize(
            _remaining_capacity(rooms, allocations[-1]).filter("free_beds > 1"),
            "free-rooms",
        )


def plan_year_allocation(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Allocate beds to all waitlisted applicants for the next academic year (1 September to 30 June) in one batch.

    Eligible applicants have a pending or approved application without a stay, and no bed in that year yet.
    The criteria, in priority order, are:

    1. Room preference. Each type's beds go to its earliest applicants; the rest fall back to other types, if available.
    2. Former roommates assigned the same type share a room again, largest groups first, subject to capacity.
    3. Price. Within a type the cheapest beds go first: to those groups, then to all others, each by waiting time.

    Returns one row per applicant, with a null room for unallocated applicants.
    """
    tables = open_tables(spark, data_dir)
    as_of = tables.run_date(as_of)
    year = as_of.year + (as_of.month >= 9)
    first_day = date(year, 9, 1)
    last_day = date(year + 1, 6, 30)
    stays = resident_stays(tables)
    assigned = stays.filter(
        (col("first_day") <= last_day) & (col("last_day") >= first_day)
    ).select("student_id")
    unassigned = _waitlisted_applicants(tables, "Pending", "Approved").join(
        assigned.distinct(), "student_id", "left_anti"
    )
    applicants = materialize(unassigned, "applicants")
    available_rooms = rooms_with_free_beds(tables, first_day, last_day)
    rooms = materialize(
        available_rooms.select("room_id", "room_type_id", "monthly_price", "free_beds"),
        "free-rooms",
    )

    admitted = _assign_room_types(applicants, rooms)
    group_allocations = _allocate_former_roommates(admitted, stays, rooms)
    remaining = admitted.join(group_allocations, "student_id", "left_anti")
    individual_allocations = allocate_by_priority(
        remaining,
        _remaining_capacity(rooms, group_allocations),
        "free_beds",
        ["room_type_id"],
    ).select("student_id", "room_id")

    room_details = (
        tables["rooms"]
        .join(tables["dormitories"], "dormitory_id")
        .join(tables["room_types"], "room_type_id")
    )
    allocations = (
        union_by_name([group_allocations, individual_allocations])
        .join(room_details, "room_id")
        .drop("room_type_id")
    )
    preferred_types = tables["room_types"].selectExpr(
        "room_type_id", "room_type_name AS preferred_room_type"
    )
    return (
        applicants.join(tables["students"], "student_id")
        .join(allocations, "student_id", "left")
        .join(preferred_types, "room_type_id")
        .select(
            "application_id",
            "student_id",
            "student_code",
            datediff(lit(as_of), "application_date").alias("waiting_days"),
            "preferred_room_type",
            "room_code",
            "dorm_code",
            "room_type_name",
            "monthly_price",
            expr("room_type_name <=> preferred_room_type AS got_preferred"),
            "former_roommate_id",
        )
    )
