"""Stay periods and bed availability."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bunkhouse.operators.periods import count_active_periods
from bunkhouse.sources.tables import Tables


def stay_periods(tables: Tables) -> DataFrame:
    """Return room assignments with their date columns renamed to ``first_day`` and ``last_day``."""
    return tables["room_assignments"].withColumnsRenamed(
        {"assigned_from": "first_day", "assigned_to": "last_day"}
    )


def resident_stays(tables: Tables) -> DataFrame:
    """Return stays with the student id from their application, regardless of application status."""
    stays = stay_periods(tables).join(tables["applications"], "application_id")
    return stays.select(
        "assignment_id", "student_id", "room_id", "first_day", "last_day"
    )


def rooms_with_free_beds(tables: Tables, first_day: date, last_day: date) -> DataFrame:
    """Return available rooms with ``free_beds`` on every day of a period. Non-overlapping stays count as one bed."""
    # Stays that overlap both the period and each other also overlap within the period, so no clipping is needed.
    stays = stay_periods(tables).filter(
        (col("first_day") <= last_day) & (col("last_day") >= first_day)
    )
    peak_occupancy = (
        count_active_periods(stays, ["room_id"])
        .groupBy("room_id")
        .agg(F.max("active").alias("peak"))
    )
    rooms = (
        tables["rooms"]
        .filter("room_status = 'Available'")
        .join(peak_occupancy, "room_id", "left")
    )
    return rooms.selectExpr(
        "*", "int(greatest(capacity - coalesce(peak, 0), 0)) AS free_beds"
    ).filter("free_beds > 0")
