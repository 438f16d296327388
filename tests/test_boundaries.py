"""Boundary tests for quality checks and analytics jobs, with hand-computed results. All violations are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from bunkhouse.catalog import JOBS
from tests.rows import booking, maintenance_request, room, make_store, student
from tests.tables import to_sorted_tuples, write_tables

JUNE_8 = date(2026, 6, 8)
JUNE_15 = date(2026, 6, 15)


def sent(line: dict, day: date = JUNE_8) -> dict:
    return {"row_type": "student", "load_date": day} | line


def room_version(
    room_key: int, price: int, start_date: date, end_date: date | None
) -> dict:
    validity = {
        "effective_start_date": start_date,
        "effective_end_date": end_date,
        "is_current": end_date is None,
    }
    return room(
        1, room_key=room_key, dorm_name="Hall", monthly_price=Decimal(price), **validity
    )


STUDENT_LINES = [
    student(2, study_year=6, first_name="é" * 50, last_name=""),
    student(3, study_year=7, first_name="é" * 51, last_name=None),
    student(4, email=student(1)["email"]),
    student(4, email=student(1)["email"]),
]
EVENT_LINES = [
    sent(booking(1, assigned_to=date(2026, 1, 10), amount_paid=Decimal(0))),
    sent(booking(2, assigned_to=date(2026, 1, 9))),
    sent(
        booking(
            3, amount_paid=Decimal("-0.01"), payment_status="paid", student_code=" st1"
        )
    ),
    sent(maintenance_request(4, repair_cost=Decimal(25))),
    sent(maintenance_request(5, issue_type="Draught")),
    sent(
        maintenance_request(6, maintenance_code="MR4", repair_cost=Decimal(30)), JUNE_15
    ),
]
STAYS = [
    booking(
        1,
        assigned_from=date(2026, 3, 30),
        assigned_to=date(2026, 4, 30),
        payment_month=date(2026, 4, 1),
    ),
    booking(
        2,
        assigned_from=date(2026, 4, 21),
        assigned_to=date(2026, 4, 21),
        payment_month=date(2025, 4, 30),
    ),
]
STAYS[1]["amount_paid"] = Decimal(300)
VERSIONS = [
    room_version(1, 300, date(2026, 4, 1), date(2026, 5, 1)),
    room_version(2, 600, date(2026, 4, 21), None),
]
REQUESTS = [
    maintenance_request(1, completed_date=date(2026, 1, 31)),
    maintenance_request(2, issue_type="Mould", completed_date=date(2026, 3, 1)),
]

# Per job: the filter condition for its result, the columns to compare, and the expected rows.
EXPECTED = {
    "check_required_values": (
        "null_lines > 0",
        "column_name checked_lines null_lines",
        [("last_name", 4, 1)],
    ),
    "check_text_lengths": (
        "overlong_lines > 0",
        "column_name longest overlong_lines",
        [("first_name", 51, 1)],
    ),
    "check_value_ranges": (
        "true",
        "code bad_value",
        [("PY3", Decimal("-0.01")), ("ST3", 7)],
    ),
    "check_status_domains": ("true", "bad_value line_count", [("paid", 1)]),
    "check_date_order": ("true", "code days_early", [("AS2", 1)]),
    "check_repeated_codes": ("true", "code line_count variants", [("ST4", 2, 1)]),
    "check_unique_values": (
        "true",
        "column_name holders first_code last_code",
        [("email", 2, "ST1", "ST4")],
    ),
    "unresolved_lookups": ("true", "line_id code reason", [(3, " st1", "near")]),
    "merge_fact_maintenance": (
        "true",
        "issue_type repair_cost avg_completion_days outcome",
        [
            ("Draught", 10, None, "inserted"),
            ("Leak", 30, None, "updated"),
            ("Mould", 10, 50, "unchanged"),
        ],
    ),
    "request_snapshot_changes": (
        "true",
        "maintenance_code change_type changed_columns",
        [("MR4", "changed", "repair_cost"), ("MR5", "removed", None)],
    ),
    "maintenance_backlog": (
        "true",
        "month_start opened closed backlog",
        [
            (date(2026, 1, 1), 2, 1, 1),
            (date(2026, 2, 1), 0, 0, 1),
            (date(2026, 3, 1), 0, 1, 0),
        ],
    ),
    "room_stock_by_month": (
        "true",
        "month_start rooms_count avg_price",
        [
            (date(2026, 4, 1), 1, 300),
            (date(2026, 5, 1), 1, 600),
            (date(2026, 6, 1), 1, 600),
        ],
    ),
    "revenue_trend": (
        "month_start >= '2026-03-01'",
        "revenue year_to_date trailing_year year_before growth_rate",
        [(0, 0, 300, None, None), (100, 100, 100, 300, Decimal("-66.67"))],
    ),
    # April has 20 bed-days at 300 / 30 and 11 at 600 / 30. No room version covers the two days in March.
    "rent_roll": (
        "month_start >= '2026-01-01'",
        "month_start earned billed unpriced_bed_days",
        [(date(2026, 3, 1), 0, 0, 2), (date(2026, 4, 1), 420, 100, 0)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    feeds = {"master_feed": list(map(sent, STUDENT_LINES)), "event_feed": EVENT_LINES}
    store = make_store(STAYS, dim_room=VERSIONS, maintenance_requests=REQUESTS)
    return write_tables(tmp_path_factory.mktemp("boundaries"), **store, **feeds)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, folder, name):
    condition, columns, expected_rows = EXPECTED[name]
    assert (
        to_sorted_tuples(JOBS[name](spark, folder).filter(condition), *columns.split())
        == expected_rows
    )


def test_event_lines_are_written_unchanged_to_clean_or_quarantine_partition(
    spark, folder, tmp_path
):
    JOBS["quarantine_event_lines"](spark, folder, str(tmp_path / "out"))
    clean_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / "out" / f"place={partition}"))
        for partition in ("clean", "quarantine")
    )
    assert to_sorted_tuples(clean_df, "line_id") == [(1,), (4,), (5,), (6,)]
    assert to_sorted_tuples(quarantine_df, "line_id", "student_code", "verdict") == [
        (2, "ST1", "dates"),
        (3, " st1", "range"),
    ]
