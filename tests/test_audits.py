"""Tests for data quality audits of stored tables. All violations are synthetic."""

from datetime import date

from bunkhouse.model.store import STORE
from bunkhouse.operators.rows import create_small_dataframe
from bunkhouse.quality.audits import (
    audit_store,
    find_history_conflicts,
    implausible_records,
    find_orphan_rows,
)
from bunkhouse.sources.tables import open_tables
from tests.rows import booking, maintenance_request, room, make_store, student
from tests.tables import to_records, to_sorted_tuples, write_tables


def test_valid_store_has_no_violations(spark, awkward_dir):
    audit_rows = to_records(audit_store(spark, awkward_dir))
    assert {row["table_name"] for row in audit_rows} == {spec.name for spec in STORE}
    assert sum(row["rule_kind"] == "parent" for row in audit_rows) == 12
    assert not any(row["violations"] for row in audit_rows)


def test_counts_violations_for_each_rule_kind(spark, tmp_path):
    store = make_store(
        [booking(1, assigned_to=date(2020, 1, 1), payment_status="paid")],
        students=[
            student(1, study_year=7),
            student(2, phone=student(1)["phone"], last_name=None, study_year=0),
        ],
        rooms=[
            room(1, room_code="R" * 21),
            room(2, dormitory_id=9),
            room(3, dormitory_id=9, room_id=2),
        ],
    )
    data_dir = write_tables(tmp_path, **store)
    assert to_sorted_tuples(audit_store(spark, data_dir).filter("violations > 0")) == [
        ("payments", "payment_status", "status", 1),
        ("room_assignments", "assigned_to", "dates", 1),
        ("rooms", "dormitory_id", "parent", 1),
        ("rooms", "room_code", "length", 1),
        ("rooms", "room_id", "unique", 1),
        ("students", "last_name", "null", 1),
        ("students", "phone", "unique", 1),
        ("students", "study_year", "range", 2),
    ]
    assert (
        to_sorted_tuples(find_orphan_rows(open_tables(spark, data_dir)))
        == [("rooms", "dormitory_id", 2, "dormitories", 9)] * 2
    )


def test_history_conflict_date_requires_overlapping_versions(spark):
    jan_1, jan_2, jan_3 = (date(2026, 1, day) for day in (1, 2, 3))
    versions = [
        ("touching", jan_1, jan_1, False),
        ("touching", jan_2, None, True),
        ("reversed", jan_1, None, True),
        ("reversed", jan_3, jan_2, True),
        ("overlapping", jan_1, jan_3, False),
        ("overlapping", jan_2, None, True),
    ]
    schema = "code string, effective_start_date date, effective_end_date date, is_current boolean"
    conflicts_df = find_history_conflicts(
        create_small_dataframe(spark, versions, schema), "code"
    )
    assert to_sorted_tuples(conflicts_df) == [
        ("overlapping", 2, 1, jan_2),
        ("reversed", 2, 2, None),
    ]


def test_reporter_residency_check_includes_stay_start_and_end_dates(spark, tmp_path):
    stay = booking(
        1,
        assigned_from=date(2026, 1, 10),
        assigned_to=date(2026, 1, 20),
        payment_month=date(2026, 1, 31),
    )
    requests = [
        maintenance_request(day, request_date=date(2026, 1, day))
        for day in (9, 10, 20, 21)
    ]
    data_dir = write_tables(
        tmp_path, **make_store([stay], maintenance_requests=requests)
    )
    assert to_sorted_tuples(implausible_records(spark, data_dir), "code") == [
        ("MR21",),
        ("MR9",),
    ]
