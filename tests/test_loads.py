"""Test loads and dimension maintenance against a row-by-row reference implementation."""

from datetime import date
from decimal import Decimal

import pytest
from bunkhouse.plans import store_load
from tests import plain_store as plain
from tests.rows import booking, make_store, student
from tests.tables import (
    assert_same_rows,
    read_tables,
    to_records,
    to_sorted_tuples,
    write_tables,
)


def drop_column(rows, column: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name != column} for row in rows
    ]


def assert_same_ignoring_new_ids(
    actual: list[dict], expected: list[dict], id_column: str, existing: list[dict]
) -> None:
    """Assert that rows match, allowing any new ids that are unique and greater than all existing ids."""
    max_id = max((row[id_column] for row in existing), default=0)
    assert len({row[id_column] for row in actual}) == len(actual)
    assert_same_rows(
        [row | {id_column: None} if row[id_column] > max_id else row for row in actual],
        [
            row if isinstance(row[id_column], int) else row | {id_column: None}
            for row in expected
        ],
    )


def replay_deliveries(tables: dict):
    """Yield each delivery's load date, the store before it, and the store after it (None if rejected)."""
    store = plain.index_by_code(tables)
    for load_date, lines in plain.group_by_load_date(
        tables["master_feed"], tables["event_feed"]
    ).items():
        updated_store = plain.apply_delivery(store, lines)
        yield load_date, store, updated_store
        store = updated_store or store


def test_rejection_reasons_cover_every_rejected_delivery(spark, awkward_dir):
    reasons = to_records(store_load.refusal_reasons(spark, awkward_dir))
    dirty_date, conflict_date = [
        day
        for day, _, loaded in replay_deliveries(read_tables(awkward_dir))
        if loaded is None
    ]
    assert {row["load_date"] for row in reasons} == {dirty_date, conflict_date}
    assert {
        row["table_name"] for row in reasons if row["load_date"] == dirty_date
    } == set(plain.TABLES)
    conflicts = {
        tuple(row.values())[1:] for row in reasons if row["load_date"] == conflict_date
    }
    assert conflicts == {
        ("students", "email", "unique", 1),
        ("students", "phone", "unique", 1),
    }


def test_rejection_reasons_count_every_violation_without_false_duplicates(
    spark, tmp_path
):
    load_metadata = {"load_date": date(2026, 6, 8)}
    students = [
        *(student(n, student_code=None) for n in (2, 3, 4)),
        student(5, study_year=9, first_name=None),
        student(6),
        student(6, email=student(1)["email"]),
    ]
    events = [
        booking(1),
        booking(2, payment_code="PY1", amount_paid=Decimal(-5), payment_status="Bogus"),
    ]
    feeds = {
        "master_feed": [
            line | load_metadata | {"row_type": "student"} for line in students
        ],
        "event_feed": [line | load_metadata for line in events],
    }
    reasons_df = store_load.refusal_reasons(
        spark, write_tables(tmp_path, **make_store(**feeds))
    )
    assert to_sorted_tuples(reasons_df.drop("load_date")) == [
        ("payments", "amount_paid", "range", 1),
        ("payments", "payment_code", "repeat", 1),
        ("payments", "payment_status", "status", 1),
        ("students", "email", "unique", 1),
        ("students", "first_name", "null", 1),
        ("students", "student_code", "null", 3),
        ("students", "student_code", "repeat", 1),
        ("students", "study_year", "range", 1),
    ]


def test_rejection_reasons_skip_staging_unreferenced_tables(
    spark, tmp_path, monkeypatch
):
    staged_tables = set()
    stage_table = store_load.stage_table

    def stage_table_spy(batch, mapping, *args) -> None:
        staged_tables.add(mapping.table.name)
        stage_table(batch, mapping, *args)

    monkeypatch.setattr(store_load, "stage_table", stage_table_spy)
    load_metadata = {"load_date": date(2026, 6, 8)}
    feeds = {
        "master_feed": [
            student(5, study_year=9) | load_metadata | {"row_type": "student"}
        ],
        "event_feed": [booking(1, amount_paid=Decimal(-5)) | load_metadata],
    }
    reasons_df = store_load.refusal_reasons(
        spark, write_tables(tmp_path, **make_store(**feeds))
    )
    assert to_sorted_tuples(reasons_df, "column_name", "violations") == [
        ("amount_paid", 1),
        ("study_year", 1),
    ]
    assert set(plain.TABLES) - staged_tables == {"payments", "maintenance_requests"}


def expected_scd1_dimension(snapshots: dict, business_key: str) -> list[dict]:
    dimension = {}
    for load_date, rows in snapshots.items():
        if all(map(plain.is_sound, rows)) and len(
            {row[business_key] for row in rows}
        ) == len(rows):
            for row in rows:
                if not row.items() <= dimension.get(row[business_key], {}).items():
                    dimension[row[business_key]] = row | {"last_change_date": load_date}
    return list(dimension.values())


def assert_dimension(
    actual: list[dict], expected: list[dict], surrogate_key: str
) -> None:
    assert len({row[surrogate_key] for row in actual} - {None}) == len(actual)
    assert_same_rows(drop_column(actual, surrogate_key), expected)


def stored_history(tables: dict) -> list[dict]:
    return sorted(tables["dim_room"], key=lambda version: version["room_key"])
