"""Tests that small changes to large tables shuffle few rows."""

from datetime import date

import pytest

from bunkhouse.model.feeds import MAPPINGS
from bunkhouse.model.store import STORE, STUDENTS
from bunkhouse.plans.batch import Batch, bootstrap_area
from bunkhouse.plans.store_load import stage_table
from bunkhouse.sources.releases import Area
from bunkhouse.sources.tables import Tables, open_tables
from tests.rows import student
from tests.tables import to_sorted_tuples, write_tables
from tests.work import counted_work

SIZE = 2000


@pytest.fixture
def tables(scattered, tmp_path, monkeypatch) -> Tables:
    """Create a students table large enough to span multiple buckets and a delivery that renames one student."""
    monkeypatch.setattr("bunkhouse.sources.buckets.ROWS_PER_BUCKET", SIZE // 4)
    line = student(7, first_name="Renamed") | {
        "load_date": date(2026, 6, 8),
        "row_type": "student",
    }
    data_dir = write_tables(
        tmp_path,
        students=[student(student_id) for student_id in range(SIZE)],
        master_feed=[line],
    )
    return open_tables(scattered, data_dir)


@pytest.fixture
def batch(tables, tmp_path) -> Batch:
    return Batch(
        bootstrap_area(Area(tables.spark, str(tmp_path / "site")), tables, STORE)
    )


def test_staging_does_not_shuffle_unmatched_target_rows(tables, batch):
    with counted_work(tables.spark) as metrics:
        stage_table(
            batch,
            MAPPINGS["students"],
            tables.lines("student"),
            batch.identities,
            may_repeat=False,
        )
        batch.run()
    assert 0 < metrics["shuffled"] < SIZE // 10
    assert to_sorted_tuples(
        batch.table(STUDENTS).filter("first_name = 'Renamed'"), "student_id"
    ) == [(7,)]


def test_publish_does_not_shuffle_unchanged_rows(tables, batch):
    stage_table(
        batch,
        MAPPINGS["students"],
        tables.lines("student"),
        batch.identities,
        may_repeat=False,
    )
    with counted_work(tables.spark) as metrics:
        release = batch.publish()
    assert 0 < metrics["shuffled"] < SIZE // 10
    assert len(release.files(STUDENTS).paths) == 4
    assert to_sorted_tuples(release.read(tables.spark, STUDENTS)) == to_sorted_tuples(
        batch.table(STUDENTS)
    )
