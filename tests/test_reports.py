"""Test the standard reports against hand-calculated results and for parity with a published warehouse."""

from datetime import date, timedelta

import pytest
from bunkhouse.model.store import OPENING_DATE
from bunkhouse.plans.facts import build_fact_occupancy
from bunkhouse.reports.store import (
    report_current_occupancy,
    report_maintenance_completion,
)
from tests.rows import booking, dormitory, room, make_store
from tests.tables import to_sorted_tuples, write_tables


def test_occupancy_counts_one_bed_per_active_stay_and_groups_by_dormitory_name(
    spark, tmp_path
):
    stays = [
        booking(1, assigned_from=OPENING_DATE),
        booking(2, assigned_to=OPENING_DATE),
        booking(3, assigned_to=OPENING_DATE - timedelta(1)),
    ]
    store = make_store(
        stays,
        rooms=[room(1), room(2, dormitory_id=2)],
        dormitories=[dormitory(1), dormitory(2)],
    )
    assert to_sorted_tuples(
        report_current_occupancy(spark, write_tables(tmp_path, **store))
    ) == [("Hall", "Type 1", 2, 2, 9)]
