"""Test period operators against expected results computed from sets of days."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from bunkhouse.operators.periods import (
    OPEN_END_DATE,
    count_active_periods,
    join_points_to_periods,
    min_overlapping_value,
    merge_periods,
    find_overlapping_pairs,
    with_slot_range,
)
from bunkhouse.operators.rows import create_small_dataframe
from tests.tables import to_sorted_tuples

SCHEMA = "n int, k int, first_day date, last_day date"
# Start just before the Unix epoch to cover both negative and positive day numbers.
ORIGIN = date(1969, 12, 1)

span_strategy = st.tuples(
    st.integers(0, 1),
    st.integers(0, 70),
    st.sampled_from([0, 0, 1, 2, 5, 64, 200, 5000]),
)
periods_strategy = st.lists(span_strategy, min_size=8, max_size=25).map(
    lambda spans: [
        (period_id, key, ORIGIN + timedelta(start), ORIGIN + timedelta(start + length))
        for period_id, (key, start, length) in enumerate(spans)
    ]
)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def days(key: int, first_day: date, last_day: date) -> set[tuple[int, int]]:
    return {
        (key, day) for day in range(first_day.toordinal(), last_day.toordinal() + 1)
    }


@few_examples
@given(periods_strategy)
def test_count_active_periods(spark, rows):
    intervals = to_sorted_tuples(
        count_active_periods(create_small_dataframe(spark, rows, SCHEMA), ["k"])
    )
    daily_counts = {
        day: active_count
        for *period, active_count in intervals
        if active_count
        for day in days(*period)
    }
    assert daily_counts == Counter(day for row in rows for day in days(*row[1:]))


@few_examples
@given(periods_strategy)
def test_merged_periods_cover_the_same_days_and_are_not_adjacent(spark, rows):
    merged = to_sorted_tuples(
        merge_periods(create_small_dataframe(spark, rows, SCHEMA), ["k"])
    )
    covered_days = set().union(*(days(*row[1:]) for row in rows))
    assert sorted(day for period in merged for day in days(*period)) == sorted(
        covered_days
    )
    assert not any(
        (key, last_day.toordinal() + 1) in covered_days for key, _, last_day in merged
    )


@few_examples
@given(periods_strategy)
def test_each_overlap_is_found_once(spark, rows):
    pairs = to_sorted_tuples(
        find_overlapping_pairs(create_small_dataframe(spark, rows, SCHEMA), ["k"], "n"),
        "earlier.n",
        "later.n",
    )
    assert sorted(map(sorted, pairs)) == [
        [a[0], b[0]] for a, b in combinations(rows, 2) if days(*a[1:]) & days(*b[1:])
    ]


@few_examples
@given(periods_strategy)
def test_min_overlapping_value(spark, rows):
    slotted_df = with_slot_range(create_small_dataframe(spark, rows, SCHEMA), ["k"])
    result_df = min_overlapping_value(
        slotted_df, slotted_df.filter("n % 3 = 2").selectExpr("*", "n AS v"), ["k"], "v"
    )
    overlaps = {
        a[0]: [b[0] for b in rows[2::3] if days(*a[1:]) & days(*b[1:])] for a in rows
    }
    assert to_sorted_tuples(result_df, "n", "v") == [
        (period_id, min(values)) for period_id, values in overlaps.items() if values
    ]


def test_range_join_matches_open_ended_periods_and_ignores_reversed_periods(spark):
    previous_day = date(2025, 12, 31)
    day = date(2026, 1, 1)
    far_future = date(8000, 1, 1)
    periods_df = create_small_dataframe(
        spark,
        [
            (1, 0, day, OPEN_END_DATE),
            (2, 0, day, previous_day),
            (3, 0, day, day),
            (4, 1, previous_day, far_future),
        ],
        SCHEMA,
    )
    points_df = create_small_dataframe(
        spark, [(0, previous_day), (0, day), (0, far_future)], "k int, day date"
    )
    assert to_sorted_tuples(
        join_points_to_periods(points_df, periods_df, ["k"], "day"), "day", "n"
    ) == [(day, 1), (day, 3), (far_future, 1)]
