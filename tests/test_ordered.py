"""Test window operators on skewed data, where one group spans most range partitions."""

from random import Random

import pytest

from bunkhouse.operators.ordered import (
    fill_forward,
    with_row_number,
    with_lag,
    with_rank,
    with_preceding_sum,
)
from bunkhouse.operators.rows import create_small_dataframe
from tests.tables import to_sorted_tuples

random = Random(5)
ROWS = [
    (random.choice(["hot"] * 12 + list("abxyz")), position, random.randrange(6))
    for position in range(400)
]


@pytest.fixture
def rows(scattered):
    return create_small_dataframe(scattered, ROWS, "g string, place int, v int")


def preceding_values(group: str, position: int) -> list[int]:
    return [value for g, p, value in ROWS if g == group and p < position]


def test_preceding_sum_excludes_current_row(rows):
    result_df = with_preceding_sum(rows, ["g"], ["place"], "v", "found")
    assert to_sorted_tuples(result_df, "place", "found") == [
        (position, sum(preceding_values(group, position)))
        for group, position, _ in ROWS
    ]


def test_row_number_is_sequential_within_group(rows):
    result_df = with_row_number(rows, ["g"], ["place"], "found")
    assert to_sorted_tuples(result_df, "place", "found") == [
        (position, len(preceding_values(group, position)) + 1)
        for group, position, _ in ROWS
    ]


def test_lag_returns_previous_value_in_group(rows):
    result_df = with_lag(rows, ["g"], ["place"], "v", "found")
    assert to_sorted_tuples(result_df, "place", "found") == [
        (position, [None, *preceding_values(group, position)][-1])
        for group, position, _ in ROWS
    ]


def test_ties_share_a_rank(rows):
    expected = [
        (position, 1 + sum(g == group and v < value for g, _, v in ROWS))
        for group, position, value in ROWS
    ]
    assert (
        to_sorted_tuples(with_rank(rows, ["g"], "v", "found"), "place", "found")
        == expected
    )


def test_fill_forward_fills_each_column_independently(rows):
    sparse_df = rows.selectExpr(
        "g",
        "place",
        "IF(v = 0, place, NULL) AS often",
        "IF(place = 30, place, NULL) AS once",
    )
    expected = [
        (
            position,
            max(
                (p for g, p, v in ROWS[: position + 1] if g == group and v == 0),
                default=None,
            ),
            30 if position >= 30 and group == ROWS[30][0] else None,
        )
        for group, position, _ in ROWS
    ]
    assert (
        to_sorted_tuples(
            fill_forward(sparse_df, ["g"], ["place"], ["often", "once"]),
            "place",
            "often",
            "once",
        )
        == expected
    )
