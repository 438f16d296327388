"""Invariant tests for room swaps and yearly allocation, both of which can have multiple valid solutions."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import permutations, product

from hypothesis import given, settings
from hypothesis import strategies as st

from bunkhouse.analytics.allocation import plan_year_allocation
from bunkhouse.analytics.swaps import maximize_swaps, room_swap_cycles
from tests.rows import booking, room, make_store, student
from tests.tables import to_sorted_tuples, write_tables

ACADEMIC_YEAR = (date(2026, 9, 1), date(2027, 6, 30))


def is_balanced(granted: dict) -> bool:
    net_flow = Counter()
    for (current_type, preferred_type), count in granted.items():
        net_flow[current_type] -= count
        net_flow[preferred_type] += count
    return not any(net_flow.values())


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.sampled_from(list(permutations(range(5), 2))), st.integers(1, 2), max_size=8
    )
)
def test_maximize_swaps_matches_brute_force_optimum(requested):
    granted = maximize_swaps(requested)
    assert is_balanced(granted) and all(
        0 <= granted[edge] <= requested[edge] for edge in requested
    )
    candidates = product(*(range(count + 1) for count in requested.values()))
    assert sum(granted.values()) == max(
        sum(flow) for flow in candidates if is_balanced(dict(zip(requested, flow)))
    )


def test_finds_three_way_swap_cycle(spark, tmp_path):
    rooms = [room(n, room_type_id=n) for n in (1, 2, 3)]
    stays = [
        booking(n, room_id=(n - 1) % 3 + 1, preferred_room_type_id=n % 3 + 1)
        for n in (1, 2, 3, 4)
    ]
    swaps_df = room_swap_cycles(
        spark, write_tables(tmp_path, **make_store(stays, rooms=rooms))
    )
    assert to_sorted_tuples(swaps_df, "assignment_id", "takes_bed_of") == [
        (1, 2),
        (2, 3),
        (3, 1),
        (4, None),
    ]


def test_year_allocation_considers_preferences_roommates_and_price(spark, tmp_path):
    rooms = [
        room(1, capacity=1, monthly_price=Decimal(100)),
        room(2, capacity=2, monthly_price=Decimal(200)),
        room(3, capacity=1, monthly_price=Decimal(50), room_type_id=2),
    ]
    past_stays = [booking(11, student_id=1), booking(13, student_id=3)]
    ids = range(1, 6)
    pending = [
        booking(
            n,
            student_id=n,
            application_status="Pending",
            application_date=date(2026, 3, n),
        )
        for n in ids
    ]
    store = make_store(
        past_stays,
        rooms=rooms,
        applications=past_stays + pending,
        students=[student(n) for n in ids],
    )
    plan_df = plan_year_allocation(spark, write_tables(tmp_path, **store))
    assert to_sorted_tuples(
        plan_df, "student_id", "room_code", "got_preferred", "former_roommate_id"
    ) == [
        (1, "R2", True, 3),
        (2, "R1", True, None),
        (3, "R2", True, 1),
        (4, "R3", False, None),
        (5, None, False, None),
    ]


def test_year_allocation_groups_former_roommates_by_overlapping_stays(spark, tmp_path):
    capacities = {1: 2, 2: 2, 3: 3, 4: 2, 5: 1}
    old_rooms = [room(n, room_status="Maintenance") for n in (11, 12, 13, 14)]
    # Students 1 and 4 moved out in different months. One of the two trios must split, pairing student 8 or 9 with 10.
    occupancies = [(1, 11, date(2026, 5, 31)), (4, 11, date(2026, 6, 1))]
    occupancies += [(n, 12 + n % 3 // 2, date(2026, 6, 30)) for n in (2, 3, 5, 6, 8, 9)]
    stays = [
        booking(20 + n, student_id=n, room_id=room_id, assigned_to=end)
        for n, room_id, end in occupancies
    ]
    for booking_id, (n, year) in enumerate(
        [(8, 2024), (10, 2024), (9, 2025), (10, 2025)], 40
    ):
        dates = {"assigned_from": date(year, 1, 1), "assigned_to": date(year, 2, 1)}
        stays.append(booking(booking_id, student_id=n, room_id=14, **dates))
    ids = range(1, 11)
    pending = [booking(n, student_id=n, application_status="Pending") for n in ids]
    rooms = [
        room(n, capacity=capacity) for n, capacity in capacities.items()
    ] + old_rooms
    store = make_store(
        stays,
        rooms=rooms,
        applications=stays + pending,
        students=[student(n) for n in ids],
    )
    plan = to_sorted_tuples(
        plan_year_allocation(spark, write_tables(tmp_path, **store)),
        "room_code",
        "student_id",
    )
    groups = sorted(
        [n for code, n in plan if code == f"R{room_id}"] for room_id in capacities
    )
    assert groups in (
        [[1, 4], [2, 5, 8], [3, 6], [7], [9, 10]],
        [[1, 4], [2, 5], [3, 6, 9], [7], [8, 10]],
    )
