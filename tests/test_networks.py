"""Test the roommate and move graphs against pure-Python graph traversals."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from bunkhouse.analytics.residents import dormitory_move_rank
from bunkhouse.analytics.roommates import pest_contact_distance, roommate_groups
from bunkhouse.operators.graph import connected_components
from tests.rows import booking, maintenance_request, make_store
from tests.tables import to_sorted_tuples, write_tables


def stays_with_students(tables: dict) -> list[dict]:
    student_by_application = {
        row["application_id"]: row["student_id"] for row in tables["applications"]
    }
    return [
        stay | {"student_id": student_by_application[stay["application_id"]]}
        for stay in tables["room_assignments"]
    ]


def build_roommate_graph(tables: dict) -> dict[int, set[int]]:
    neighbours = defaultdict(set)
    for a, b in combinations(stays_with_students(tables), 2):
        overlap = (
            a["assigned_from"] <= b["assigned_to"]
            and b["assigned_from"] <= a["assigned_to"]
        )
        if overlap and a["room_id"] == b["room_id"]:
            neighbours[a["student_id"]].add(b["student_id"])
            neighbours[b["student_id"]].add(a["student_id"])
    return neighbours


def shortest_path_lengths(
    neighbours: dict[int, set[int]], start: int
) -> dict[int, int]:
    distances, queue = {start: 0}, [start]
    for student in queue:
        for neighbour in neighbours[student] - distances.keys():
            distances[neighbour] = distances[student] + 1
            queue.append(neighbour)
    return distances


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_connected_components_of_long_chains(request, session):
    spark = request.getfixturevalue(session)
    edges_df = (
        spark.range(3000)
        .filter("id % 1000 != 999")
        .selectExpr("id AS a", "id + 1 AS b")
    )
    labels = to_sorted_tuples(connected_components(edges_df))
    assert [vertex for vertex, _ in labels] == list(range(3000))
    assert (
        len({(vertex // 1000, component) for vertex, component in labels})
        == len(set(dict(labels).values()))
        == 3
    )


def test_contact_distance_follows_stays_that_overlap_by_one_day(spark, tmp_path):
    days = [date(2026, 1, 1) + timedelta(n) for n in range(26)]
    stays = [
        booking(n, student_id=n, assigned_from=days[n], assigned_to=days[n + 1])
        for n in range(25)
    ]
    store = make_store(
        stays,
        maintenance_requests=[
            maintenance_request(1, issue_type="Pests", reported_by_student_id=24)
        ],
    )
    assert to_sorted_tuples(
        pest_contact_distance(spark, write_tables(tmp_path, **store))
    ) == [(n, 24 - n, 24) for n in range(25)]
