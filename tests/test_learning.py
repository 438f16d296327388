"""Tests for the ML models: holdout accuracy, absence of target leakage, and valid output on edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from statistics import mean, median

import numpy as np
import pytest

from bunkhouse.learning.fault_clusters import cluster_rooms_by_faults
from bunkhouse.learning.payment_risk import predict_pending_payment
from bunkhouse.learning.prices import estimate_room_price
from bunkhouse.learning.repairs import (
    forecast_monthly_requests,
    predict_completion_days,
)
from tests.rows import booking, maintenance_request, room, make_store
from tests.tables import read_tables, to_records, to_sorted_tuples, write_tables

CUTOFF = date(2025, 8, 1)
FORECAST_START = date(2025, 6, 1)
DISTANT_PAST_DATE = date(2020, 1, 1)


def error(pairs) -> float:
    return mean(abs(float(actual) - float(predicted)) for actual, predicted in pairs)


def issue(request: dict) -> str:
    return request["issue_type"].strip(" ").encode().lower().decode()


def test_payment_risk_meets_auc_threshold(spark, medium_dir):
    scored = to_sorted_tuples(predict_pending_payment(spark, medium_dir))
    holdout_rows = [
        row
        for row in read_tables(medium_dir)["payments"]
        if row["payment_month"] >= CUTOFF
    ]
    labels = sorted(
        (row["payment_id"], row["payment_status"] == "Pending") for row in holdout_rows
    )
    assert [row[:2] for row in scored] == labels
    pending, paid = (
        [risk for _, is_pending, risk in scored if is_pending == label]
        for label in (True, False)
    )
    assert (np.sign(np.subtract.outer(pending, paid)).mean() + 1) / 2 >= 0.65


def test_completion_day_predictions_beat_median_baseline(spark, medium_dir):
    requests = read_tables(medium_dir)["maintenance_requests"]
    training_rows = [
        row
        for row in requests
        if row["completed_date"] and row["completed_date"] < CUTOFF
    ]
    median_days = median(
        (row["completed_date"] - row["request_date"]).days for row in training_rows
    )
    result = to_sorted_tuples(predict_completion_days(spark, medium_dir))
    holdout_ids = sorted(
        row["maintenance_id"] for row in requests if row["request_date"] >= CUTOFF
    )
    assert [row[0] for row in result] == holdout_ids
    pairs = [row[1:] for row in result if row[1] is not None]
    assert error(pairs) <= 0.85 * error((actual, median_days) for actual, _ in pairs)


def test_price_estimates_beat_room_type_mean_baseline(spark, medium_dir):
    rooms = read_tables(medium_dir)["rooms"]
    estimates = dict(
        to_sorted_tuples(
            estimate_room_price(spark, medium_dir), "room_id", "estimated_price"
        )
    )
    assert estimates.keys() == {row["room_id"] for row in rooms}
    priced_rooms = [row for row in rooms if row["monthly_price"]]
    prices_by_type = defaultdict(list)
    for row in priced_rooms:
        prices_by_type[row["room_type_id"]].append(float(row["monthly_price"]))
    baseline_mae = error(
        (row["monthly_price"], np.mean(prices_by_type[row["room_type_id"]]))
        for row in priced_rooms
    )
    assert (
        error((row["monthly_price"], estimates[row["room_id"]]) for row in priced_rooms)
        <= 0.6 * baseline_mae
    )


def test_forecast_beats_prior_year_mean_baseline(spark, large_dir):
    requests = read_tables(large_dir, "maintenance_requests")["maintenance_requests"]
    monthly_counts = Counter(
        (issue(row), row["request_date"].replace(day=1)) for row in requests
    )
    prior_counts = Counter(
        issue(row)
        for row in requests
        if date(2024, 6, 1) <= row["request_date"] < FORECAST_START
    )
    result = to_sorted_tuples(forecast_monthly_requests(spark, large_dir))
    months = [date(2025 + (month < 6), month, 1) for month in range(1, 13)]
    training_issues = {name for name, month in monthly_counts if month < FORECAST_START}
    actuals = sorted(
        (name, month, monthly_counts[name, month])
        for name in training_issues
        for month in months
    )
    assert [row[:3] for row in result] == actuals
    assert error(row[2:] for row in result) <= 0.7 * error(
        (row[2], prior_counts[row[0]] / 12) for row in result
    )


@pytest.mark.parametrize(
    ("folder", "most_spread"), [("medium_dir", 0.7), ("awkward_dir", 1)]
)
def test_fault_clusters(spark, request, folder, most_spread):
    data_dir = request.getfixturevalue(folder)
    counts_by_room = defaultdict(Counter)
    for row in read_tables(data_dir)["maintenance_requests"]:
        counts_by_room[row["room_id"]][issue(row)] += 1
    result = to_sorted_tuples(cluster_rooms_by_faults(spark, data_dir))
    assert [row[:2] for row in result] == sorted(
        (room_id, counts.total())
        for room_id, counts in counts_by_room.items()
        if counts.total() >= 5
    )
    issues = sorted(set().union(*counts_by_room.values()))
    profiles = np.array(
        [
            [counts_by_room[room_id][name] / total for name in issues]
            for room_id, total, _, _ in result
        ]
    )
    labels = np.array([row[2] for row in result])
    distances = np.linalg.norm(
        profiles - [profiles[labels == label].mean(axis=0) for label in labels], axis=1
    )
    assert set(labels) <= {0, 1, 2, 3}
    assert [row[3] for row in result] == pytest.approx(distances, abs=1e-7)
    assert (distances**2).sum() <= most_spread * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_clustering_separates_rooms_by_rare_issue_types(spark, tmp_path):
    common_faults = [(room_id, f"common {n}") for room_id in (1, 2) for n in range(400)]
    faults = [
        *common_faults,
        *[(3, "bats")] * 5,
        *[(4, "owls")] * 5,
        *[(5, "mice")] * 5,
    ]
    requests = [
        maintenance_request(n, room_id=room_id, issue_type=name)
        for n, (room_id, name) in enumerate(faults)
    ]
    clusters = to_records(
        cluster_rooms_by_faults(
            spark, write_tables(tmp_path, maintenance_requests=requests)
        )
    )
    assert [row["distance"] for row in clusters] == pytest.approx([0] * 5, abs=1e-7)


def test_price_model_fits_high_cardinality_feature_codes(spark, tmp_path):
    rooms = [
        room(n, feature_codes=f"F{n % 600}", monthly_price=Decimal(100 + 100 * (n % 2)))
        for n in range(6000)
    ]
    lines = [
        row | {"row_type": "room", "load_date": DISTANT_PAST_DATE} for row in rooms
    ]
    estimates_df = estimate_room_price(
        spark, write_tables(tmp_path, **make_store(rooms=rooms, master_feed=lines))
    )
    assert error(to_sorted_tuples(estimates_df, "monthly_price", "estimated_price")) < 5


def test_models_have_no_target_leakage(spark, small_dir, tmp_path):
    tables = read_tables(small_dir)
    for row in tables["payments"]:
        if row["payment_month"] >= CUTOFF:
            row["payment_status"] = "Pending"
    for row in tables["maintenance_requests"]:
        row.update(repair_cost=Decimal(1), maintenance_status="Open")
        if (row["completed_date"] or CUTOFF) >= CUTOFF:
            row["completed_date"] = max(row["request_date"], CUTOFF) + timedelta(99)
    holdout_overrides = {
        "maintenance_id": 0,
        "request_date": FORECAST_START,
        "completed_date": None,
    }
    tables["maintenance_requests"].append(
        tables["maintenance_requests"][0] | holdout_overrides
    )
    changed_dir = write_tables(tmp_path, **tables)
    for job in (
        predict_pending_payment,
        predict_completion_days,
        forecast_monthly_requests,
    ):
        before, after = (
            [row[-1] for row in to_sorted_tuples(job(spark, data_dir))]
            for data_dir in (small_dir, changed_dir)
        )
        assert after == pytest.approx(before, rel=1e-9)


def test_price_change_affects_only_other_rooms_estimates(spark, small_dir, tmp_path):
    tables = read_tables(small_dir)
    for line in tables["master_feed"]:
        line["monthly_price"] = None
    repriced_room = tables["rooms"][0]
    repriced_room["monthly_price"] = Decimal(90_000)
    before, after = (
        dict(
            to_sorted_tuples(
                estimate_room_price(spark, data_dir), "room_id", "estimated_price"
            )
        )
        for data_dir in (small_dir, write_tables(tmp_path, **tables))
    )
    assert after[repriced_room["room_id"]] == pytest.approx(
        before[repriced_room["room_id"]], rel=1e-9
    )
    assert after != pytest.approx(before)


SPARSE_STORES = {
    "empty": {},
    "no past": make_store(
        [booking(1)], maintenance_requests=[maintenance_request(n) for n in range(5)]
    ),
    "uniform past": make_store(
        [
            booking(1),
            booking(2, payment_month=date(2024, 1, 1), amount_paid=Decimal(0)),
        ],
        rooms=[room(n, monthly_price=Decimal(100 * (n > 1))) for n in range(1, 9)],
        maintenance_requests=[
            maintenance_request(99, issue_type="Unseen"),
            *(
                maintenance_request(
                    n,
                    room_id=2 + n % 2,
                    request_date=DISTANT_PAST_DATE,
                    completed_date=DISTANT_PAST_DATE,
                )
                for n in range(10)
            ),
        ],
    ),
    "two prices": make_store(
        rooms=[room(n, monthly_price=Decimal(100 + n % 2)) for n in range(1, 9)]
    ),
    "absurd floor": make_store(
        rooms=[
            room(
                n,
                floor_number=1 + n % 2 if n else 10**9,
                monthly_price=Decimal(100 + n % 2),
            )
            for n in range(9)
        ]
    ),
}


@pytest.mark.parametrize("name", SPARSE_STORES)
def test_model_outputs_stay_in_range_with_sparse_training_data(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, **SPARSE_STORES[name])
    for job, column, upper_bound in (
        (predict_pending_payment, "risk", 1),
        (predict_completion_days, "predicted_days", 365),
        (forecast_monthly_requests, "forecast_requests", 10),
        (estimate_room_price, "estimated_price", 102),
        (cluster_rooms_by_faults, "distance", math.sqrt(2)),
    ):
        assert all(
            0 <= row[column] <= upper_bound for row in to_records(job(spark, data_dir))
        )
