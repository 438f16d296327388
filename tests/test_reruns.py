"""Test that jobs are idempotent when rerun with the same output directory."""

from datetime import date

import pytest
from bunkhouse.plans import dimensions, facts
from bunkhouse.plans.store_load import load_store
from bunkhouse.plans.table_loads import assign_surrogate_keys, load_maintenance_requests
from tests.tables import read_tables, to_sorted_tuples, write_tables


@pytest.mark.parametrize("job", [load_maintenance_requests, assign_surrogate_keys])
def test_incremental_load_assigns_same_ids_as_full_load(
    spark, awkward_dir, tmp_path, job
):
    tables = read_tables(awkward_dir)
    output_dir = str(tmp_path / "output")
    first_load_date = min(line["load_date"] for line in tables["event_feed"])
    tables["event_feed"] = [
        line for line in tables["event_feed"] if line["load_date"] == first_load_date
    ]
    job(spark, write_tables(tmp_path / "early", **tables), output_dir)
    assert to_sorted_tuples(job(spark, awkward_dir, output_dir)) == to_sorted_tuples(
        job(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        load_store,
        dimensions.build_dim_date,
        dimensions.build_dim_dormitory,
        dimensions.build_dim_room,
        facts.build_fact_occupancy,
        facts.merge_fact_maintenance,
    ],
)
def test_rerun_on_existing_output_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run, second_run = (
        to_sorted_tuples(
            job(spark, awkward_dir, output_dir=str(tmp_path)).drop("outcome")
        )
        for _ in range(2)
    )
    assert first_run and first_run == second_run and any(tmp_path.iterdir())
