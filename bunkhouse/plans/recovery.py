"""Crash recovery check for the recurring job: inject mid-write failures, restart it, and report the final result."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.model.store import OPENING_DATE, ROOMS
from bunkhouse.model.warehouse import DIM_ROOM
from bunkhouse.plans.site import Site
from bunkhouse.reports.warehouse import maintenance_by_dormitory
from bunkhouse.sources.deliveries import stage_archived_deliveries
from bunkhouse.sources.releases import Area
from bunkhouse.sources.scratch import scratch_folder
from bunkhouse.sources.tables import open_tables


class Stopped(Exception):
    """Raised to simulate a crash during a run."""


class FaultInjectingArea(Area):
    """An area that aborts the run after writing a given table, before the release can be published."""

    def __init__(self, area: Area, table: str):
        super().__init__(area.spark, area.root)
        self._table = table

    def write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        path = super().write(name, df, *partition_by)
        if name == self._table:
            raise Stopped(f"Stopped after writing {path}")
        return path


def resume_after_stop(
    spark: SparkSession, data_dir: str, as_of: date = OPENING_DATE
) -> DataFrame:
    """Run the recurring job with failures injected into a refresh and a load, then return the maintenance report.

    Each restart relies only on persisted state. The result matches that of an uninterrupted run.
    """
    tables = open_tables(spark, data_dir)
    deliveries = stage_archived_deliveries(tables)
    site_dir = scratch_folder(spark, "site")

    def run_job(site: Site) -> None:
        site.start_from(tables)
        if "as_of" not in site.warehouse.latest().note:
            site.refresh(as_of)
        site.run(deliveries)

    refresh_failure_site, load_failure_site, healthy_site = (
        Site(spark, site_dir) for _ in range(3)
    )
    refresh_failure_site.warehouse = FaultInjectingArea(
        refresh_failure_site.warehouse, DIM_ROOM.name
    )
    load_failure_site.store = FaultInjectingArea(load_failure_site.store, ROOMS.name)
    for site in (refresh_failure_site, load_failure_site):
        with suppress(Stopped):
            run_job(site)
    run_job(healthy_site)
    return maintenance_by_dormitory(healthy_site.tables())
