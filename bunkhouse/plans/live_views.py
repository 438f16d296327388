"""Capture what a BI client sees in the persistent views as deliveries are loaded."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.model.spec import TOTAL
from bunkhouse.model.store import OPENING_DATE
from bunkhouse.plans.site import Site
from bunkhouse.reports.metastore import publish_to_metastore
from bunkhouse.reports.warehouse import MAINTENANCE_VIEW, OCCUPANCY_VIEW
from bunkhouse.sources.deliveries import stage_archived_deliveries
from bunkhouse.sources.scratch import scratch_folder
from bunkhouse.sources.tables import open_tables

# Subject area -> (view name, units column, amount column).
MEASURES = {
    "occupancy": (OCCUPANCY_VIEW, "occupied_beds", "monthly_revenue"),
    "maintenance": (MAINTENANCE_VIEW, "requests_count", "repair_cost"),
}


def read_view_totals(
    client_session: SparkSession,
    database: str,
    reading_number: int,
    load_date: date | None,
) -> DataFrame:
    """Query both views by name in plain SQL and return their totals per dormitory name."""
    queries = (
        f"SELECT :reading AS reading, CAST(:load_date AS date) AS load_date, '{subject}' AS view_name, dorm_name, "
        f"count(*) AS view_rows, sum({units_column}) AS units, CAST(sum({amount_column}) AS {TOTAL}) AS amount "
        f"FROM `{database}`.{view} GROUP BY dorm_name"
        for subject, (view, units_column, amount_column) in MEASURES.items()
    )
    return client_session.sql(
        " UNION ALL ".join(queries),
        args={"reading": reading_number, "load_date": load_date},
    )


def publish_live_views(
    spark: SparkSession,
    data_dir: str,
    opening_date: date = OPENING_DATE,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the BI views once, load the archived deliveries, and return the totals another session reads after each.

    Reading 0 is taken after the initial refresh. The site is stored in ``output_dir`` and the views in ``database``
    (default "housing"). A trial run without ``output_dir`` defaults to an isolated database, so no client is affected.
    """
    tables = open_tables(spark, data_dir)
    site = Site(spark, output_dir or scratch_folder(spark, "site"))
    database = database or ("housing" if output_dir else f"trial_{uuid4().hex}")
    site.start_from(tables)
    if not site.tables().has_warehouse:
        site.refresh(opening_date)
    publish_to_metastore(site.warehouse, database)

    client_session = spark.newSession()
    totals_path = scratch_folder(spark, "readings")
    read_view_totals(client_session, database, 0, None).write.parquet(totals_path)
    for reading_number, delivery in enumerate(stage_archived_deliveries(tables), 1):
        site.run([delivery])
        read_view_totals(
            client_session, database, reading_number, delivery.load_date
        ).write.mode("append").parquet(totals_path)
    return spark.read.parquet(totals_path)
