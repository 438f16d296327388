"""Locate and read the housing tables in a data folder."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bunkhouse.model.feeds import EVENT_FEED, MASTER_FEED, get_archive_spec
from bunkhouse.model.spec import TableSpec
from bunkhouse.model.store import OPENING_DATE, STORE
from bunkhouse.model.warehouse import WAREHOUSE
from bunkhouse.sources import folders
from bunkhouse.sources.releases import Area, Release, read_table

SPECS = {spec.name: spec for spec in (*STORE, *WAREHOUSE, MASTER_FEED, EVENT_FEED)}
STORE_FOLDER = "store"
WAREHOUSE_FOLDER = "warehouse"


class Tables:
    """The housing tables by name, each read with its declared schema. A table's files are listed only once."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, Sequence[str]],
        is_published: bool = False,
    ):
        self.spark = spark
        self.paths = paths
        self.is_published = is_published
        self.has_warehouse = is_published and all(
            paths[spec.name] for spec in WAREHOUSE
        )
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of_releases(cls, spark: SparkSession, *releases: Release) -> "Tables":
        """Open the store and warehouse tables of the given releases. A table missing from all of them is empty."""
        paths = {spec.name: [] for spec in (*STORE, *WAREHOUSE)}
        paths.update(
            {
                name: files.paths
                for release in releases
                for name, files in release.tables.items()
            }
        )
        return cls(spark, paths, is_published=True)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.paths:
            raise KeyError(f"There is no table {name} among {', '.join(self.paths)}")
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, SPECS[name], self.paths[name])
        return self._opened[name]

    def run_date(self, as_of: date | None, output_dir: str | None = None) -> date:
        """Return the job's run date: ``as_of`` if given, otherwise today.

        A dry run on the opening snapshot, with no persistent output, defaults to the snapshot date instead.
        """
        return as_of or (
            date.today() if self.is_published or output_dir else OPENING_DATE
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self[spec.name]

    def lines(self, row_type: str) -> DataFrame:
        """Return the archived feed lines that exactly match ``row_type``, across all deliveries."""
        return self.read(get_archive_spec(row_type)).filter(col("row_type") == row_type)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open a folder of ``<table>.parquet`` tables, or the latest releases in a load's output folder."""
    if folders.exists(spark, f"{data_dir}/{STORE_FOLDER}"):
        areas = (
            Area(spark, f"{data_dir}/{name}")
            for name in (STORE_FOLDER, WAREHOUSE_FOLDER)
        )
        return Tables.of_releases(spark, *(area.latest() for area in areas))
    return Tables(spark, {name: [f"{data_dir}/{name}.parquet"] for name in SPECS})
