"""Publish multiple Parquet tables atomically.

Tables are always written to new folders. A small versioned JSON manifest, written last, lists the folders that make
up a release. Readers use the latest manifest, so they never see partial output from a failed run. Each area
supports only one writer at a time.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bunkhouse.model.spec import TableSpec
from bunkhouse.sources import folders
from bunkhouse.sources.parquet import write_parquet

_TABLE_FOLDER = re.compile("[0-9a-f]{32}")


def empty_table_sql(spec: TableSpec) -> str:
    """Return SQL for an empty table, in a form Spark recognizes as empty so it can optimize away joins with it."""
    columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in spec.fields
    )
    return f"SELECT {columns} WHERE false"


def read_table(spark: SparkSession, spec: TableSpec, paths: Sequence[str]) -> DataFrame:
    """Read Parquet folders with a table's declared schema. Returns an empty table if there are no paths."""
    if not paths:
        return spark.sql(empty_table_sql(spec))
    return spark.read.schema(spec.schema).parquet(*paths)


@dataclass(frozen=True)
class TableFiles:
    """A table's paths and metadata. ``last_id`` is the id high-water mark, so deleted ids are never reused.

    If the table has multiple ``buckets``, each path is the partition folder of one bucket.
    """

    paths: list[str] = field(default_factory=list)
    rows: int = 0
    last_id: int = 0
    buckets: int = 1


@dataclass(frozen=True)
class Release:
    """A consistent snapshot of tables, with metadata on the run that produced it. Release 0 is the empty initial one."""

    number: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    note: dict = field(default_factory=dict)

    def files(self, spec: TableSpec) -> TableFiles:
        return self.tables.get(spec.name, TableFiles())

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        return read_table(spark, spec, self.files(spec).paths)


class Area:
    """A folder that holds the release history of one set of tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self._listing = f"{self.root}/releases"

    def history(self) -> list[Release]:
        """Return all releases, oldest first."""
        return [
            self._load(name) for name in folders.list_names(self.spark, self._listing)
        ]

    def latest(self) -> Release:
        manifest_names = folders.list_names(self.spark, self._listing)
        return self._load(manifest_names[-1]) if manifest_names else Release()

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table from the latest release."""
        return self.latest().read(self.spark, spec)

    def write(self, table_name: str, df: DataFrame, *partition_by: str) -> str:
        """Write rows to a new folder, which is not visible to readers until a release references it."""
        path = f"{self.root}/{table_name}/{uuid4().hex}"
        write_parquet(df, path, *partition_by)
        return path

    def publish(
        self, base: Release, tables: Mapping[str, TableFiles], metadata: dict
    ) -> Release:
        """Publish the next release after ``base``, with the given tables replaced and all others carried over."""
        release = Release(base.number + 1, {**base.tables, **tables}, metadata)
        manifest = asdict(release)
        # Store paths inside the area relative to its root, so that the area can be copied elsewhere.
        for files in manifest["tables"].values():
            files["paths"] = [
                path.removeprefix(f"{self.root}/") for path in files["paths"]
            ]
        folders.create_text_file(
            self.spark,
            self._listing,
            f"{release.number:010d}.json",
            json.dumps(manifest, indent=2),
        )
        return release

    def unused_folders(self, keep: int) -> list[str]:
        """List table folders not referenced by the last ``keep`` releases. Safe to delete while no run is writing."""
        if keep < 1:
            raise ValueError("The latest release must be kept")
        releases = self.history()[-keep:]
        referenced = {
            path
            for release in releases
            for files in release.tables.values()
            for path in files.paths
        }
        table_folders = {
            f"{self.root}/{table}/{name}"
            for table in folders.list_names(self.spark, self.root)
            for name in folders.list_names(self.spark, f"{self.root}/{table}")
            if _TABLE_FOLDER.fullmatch(name)
        }
        referenced_parents = table_folders & {
            path.rpartition("/")[0] for path in referenced
        }
        partition_folders = {
            f"{path}/{name}"
            for path in referenced_parents
            for name in folders.list_names(self.spark, path)
        }
        return sorted(
            (table_folders - referenced_parents | partition_folders) - referenced
        )

    def _load(self, manifest_name: str) -> Release:
        manifest = json.loads(
            folders.read_text(self.spark, f"{self._listing}/{manifest_name}")
        )
        for files in manifest["tables"].values():
            files["paths"] = [
                path if urlsplit(path).scheme else f"{self.root}/{path}"
                for path in files["paths"]
            ]
        tables = {
            table: TableFiles(**files) for table, files in manifest["tables"].items()
        }
        return Release(manifest["number"], tables, manifest["note"])
