"""Data retention: move former students' records from the operational tables to archive tables."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bunkhouse.model.spec import Field, TableSpec
from bunkhouse.model.store import (
    APPLICATIONS,
    MAINTENANCE_REQUESTS,
    PAYMENTS,
    ROOM_ASSIGNMENTS,
    STORE,
    STUDENTS,
)
from bunkhouse.operators.constraints import count_foreign_key_violations
from bunkhouse.operators.merge import CHANGE_TYPE_COLUMN, DELETED, INSERTED
from bunkhouse.operators.rows import any_of, union_by_name
from bunkhouse.plans.batch import Batch, Violation, bootstrap_area, collect_violations
from bunkhouse.session import run_concurrently
from bunkhouse.sources.releases import Area, Release
from bunkhouse.sources.scratch import materialize, scratch_folder
from bunkhouse.sources.tables import STORE_FOLDER, open_tables

RETENTION_CUTOFF = date(2023, 6, 1)
PERSONAL_DATA_TABLES = (
    STUDENTS,
    APPLICATIONS,
    ROOM_ASSIGNMENTS,
    PAYMENTS,
    MAINTENANCE_REQUESTS,
)
OPEN_STATUSES = {
    "application_status": "Pending",
    "payment_status": "Pending",
    "maintenance_status": "Open",
}
OWNER_COLUMN = "owner_student_id"


def archive_spec(spec: TableSpec) -> TableSpec:
    """Build a table's archive spec, adding the owning student's id. Codes can be reused, so only ids are unique."""
    fields = (*spec.fields, Field(OWNER_COLUMN, "bigint"))
    return TableSpec(
        f"archived_{spec.name}", fields, id=spec.id, key=(spec.id,), derived_id=True
    )


def _read_tables_with_owner(
    read_table: Callable[[TableSpec], DataFrame],
) -> dict[TableSpec, DataFrame]:
    """Read the personal data tables, adding the owning student's id to each row."""
    applications = read_table(APPLICATIONS).withColumn(OWNER_COLUMN, col("student_id"))
    assignments = read_table(ROOM_ASSIGNMENTS).join(
        applications.select("application_id", OWNER_COLUMN), "application_id"
    )
    assignments = materialize(assignments, "owned-stays")
    return {
        STUDENTS: read_table(STUDENTS).withColumn(OWNER_COLUMN, col("student_id")),
        APPLICATIONS: applications,
        ROOM_ASSIGNMENTS: assignments,
        PAYMENTS: read_table(PAYMENTS).join(
            assignments.select("assignment_id", OWNER_COLUMN), "assignment_id"
        ),
        MAINTENANCE_REQUESTS: read_table(MAINTENANCE_REQUESTS).withColumn(
            OWNER_COLUMN, col("reported_by_student_id")
        ),
    }


def _is_recent_or_open(spec: TableSpec, cutoff: date) -> Column:
    date_predicates = [
        f"{field.name} >= DATE '{cutoff}'"
        for field in spec.fields
        if field.type == "date"
    ]
    return any_of(
        date_predicates
        + [
            f"{column} = '{OPEN_STATUSES[column]}'"
            for column in spec.columns
            if column in OPEN_STATUSES
        ]
    )


def move_former_students(store: Area, cutoff: date) -> Release:
    """Archive all records of students who have no pending or open records and none dated on or after the cutoff.

    The archive tables are in the same area, so one release publishes the archived and remaining rows atomically.
    """
    batch = Batch(store)
    tables = _read_tables_with_owner(batch.stored)
    active_ids = union_by_name(
        df.filter(_is_recent_or_open(spec, cutoff)).select(OWNER_COLUMN)
        for spec, df in tables.items()
    )
    former_ids = materialize(
        tables[STUDENTS]
        .select(OWNER_COLUMN)
        .join(active_ids.distinct(), OWNER_COLUMN, "left_anti"),
        "former",
    )

    def archive_records(spec: TableSpec) -> None:
        expired = tables[spec].join(former_ids, OWNER_COLUMN, "left_semi")
        archived = batch.merge(
            archive_spec(spec), expired.withColumn(CHANGE_TYPE_COLUMN, lit(INSERTED))
        )
        # Deletes need no new ids and cannot violate unique constraints. Foreign keys are checked below.
        delete_spec = replace(spec, derived_id=True, unique=(), foreign_keys=())
        batch.merge(delete_spec, archived.withColumn(CHANGE_TYPE_COLUMN, lit(DELETED)))

    def find_foreign_key_violations(spec: TableSpec) -> list[Violation]:
        foreign_keys = [
            key for key in spec.foreign_keys if key.parent in PERSONAL_DATA_TABLES
        ]
        return collect_violations(
            spec,
            (
                [
                    count_foreign_key_violations(
                        batch.table(spec), foreign_keys, batch.identities
                    )
                ]
                if foreign_keys
                else []
            ),
        )

    run_concurrently(store.spark, archive_records, PERSONAL_DATA_TABLES)
    for violations in run_concurrently(
        store.spark, find_foreign_key_violations, PERSONAL_DATA_TABLES
    ):
        batch.violations.extend(violations)
    return batch.publish(archived_before=cutoff.isoformat())


def archive_former_students(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = RETENTION_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive students who left before the cutoff, with all their records, and list the archive's contents.

    ``output_dir`` is a site directory, bootstrapped from ``data_dir`` if it has no store yet. Later runs append to
    its archive.
    """
    store = Area(spark, f"{output_dir or scratch_folder(spark, 'site')}/{STORE_FOLDER}")
    release = move_former_students(
        bootstrap_area(store, open_tables(spark, data_dir), STORE), cutoff
    )
    return union_by_name(
        release.read(spark, archive_spec(spec)).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.id} AS row_id",
            f"{spec.code} AS code",
            f"{OWNER_COLUMN} AS student_id",
        )
        for spec in PERSONAL_DATA_TABLES
    )
