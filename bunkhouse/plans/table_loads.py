"""Jobs that apply the archived deliveries to a single table in isolation.

Each job publishes its table to ``output_dir``, or to a new checkpoint directory by default. Rerunning with the same
directory resumes from the existing table.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from bunkhouse.model.feeds import MAPPINGS, get_archive_spec
from bunkhouse.model.spec import Field, TableSpec
from bunkhouse.operators.constraints import rule_violations
from bunkhouse.operators.merge import KEY_COUNT_COLUMN, insert_changes
from bunkhouse.operators.rows import union_by_name
from bunkhouse.plans.batch import (
    Batch,
    BatchRejectedError,
    Violation,
    bootstrap_area,
    duplicate_key_rule,
)
from bunkhouse.plans.store_load import (
    admit_deliveries,
    publish_or_reject,
    record_rejection,
    stage_table,
    map_lines_to_rows,
)
from bunkhouse.session import run_steps_concurrently
from bunkhouse.sources.deliveries import stage_archived_deliveries, stage_archive
from bunkhouse.sources.releases import Area
from bunkhouse.sources.scratch import scratch_folder
from bunkhouse.sources.tables import open_tables

LAST_LOAD_COLUMN = "last_load_date"

APPLICATION_IDS = TableSpec(
    "applications",
    (Field("application_code", "string"), Field("application_id", "bigint")),
    id="application_id",
    key=("application_code",),
).with_date("first_load_date")


def _violations_by_delivery(
    spec: TableSpec, df: DataFrame
) -> dict[date, list[Violation]]:
    """Count row-level rule violations and duplicate codes for all deliveries in a single job."""
    row_violations = rule_violations(
        df, [rule for rule in spec.rules if rule.column != spec.id]
    )
    duplicates = rule_violations(
        df.groupBy(LAST_LOAD_COLUMN, spec.code).agg(count("*").alias(KEY_COUNT_COLUMN)),
        [duplicate_key_rule(spec)],
    )
    violations_by_date: dict[date, list[Violation]] = {}
    for load_date, *violation_fields in (
        union_by_name([row_violations, duplicates])
        .groupBy(LAST_LOAD_COLUMN, "rule_kind", "column_name")
        .count()
        .collect()
    ):
        violations_by_date.setdefault(load_date, []).append(
            Violation(spec.name, *violation_fields)
        )
    return violations_by_date


def load_table(
    spark: SparkSession, data_dir: str, table_name: str, output_dir: str | None = None
) -> DataFrame:
    """Apply every archived delivery to one store table, using its parent tables as stored, and return the final table.

    Each delivery is validated against this table's rules only, and one with an invalid line is rejected before the
    merge. ``last_load_date`` is the date of the last accepted delivery that contained the row.
    """
    tables = open_tables(spark, data_dir)
    spec = MAPPINGS[table_name].table.with_date(LAST_LOAD_COLUMN)
    feed_columns = MAPPINGS[table_name].feed_columns
    mapping = replace(MAPPINGS[table_name], table=spec)
    load_dates, staged_lines = stage_archive(
        tables.read(get_archive_spec(mapping.row_type)),
        [mapping.row_type],
        feed_columns,
    )
    lines = staged_lines.withColumnRenamed("load_date", LAST_LOAD_COLUMN)
    store, violations_by_date = run_steps_concurrently(
        spark,
        lambda: bootstrap_area(
            Area(spark, output_dir or scratch_folder(spark, table_name)), tables, [spec]
        ),
        lambda: _violations_by_delivery(
            spec, map_lines_to_rows(mapping, lines, tables.read)
        ),
    )
    for load_date in admit_deliveries(store, load_dates):
        if load_date in violations_by_date:
            record_rejection(
                store,
                store.latest(),
                load_date,
                BatchRejectedError(violations_by_date[load_date]),
            )
        else:
            batch = Batch(store)
            stage_table(
                batch,
                mapping,
                lines.filter(col(LAST_LOAD_COLUMN) == load_date),
                tables.read,
                may_repeat=False,
            )
            publish_or_reject(batch, load_date)
    return store.read(spec)


def load_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert students by code; emails and phone numbers must stay unique."""
    return load_table(spark, data_dir, "students", output_dir)


def load_dormitories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert dormitories by code; names need not be unique."""
    return load_table(spark, data_dir, "dormitories", output_dir)


def load_room_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert room types from the room feed; a delivery with conflicting capacities for one type is rejected."""
    return load_table(spark, data_dir, "room_types", output_dir)


def load_rooms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert rooms by code, looking up their dormitory and room type."""
    return load_table(spark, data_dir, "rooms", output_dir)


def load_staff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert staff by code, looking up their home dormitory; phone numbers must stay unique."""
    return load_table(spark, data_dir, "staff", output_dir)


def load_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert applications from the assignment feed, looking up the student and the preferred room type."""
    return load_table(spark, data_dir, "applications", output_dir)


def load_room_assignments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert stays from the assignment feed, at most one per application; overlap and capacity are not checked."""
    return load_table(spark, data_dir, "room_assignments", output_dir)


def load_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert payments from the assignment feed, looking up their stay."""
    return load_table(spark, data_dir, "payments", output_dir)


def load_maintenance_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Synchronize requests with each delivered snapshot: upsert its rows and delete requests missing from it."""
    return load_table(spark, data_dir, "maintenance_requests", output_dir)


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a persistent application code-to-id mapping; each delivery's new codes get ids above all earlier ones."""
    tables = open_tables(spark, data_dir)
    area = bootstrap_area(
        Area(spark, output_dir or scratch_folder(spark, "application-ids")),
        tables,
        [APPLICATION_IDS],
    )
    for delivery in stage_archived_deliveries(
        tables, ["assignment"], APPLICATION_IDS.key
    ):
        codes = delivery.lines["assignment"].select("application_code").dropna()
        batch = Batch(area)
        inserts = insert_changes(
            batch.stored(APPLICATION_IDS, near=codes), codes, APPLICATION_IDS.key
        )
        batch.merge(
            APPLICATION_IDS,
            inserts.withColumn("first_load_date", lit(delivery.load_date)),
        )
        batch.publish(load_date=delivery.load_date.isoformat())
    return area.read(APPLICATION_IDS)
