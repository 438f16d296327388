"""Audits of stored tables, covering data that bypassed load validation and anomalies that no constraint catches."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, struct

from bunkhouse.analytics.money import stay_payments
from bunkhouse.analytics.stays import resident_stays
from bunkhouse.model.spec import TableSpec, Unique
from bunkhouse.model.store import (
    MAINTENANCE_REQUESTS,
    PAYMENTS,
    ROOM_ASSIGNMENTS,
    STORE,
)
from bunkhouse.operators.constraints import (
    count_rule_violations,
    count_foreign_key_violations,
    count_unique_violations,
    find_orphans,
)
from bunkhouse.operators.history import CURRENT, START, validity_periods
from bunkhouse.operators.periods import (
    count_active_periods,
    join_points_to_periods,
    merge_periods,
)
from bunkhouse.operators.rows import differing_fields_sql, union_by_name
from bunkhouse.plans.star import build_room_snapshot
from bunkhouse.sources.tables import Tables, open_tables

# SQL predicates for likely errors that the store allows, evaluated on each row joined to its parent.
STAY_CHECKS = {
    "application not approved": "application_status != 'Approved'",
    "starts before application": "assigned_from < application_date",
}
PAYMENT_CHECKS = {
    "billed before stay": "last_day(payment_month) < assigned_from",
    "billed after stay": "trunc(payment_month, 'month') > assigned_to",
}
REQUEST_CHECKS = {
    "completed without date": "maintenance_status = 'Completed' AND completed_date IS NULL",
    "open with completion date": "maintenance_status = 'Open' AND completed_date IS NOT NULL",
    "reporter lived elsewhere": "lived_there IS NULL",
}


def find_orphan_rows(
    tables: Tables | Mapping[str, DataFrame], specs: Iterable[TableSpec] = STORE
) -> DataFrame:
    """Return one row per record and foreign key with a missing parent. An orphaned parent still counts as present."""
    return union_by_name(
        find_orphans(
            tables[spec.name],
            foreign_key.column,
            tables[foreign_key.parent.name],
            foreign_key.parent.id,
        ).selectExpr(
            f"'{spec.name}' AS table_name",
            f"'{foreign_key.column}' AS column_name",
            f"{spec.id} AS row_id",
            f"'{foreign_key.parent.name}' AS parent_table",
            f"{foreign_key.column} AS missing_id",
        )
        for spec in specs
        for foreign_key in spec.foreign_keys
    )


def find_history_conflicts(history: DataFrame, code_column: str) -> DataFrame:
    """Return the codes with multiple current versions or overlapping validity periods."""
    version_counts = history.groupBy(code_column).agg(
        count("*").alias("versions"), count_if(CURRENT).alias("current_versions")
    )
    overlaps = count_active_periods(validity_periods(history), [code_column]).filter(
        "active > 1"
    )
    first_overlaps = overlaps.groupBy(code_column).agg(
        F.min("first_day").alias("first_overlap_day")
    )
    return version_counts.join(first_overlaps, code_column, "left").filter(
        "current_versions > 1 OR first_overlap_day IS NOT NULL"
    )


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the store's declared constraints, to validate a pre-existing or imported store.

    Row-level rules count rows, unique keys count duplicated values, and foreign keys count distinct missing ids.
    """
    tables = open_tables(spark, data_dir)

    def audit_table(spec: TableSpec) -> DataFrame:
        df = tables.read(spec)
        counts = [
            count_rule_violations(
                df, [rule for rule in spec.rules if rule.kind != "size"]
            )
        ]
        counts += [
            count_unique_violations(df, rule)
            for rule in (Unique((spec.id,)), Unique(spec.key), *spec.unique)
        ]
        if spec.foreign_keys:
            counts.append(
                count_foreign_key_violations(df, spec.foreign_keys, tables.read)
            )
        return union_by_name(counts).selectExpr(
            f"'{spec.name}' AS table_name", "column_name", "rule_kind", "violations"
        )

    return union_by_name(map(audit_table, STORE))


def _run_audit_checks(
    df: DataFrame, spec: TableSpec, checks: Mapping[str, str]
) -> DataFrame:
    findings_sql = ", ".join(
        f"IF({condition}, '{finding}', NULL)" for finding, condition in checks.items()
    )
    identifier_columns = [f"'{spec.name}' AS table_name", f"{spec.code} AS code"]
    return df.selectExpr(
        *identifier_columns, f"explode(array({findings_sql})) AS finding"
    ).filter("finding IS NOT NULL")


def implausible_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stays, payments and requests that satisfy all constraints but fail a consistency check, one row per finding.

    Reports do not exclude these records, so check them first when a metric looks wrong.
    """
    tables = open_tables(spark, data_dir)
    residence_keys = ["room_id", "student_id"]
    request_keys = ["room_id", "student_id", "request_date"]
    requests = tables["maintenance_requests"].withColumnRenamed(
        "reported_by_student_id", "student_id"
    )
    residence_periods = merge_periods(resident_stays(tables), residence_keys)
    resident_requests = join_points_to_periods(
        requests.select(*request_keys).distinct(),
        residence_periods,
        residence_keys,
        "request_date",
    )
    requests_with_residency = requests.join(
        resident_requests.selectExpr(*request_keys, "true AS lived_there"),
        request_keys,
        "left",
    )
    stays = tables["room_assignments"].join(tables["applications"], "application_id")
    return union_by_name(
        [
            _run_audit_checks(stays, ROOM_ASSIGNMENTS, STAY_CHECKS),
            _run_audit_checks(stay_payments(tables), PAYMENTS, PAYMENT_CHECKS),
            _run_audit_checks(
                requests_with_residency, MAINTENANCE_REQUESTS, REQUEST_CHECKS
            ),
        ]
    )


def room_history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift between the room history and the store, previewing the next refresh without writing anything.

    ``drift`` is 'changed' if the current version differs, 'unversioned' if a room has no current version, and
    'departed' if a current version's room is no longer in the store. A refresh never expires departed versions.
    """
    tables = open_tables(spark, data_dir)
    snapshot = build_room_snapshot(tables)
    tracked_columns = snapshot.drop("room_code").columns
    current_versions = (
        tables["dim_room"]
        .filter(CURRENT)
        .select("room_code", START, struct(*tracked_columns).alias("version"))
    )
    comparison = snapshot.select(
        "room_code", struct(*tracked_columns).alias("room")
    ).join(current_versions, "room_code", "full")
    return comparison.filter("room IS DISTINCT FROM version").selectExpr(
        "room_code",
        "CASE WHEN version IS NULL THEN 'unversioned' WHEN room IS NULL THEN 'departed' ELSE 'changed' END AS drift",
        f"IF(room != version, {differing_fields_sql('room', 'version', tracked_columns)}, NULL) AS changed_columns",
        f"{START} AS current_since",
    )
