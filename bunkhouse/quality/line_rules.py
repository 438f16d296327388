"""Row-level validation of feed lines against the constraints of their target store tables, without code lookups."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, inline

from bunkhouse.model.feeds import (
    EVENT_FEED,
    MAPPINGS,
    MASTER_FEED,
    FeedMapping,
    get_archive_spec,
)
from bunkhouse.model.spec import Field
from bunkhouse.operators.constraints import rule_violations
from bunkhouse.operators.rows import union_by_name
from bunkhouse.sources.tables import Tables, open_tables


def _compute_column_metrics(
    tables: Tables, build_metrics: Callable[[FeedMapping, Field], Iterable[str]]
) -> DataFrame:
    """Compute named SQL aggregates per delivery, store table and column, in a single pass over each archive."""

    def aggregate_archive(archive) -> DataFrame:
        struct_exprs = [
            f"struct('{mapping.table.name}' AS table_name, '{field.name}' AS column_name, {', '.join(aggregates)})"
            for mapping in MAPPINGS.values()
            if get_archive_spec(mapping.row_type) is archive
            for field in mapping.copied_fields
            if (aggregates := build_metrics(mapping, field))
        ]
        by_delivery = (
            tables[archive.name]
            .groupBy("load_date")
            .agg(expr(f"array({', '.join(struct_exprs)}) AS cells"))
        )
        return by_delivery.select("load_date", inline("cells"))

    return union_by_name(map(aggregate_archive, (MASTER_FEED, EVENT_FEED)))


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in required columns per delivery and table, excluding lines with a null lookup code."""

    def build_metrics(mapping: FeedMapping, field: Field) -> list[str]:
        if field.nullable:
            return []
        not_null_exprs = (f"{column} IS NOT NULL" for column in mapping.lookup_columns)
        predicate = " AND ".join([f"row_type = '{mapping.row_type}'", *not_null_exprs])
        return [
            f"count_if({predicate}) AS checked_lines",
            f"count_if({predicate} AND {field.name} IS NULL) AS null_lines",
        ]

    return _compute_column_metrics(open_tables(spark, data_dir), build_metrics).filter(
        "checked_lines > 0"
    )


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery's string lengths, in code points, against the column limits to prevent truncation on load."""

    def build_metrics(mapping: FeedMapping, field: Field) -> list[str]:
        if field.length is None:
            return []
        length_expr = f"IF(row_type = '{mapping.row_type}', length({field.name}), NULL)"
        return [
            f"{field.length} AS allowed_length",
            f"max({length_expr}) AS longest",
            f"count_if({length_expr} > {field.length}) AS overlong_lines",
        ]

    return _compute_column_metrics(open_tables(spark, data_dir), build_metrics).dropna(
        subset=["longest"]
    )


def _find_violations(tables: Tables, rule_kind: str, value_type: str) -> DataFrame:
    """Return each line's violations of the given rule kind, with the code of its target row.

    Room types are skipped because the room rules already validate capacity on the same lines.
    """
    return union_by_name(
        rule_violations(
            tables.lines(mapping.row_type), mapping.rules(rule_kind), value_type
        ).select(
            "load_date",
            "row_type",
            col(mapping.table.code).alias("code"),
            "column_name",
            "bad_value",
        )
        for mapping in MAPPINGS.values()
        if mapping.rules(rule_kind) and not mapping.distinct
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numeric feed values outside the store's allowed ranges, one row per line and violated rule."""
    return _find_violations(open_tables(spark, data_dir), "range", "decimal(12,2)")


def check_status_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per delivery, the statuses that are not among the store's allowed values."""
    violations = _find_violations(open_tables(spark, data_dir), "status", "string")
    return violations.groupBy("load_date", "column_name", "bad_value").agg(
        count("*").alias("line_count")
    )


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event lines whose stay ends before it starts, or whose repair was completed before it was requested."""
    tables = open_tables(spark, data_dir)
    return union_by_name(
        tables.lines(mapping.row_type)
        .filter(rule.broken)
        .selectExpr(
            "line_id",
            "load_date",
            "row_type",
            f"{mapping.table.code} AS code",
            f"{rule.compared_with} AS start_date",
            f"{rule.column} AS end_date",
            f"datediff({rule.compared_with}, {rule.column}) AS days_early",
        )
        for mapping in MAPPINGS.values()
        for rule in mapping.rules("dates")
    )
