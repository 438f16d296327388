"""Data quality checks on delivery codes: duplicates, unique constraint violations and unresolved lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    stack,
    when,
    xxhash64,
)

from bunkhouse.functions.text import normalize_text
from bunkhouse.model.feeds import MAPPINGS, MASTER_FILES, FeedMapping
from bunkhouse.operators.keys import resolve_codes
from bunkhouse.operators.rows import union_by_name
from bunkhouse.quality.quarantine import EVENT_SCOPES
from bunkhouse.sources.scratch import materialize
from bunkhouse.sources.tables import Tables, open_tables


def _find_duplicate_fingerprints(df: DataFrame, count_expr: Column) -> DataFrame:
    """Materialize the ``fingerprint`` values whose count is greater than 1.

    Duplicates are rare, so prefiltering by hash means only a few full rows are shuffled. Those rows are then
    compared by value, so hash collisions do not affect the result.
    """
    counts = df.groupBy("fingerprint").agg(count_expr.alias("count"))
    return materialize(counts.filter("count > 1").drop("count"), "suspects")


def check_repeated_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that a delivery would upsert twice. ``variants`` is 1 for exact duplicates, higher for conflicts.

    As in a load, lines whose lookups fail against the stored parent tables are skipped.
    """
    tables = open_tables(spark, data_dir)
    key_columns = ["load_date", "table_name", "code"]

    def fingerprint_lines(mapping: FeedMapping) -> DataFrame:
        key_exprs = [
            f"'{mapping.table.name}' AS table_name",
            f"{mapping.table.code} AS code",
        ]
        lines = tables.lines(mapping.row_type).selectExpr(
            "load_date", *key_exprs, *mapping.feed_columns
        )
        return lines.filter("code IS NOT NULL").withColumn(
            "fingerprint", xxhash64(*key_columns)
        )

    lines = {mapping: fingerprint_lines(mapping) for mapping in MAPPINGS.values()}
    candidates = _find_duplicate_fingerprints(
        union_by_name(df.select("fingerprint") for df in lines.values()), count("*")
    )

    def serialize_candidates(mapping: FeedMapping) -> DataFrame:
        resolved = resolve_codes(
            lines[mapping].join(candidates, "fingerprint"), mapping.lookups, tables.read
        )
        columns_sql = ", ".join(
            column for column in mapping.table.columns if column != mapping.table.id
        )
        return resolved.selectExpr(
            *key_columns,
            f"{mapping.distinct} AS counts_once",
            f"to_json(struct({columns_sql})) AS content",
        )

    return (
        union_by_name(map(serialize_candidates, lines))
        .groupBy(*key_columns, "counts_once", "content")
        .count()
        .groupBy(*key_columns)
        .agg(
            expr("sum(IF(counts_once, 1, count)) AS line_count"),
            count("*").alias("variants"),
        )
        .filter("line_count > 1")
    )


def _unpivot_unique_columns(
    df: DataFrame, mapping: FeedMapping, *extra_columns: str
) -> DataFrame:
    """Unpivot to one row per input row and unique-constrained column, using the feed's column names."""
    feed_names = {lookup.id_column: lookup.code_column for lookup in mapping.lookups}
    unique_columns = [
        feed_names.get(column, column)
        for rule in mapping.table.unique
        for column in rule.columns
    ]
    id_columns = [
        *extra_columns,
        lit(mapping.table.name).alias("table_name"),
        col(mapping.table.code).alias("code"),
    ]
    unpivoted = df.dropna(subset=[mapping.table.code]).unpivot(
        id_columns, unique_columns, "column_name", "shared_value"
    )
    return unpivoted.withColumn(
        "fingerprint", xxhash64("table_name", "column_name", "shared_value")
    )


def check_unique_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails, phones and applications that would violate a unique constraint if a delivery were merged.

    A stored row's value is ignored if the delivery contains its code, so two rows can swap values.
    """
    tables = open_tables(spark, data_dir)
    stored_tables = {
        "students": tables["students"],
        "staff": tables["staff"],
        "room_assignments": tables["room_assignments"].join(
            tables["applications"], "application_id"
        ),
    }
    stored = union_by_name(
        _unpivot_unique_columns(df, MAPPINGS[name])
        for name, df in stored_tables.items()
    )
    mappings = [MAPPINGS[name] for name in stored_tables]
    incoming = union_by_name(
        _unpivot_unique_columns(tables.lines(mapping.row_type), mapping, "load_date")
        for mapping in mappings
    )
    combined = union_by_name([stored, incoming]).filter("shared_value IS NOT NULL")
    candidates = materialize(
        combined.join(
            _find_duplicate_fingerprints(combined, count_distinct("code")),
            "fingerprint",
        ).distinct(),
        "contested",
    )

    # A stored row (null load date) conflicts with an incoming value unless the same delivery also upserts that row.
    constraint_key = ["table_name", "column_name"]
    incoming_candidates = candidates.filter("load_date IS NOT NULL")
    stored_candidates = candidates.filter("load_date IS NULL").drop("load_date")
    stored_matches = (
        incoming_candidates.select("load_date", *constraint_key, "shared_value")
        .distinct()
        .join(stored_candidates, [*constraint_key, "shared_value"])
    )
    join_keys = ["load_date", *constraint_key, "code"]
    updated_keys = (
        incoming.join(stored_candidates, [*constraint_key, "code"], "left_semi")
        .select(*join_keys)
        .distinct()
    )
    merged = union_by_name(
        [incoming_candidates, stored_matches.join(updated_keys, join_keys, "left_anti")]
    )
    return (
        merged.groupBy("load_date", *constraint_key, "shared_value")
        .agg(
            count("*").alias("holders"),
            F.min("code").alias("first_code"),
            F.max("code").alias("last_code"),
        )
        .filter("holders > 1")
    )


def _known_codes(tables: Tables, parents: list[FeedMapping]) -> DataFrame:
    """Return each parent's codes, ``exact`` and normalized, with a stored flag and their earliest load date."""
    occurrences = union_by_name(
        df.selectExpr(
            f"'{parent.table.name}' AS parent",
            f"{parent.table.code} AS code",
            source_expr,
        )
        for parent in parents
        for df, source_expr in (
            (tables.read(parent.table), "true AS stored"),
            (tables.lines(parent.row_type), "load_date"),
        )
    )
    code_variants = stack(
        lit(2), lit(True), "code", lit(False), normalize_text("code")
    ).alias("exact", "spelling")
    known_codes = (
        occurrences.dropna(subset=["code"])
        .select("*", code_variants)
        .groupBy("parent", "exact", "spelling")
        .agg(F.max("stored").alias("stored"), F.min("load_date").alias("first_sent"))
    )
    return materialize(known_codes, "known-codes")


def unresolved_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the student, room, room type and staff codes for which a load would silently skip an event line.

    A code is known if it is stored, or appears in a master file of the same or an earlier delivery.
    ``reason`` is 'missing' for a null, 'near' if only surrounding spaces or ASCII case differ, otherwise 'unknown'.
    """
    tables = open_tables(spark, data_dir)
    lookups = [
        (scope, lookup)
        for name, scope in EVENT_SCOPES.items()
        for lookup in MAPPINGS[name].lookups
        if MAPPINGS[lookup.parent.name].row_type in MASTER_FILES
    ]
    known_codes = _known_codes(
        tables,
        [
            MAPPINGS[name]
            for name in sorted({lookup.parent.name for _, lookup in lookups})
        ],
    )
    stack_args = (
        f"{scope}, '{lookup.code_column}', '{lookup.parent.name}', {lookup.code_column}"
        for scope, lookup in lookups
    )
    references = tables["event_feed"].selectExpr(
        "line_id",
        "load_date",
        f"stack({len(lookups)}, {', '.join(stack_args)}) AS (applies, column_name, parent, code)",
    )

    def add_found_flag(df: DataFrame, exact: bool) -> DataFrame:
        keyed = df.withColumn(
            "spelling", col("code") if exact else normalize_text("code")
        )
        joined = keyed.join(
            known_codes.filter(col("exact") == exact), ["parent", "spelling"], "left"
        )
        return joined.selectExpr(
            *references.columns,
            "coalesce(stored OR first_sent <= load_date, false) AS found",
        )

    unresolved = add_found_flag(references.filter("applies"), exact=True).filter(
        "NOT found"
    )
    reason = (
        when(isnull("code"), "missing")
        .when(col("found"), "near")
        .otherwise("unknown")
        .alias("reason")
    )
    return add_found_flag(unresolved, exact=False).select(
        "line_id", "column_name", "load_date", "code", reason
    )
