"""Quarantine invalid event lines so that they do not block an entire delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, when

from bunkhouse.model.feeds import EVENT_ROW_TYPES, MAPPINGS
from bunkhouse.operators.rows import any_of
from bunkhouse.sources.scratch import materialize, scratch_folder
from bunkhouse.sources.tables import open_tables

# Predicates selecting the event lines to validate against each table. An application may have no stay or payment.
EVENT_SCOPES = {
    "applications": "row_type = 'assignment'",
    "room_assignments": "row_type = 'assignment' AND assignment_code IS NOT NULL",
    "payments": "row_type = 'assignment' AND assignment_code IS NOT NULL",
    "maintenance_requests": "row_type = 'maintenance'",
}

# A line's quarantine reason is the first rule kind it violates, in this order.
RULE_PRECEDENCE = ("null", "length", "range", "status", "dates")


def _violates_rule_kind(rule_kind: str) -> Column:
    conditions = []
    for name, scope in EVENT_SCOPES.items():
        mapping = MAPPINGS[name]
        conditions += [
            f"{scope} AND ({rule.broken})" for rule in mapping.rules(rule_kind)
        ]
        if rule_kind == "null":
            conditions += [
                f"{scope} AND {column} IS NULL" for column in mapping.lookup_columns
            ]
    return any_of(conditions)


def classify_lines(events: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every event line: 'ignored', the violated rule kind, 'repeat' or 'clean'.

    If a delivery has several otherwise valid lines for one application or request, only the last is marked clean.
    """
    reject_reason = when(
        isnull("row_type") | ~col("row_type").isin(*EVENT_ROW_TYPES), "ignored"
    )
    for rule_kind in RULE_PRECEDENCE:
        reject_reason = reject_reason.when(_violates_rule_kind(rule_kind), rule_kind)
    code = expr("IF(row_type = 'assignment', application_code, maintenance_code)")
    flagged = events.withColumns({"fault": reject_reason, "code": code})

    key_columns = ["load_date", "row_type", "code"]
    valid_lines = flagged.filter("fault IS NULL")
    by_code = valid_lines.groupBy(*key_columns).agg(
        count("*").alias("lines"), F.max("line_id").alias("last")
    )
    duplicates = materialize(by_code.filter("lines > 1"), "repeated-codes")
    verdict = coalesce("fault", expr("IF(line_id < last, 'repeat', 'clean')"))
    return flagged.join(duplicates, key_columns, "left").select(
        *events.columns, verdict.alias("verdict")
    )


def quarantine_event_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each event line, unchanged and with its verdict, to the ``place=clean`` or ``place=quarantine`` partition.

    Returns the verdicts read back from the output.
    """
    output_dir = output_dir or scratch_folder(spark, "quarantine")
    classified = classify_lines(open_tables(spark, data_dir)["event_feed"])
    output = classified.withColumn(
        "place", expr("IF(verdict = 'clean', 'clean', 'quarantine')")
    )
    output.write.partitionBy("place").parquet(output_dir)
    return (
        spark.read.schema(output.schema)
        .parquet(output_dir)
        .select("line_id", "load_date", "verdict")
    )
