"""Load deliveries into the operational store."""

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import partial
from operator import contains

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bunkhouse.model.feeds import MAPPINGS, FeedMapping
from bunkhouse.model.spec import TableSpec
from bunkhouse.model.store import STORE
from bunkhouse.operators.constraints import (
    VIOLATED_RULES_COLUMN,
    violated_rule_indices,
    count_flagged_violations,
    count_unique_violations_across_codes,
)
from bunkhouse.operators.keys import ParentReader, resolve_codes
from bunkhouse.operators.merge import delete_changes, upsert_changes
from bunkhouse.operators.rows import create_small_dataframe, union_by_name
from bunkhouse.plans.batch import (
    CHANGE_TYPES,
    Batch,
    BatchRejectedError,
    Violation,
    bootstrap_area,
    collect_violations,
)
from bunkhouse.session import run_steps_concurrently, run_concurrently
from bunkhouse.sources.deliveries import Delivery, stage_archived_deliveries
from bunkhouse.sources.releases import Area, Release
from bunkhouse.sources.scratch import materialize, scratch_folder
from bunkhouse.sources.tables import STORE_FOLDER, open_tables

log = logging.getLogger(__name__)

OUT_OF_ORDER_VIOLATION = Violation("delivery", "order", "load_date", 1)
LOOKUP_TABLES = {
    lookup.parent.name for mapping in MAPPINGS.values() for lookup in mapping.lookups
}


def group_by_dependency_level(
    mappings: Iterable[FeedMapping],
) -> list[list[FeedMapping]]:
    """Group mappings into levels of mutually independent tables. The input must list parents before children."""
    depths: dict[str, int] = {}
    levels: dict[int, list[FeedMapping]] = {}
    for mapping in mappings:
        depth = max(
            (depths.get(lookup.parent.name, -1) + 1 for lookup in mapping.lookups),
            default=0,
        )
        depths[mapping.table.name] = depth
        levels.setdefault(depth, []).append(mapping)
    return [levels[depth] for depth in sorted(levels)]


def _select_source_rows(mapping: FeedMapping, lines: DataFrame) -> DataFrame:
    source_rows = lines.selectExpr(*mapping.feed_columns)
    return source_rows.distinct() if mapping.distinct else source_rows


def map_lines_to_rows(
    mapping: FeedMapping, lines: DataFrame, parents: ParentReader
) -> DataFrame:
    """Map feed lines to table rows without assigning surrogate keys. Lines that fail a lookup are dropped."""
    return resolve_codes(_select_source_rows(mapping, lines), mapping.lookups, parents)


def _find_tables_with_possible_duplicates(
    delivery: Delivery, names: Collection[str] = MAPPINGS
) -> set[str]:
    """Find tables whose feed lines, including skipped ones, may have duplicate codes. Only code hashes are shuffled."""
    code_hashes = union_by_name(
        delivery.lines[mapping.row_type].selectExpr(
            f"'{name}' AS name", f"xxhash64({mapping.table.code}) AS code"
        )
        for name, mapping in MAPPINGS.items()
        if name in names
    )
    duplicates = code_hashes.groupBy("name", "code").count().filter("count > 1")
    return {name for (name,) in duplicates.select("name").distinct().collect()}


def _prune_parents(
    batch: Batch, mapping: FeedMapping, lines: DataFrame, parents: ParentReader
) -> ParentReader:
    """Return a parent reader that prunes most of the rows not referenced by ``lines``."""

    def read_pruned(parent: TableSpec) -> DataFrame:
        code_columns = (
            lookup.code_column for lookup in mapping.lookups if lookup.parent == parent
        )
        codes = union_by_name(
            lines.select(col(column).alias(parent.code)) for column in code_columns
        )
        return batch.split(parent, parents(parent), codes)[0]

    return read_pruned


def stage_table(
    batch: Batch,
    mapping: FeedMapping,
    lines: DataFrame,
    parents: ParentReader,
    may_repeat: bool,
) -> None:
    """Stage one delivery's changes to a single table."""
    # Skip foreign key checks: the ids come from the parent tables, and a load never deletes parent rows.
    spec = replace(mapping.table, foreign_keys=())
    stored_rows = batch.stored(spec, near=None if mapping.snapshot else lines)
    candidate_rows, _ = batch.split(spec, stored_rows, lines.select(*spec.key))
    incoming_rows = map_lines_to_rows(
        mapping, lines, _prune_parents(batch, mapping, lines, parents)
    )
    changes = upsert_changes(candidate_rows, incoming_rows, spec.key, may_repeat)
    if mapping.snapshot:
        # Detect deletes against all feed lines: a line that failed a lookup still shows that its row exists.
        changes = union_by_name(
            [
                changes,
                delete_changes(stored_rows.select(spec.id, *spec.key), lines, spec.key),
            ]
        )
    batch.merge(spec, changes)


def _collect_all_violations(
    batch: Batch, mapping: FeedMapping, lines: DataFrame
) -> list[Violation]:
    """Count all row-level, duplicate code and unique constraint violations, ignoring skipped lines.

    Row-level rules are evaluated before the lookups, so only codes and violation flags go through the joins, once.
    """
    spec = mapping.table
    parents = _prune_parents(batch, mapping, lines, batch.identities)
    rules = [rule for rule in spec.rules if rule.column in mapping.copied_columns]
    unique_columns = [column for rule in spec.unique for column in rule.columns]
    flagged_rows = _select_source_rows(mapping, lines).withColumn(
        VIOLATED_RULES_COLUMN, violated_rule_indices(rules)
    )
    incoming_rows = resolve_codes(flagged_rows, mapping.lookups, parents).select(
        spec.code, *unique_columns, VIOLATED_RULES_COLUMN
    )
    unique_violations = []
    if unique_columns:
        incoming_rows = materialize(incoming_rows, "judged-lines")
        candidate_rows, unaffected_rows = batch.split(
            spec, batch.stored(spec), incoming_rows.select(spec.code)
        )
        merged_rows = union_by_name(
            [
                unaffected_rows,
                candidate_rows.join(incoming_rows, spec.code, "left_anti"),
                incoming_rows,
            ]
        ).dropna(subset=[spec.code])
        unique_violations = [
            count_unique_violations_across_codes(merged_rows, spec.code, rule)
            for rule in spec.unique
        ]
    return collect_violations(
        spec,
        [count_flagged_violations(incoming_rows, spec.code, rules), *unique_violations],
    )


def load_delivery(store: Area, delivery: Delivery, thorough: bool = False) -> Release:
    """Upsert one delivery by code, parent tables first, and publish all tables atomically.

    Lookups see the parent tables with this delivery applied. A line with a null or unknown code is skipped for that
    table only. A duplicate code or rule violation rejects the delivery. The rejection is recorded as a release with
    unchanged tables, whose ``note`` has ``accepted`` set to false and lists the ``violations``. Once a table fails,
    its child tables are skipped, unless ``thorough`` is set to count every violation in every table.
    """
    return _load(
        store,
        delivery,
        lambda name: bool(_find_tables_with_possible_duplicates(delivery, [name])),
        thorough,
    )


def _load_sequentially(
    store: Area, deliveries: Sequence[Delivery], thorough: bool
) -> None:
    """Load deliveries in order, checking the next one for duplicate codes while the current one loads."""
    pending_loads = []
    for delivery in deliveries:
        tables_with_duplicates, *_ = run_steps_concurrently(
            store.spark,
            partial(_find_tables_with_possible_duplicates, delivery),
            *pending_loads,
        )
        pending_loads = [
            partial(
                _load,
                store,
                delivery,
                partial(contains, tables_with_duplicates),
                thorough,
            )
        ]
    run_steps_concurrently(store.spark, *pending_loads)


def _load(
    store: Area, delivery: Delivery, may_repeat: Callable[[str], bool], thorough: bool
) -> Release:
    batch = Batch(store)

    def stage(mapping: FeedMapping) -> None:
        stage_table(
            batch,
            mapping,
            delivery.lines[mapping.row_type],
            batch.identities,
            may_repeat(mapping.table.name),
        )

    def find_violations(mapping: FeedMapping) -> list[Violation]:
        return _collect_all_violations(batch, mapping, delivery.lines[mapping.row_type])

    for level in group_by_dependency_level(MAPPINGS.values()):
        if not batch.violations:
            batch.run(*(partial(stage, mapping) for mapping in level))
        elif thorough:
            # The batch will be rejected, so stage only the tables needed for child lookups.
            run_concurrently(
                store.spark,
                stage,
                (mapping for mapping in level if mapping.table.name in LOOKUP_TABLES),
            )
    if thorough and batch.violations:
        batch.violations = [
            violation
            for violations in run_concurrently(
                store.spark, find_violations, MAPPINGS.values()
            )
            for violation in violations
        ]
    return publish_or_reject(batch, delivery.load_date)


def publish_or_reject(batch: Batch, load_date: date) -> Release:
    """Publish a staged delivery, or record why it was rejected."""
    try:
        return batch.publish(load_date=load_date.isoformat(), accepted=True)
    except BatchRejectedError as error:
        return record_rejection(batch.area, batch.base, load_date, error)


def record_rejection(
    store: Area, base_release: Release, load_date: date, error: BatchRejectedError
) -> Release:
    """Record a rejected delivery's violations in a metadata-only release."""
    log.warning("The delivery of %s was refused: %s", load_date, error)
    violations = [asdict(violation) for violation in error.violations]
    return store.publish(
        base_release,
        {},
        {
            "load_date": load_date.isoformat(),
            "accepted": False,
            "violations": violations,
        },
    )


def list_finished_loads(store: Area) -> list[Release]:
    """Return all finished loads, accepted or rejected, oldest first."""
    return [release for release in store.history() if "load_date" in release.note]


def load_date_of(load: Release) -> date:
    return date.fromisoformat(load.note["load_date"])


def get_last_accepted_load(store: Area) -> Release | None:
    return next(
        (
            load
            for load in reversed(list_finished_loads(store))
            if load.note["accepted"]
        ),
        None,
    )


def admit_deliveries(store: Area, days: Iterable[date]) -> list[date]:
    """Return the delivery dates that still need loading, oldest first.

    A delivery older than the last accepted one is recorded as rejected here, because it would overwrite newer data.
    """
    last_load = get_last_accepted_load(store)
    pending_dates = []
    for load_date in sorted(
        set(days) - set(map(load_date_of, list_finished_loads(store)))
    ):
        if last_load and load_date < load_date_of(last_load):
            record_rejection(
                store,
                store.latest(),
                load_date,
                BatchRejectedError([OUT_OF_ORDER_VIOLATION]),
            )
        else:
            pending_dates.append(load_date)
    return pending_dates


def load_log(spark: SparkSession, loads: Sequence[Release]) -> DataFrame:
    """Return the insert, update and delete counts and the resulting row count for each load and store table."""
    rows = []
    for load in loads:
        for spec in STORE:
            changes = load.note.get("changes", {}).get(spec.name, {})
            counts = (changes.get(change_type, 0) for change_type in CHANGE_TYPES)
            rows.append(
                (
                    load_date_of(load),
                    spec.name,
                    load.note["accepted"],
                    *counts,
                    load.files(spec).rows,
                )
            )
    return create_small_dataframe(
        spark,
        rows,
        "load_date date, table_name string, accepted boolean, "
        "inserted bigint, updated bigint, deleted bigint, row_count bigint",
    )


def refusal_log(spark: SparkSession, loads: Sequence[Release]) -> DataFrame:
    """Return the rule violations recorded for each rejected load."""
    rows = [
        (
            load_date_of(load),
            violation["table"],
            violation["column"],
            violation["kind"],
            violation["count"],
        )
        for load in loads
        for violation in load.note.get("violations", ())
    ]
    schema = "load_date date, table_name string, column_name string, rule_kind string, violations bigint"
    return create_small_dataframe(spark, rows, schema)


def _load_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None, thorough: bool
) -> list[Release]:
    tables = open_tables(spark, data_dir)
    store = Area(spark, f"{output_dir or scratch_folder(spark, 'site')}/{STORE_FOLDER}")
    _, deliveries = run_steps_concurrently(
        spark,
        lambda: bootstrap_area(store, tables, STORE),
        lambda: stage_archived_deliveries(tables),
    )
    deliveries_by_date = {delivery.load_date: delivery for delivery in deliveries}
    _load_sequentially(
        store,
        [
            deliveries_by_date[load_date]
            for load_date in admit_deliveries(store, deliveries_by_date)
        ],
        thorough,
    )
    return list_finished_loads(store)


def load_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each archived delivery atomically into the nine store tables and return the change counts.

    ``output_dir`` is initialized as a site. Rerunning with the same directory loads only newly archived deliveries.
    """
    return load_log(spark, _load_archive(spark, data_dir, output_dir, thorough=False))


def refusal_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every archived delivery and return the violations of the rejected ones across all nine tables.

    Row-level rules count violating lines that were not skipped, ``repeat`` counts duplicated non-null codes,
    and ``unique`` counts values that multiple codes would share.
    """
    return refusal_log(spark, _load_archive(spark, data_dir, None, thorough=True))
