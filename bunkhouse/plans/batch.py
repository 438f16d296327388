"""Stage, validate and atomically publish changes to multiple tables."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr, monotonically_increasing_id

from bunkhouse.model.spec import Rule, TableSpec, Unique
from bunkhouse.operators.bloom import split_by_keys
from bunkhouse.operators.constraints import (
    conform_to_schema,
    count_foreign_key_violations,
    count_duplicate_keys,
    count_unique_violations,
    select_foreign_key_values,
)
from bunkhouse.operators.keys import assign_ids
from bunkhouse.operators.merge import (
    CHANGE_TYPE_COLUMN,
    KEY_COUNT_COLUMN,
    DELETED,
    INSERTED,
    UPDATED,
    apply_changes,
)
from bunkhouse.operators.rows import union_by_name
from bunkhouse.session import run_steps_concurrently, run_concurrently
from bunkhouse.sources import folders
from bunkhouse.sources.buckets import bucket_count, affected_bucket_paths, write_buckets
from bunkhouse.sources.parquet import MAX_OPEN_FILES
from bunkhouse.sources.releases import Area, Release, TableFiles, read_table
from bunkhouse.sources.tables import Tables

CHANGE_TYPES = (INSERTED, UPDATED, DELETED)

# Insert-only batches append folders to a table. They are compacted once there are this many per bucket.
MOST_FOLDERS = 100


@dataclass(frozen=True, order=True)
class Violation:
    """A violated constraint and the number of rows or values that violate it."""

    table: str
    kind: str
    column: str
    count: int

    def __str__(self) -> str:
        return f"{self.table}.{self.column} breaks its {self.kind} rule {self.count} time(s)"


class BatchRejectedError(Exception):
    """Raised when a batch violates at least one constraint. Nothing is published."""

    def __init__(self, violations: Sequence[Violation]):
        self.violations = sorted(violations)
        super().__init__("; ".join(map(str, self.violations)))


@dataclass(frozen=True)
class _StagedTable:
    """Written but unpublished rows: a full table, or a change set with row counts per change type in ``changes``."""

    spec: TableSpec
    path: str
    rows: DataFrame
    count: int
    last_id: int
    changes: dict[str, int]

    @property
    def replaces(self) -> bool:
        return not self.changes

    @property
    def only_inserts(self) -> bool:
        return self.changes.get(INSERTED) == self.count

    @property
    def identity(self) -> Sequence[str]:
        return [self.spec.id] if self.spec.id else self.spec.key

    def applied_to(self, existing: DataFrame) -> DataFrame:
        return apply_changes(existing, self.rows, self.identity)


def _count_matching_rows(predicates: Iterable[str]) -> Column:
    """Build an aggregate that returns an array with the number of rows matching each SQL predicate."""
    return expr(
        f"array({', '.join(f'count_if({predicate})' for predicate in predicates)})"
    )


def collect_violations(spec: TableSpec, counts: Sequence[DataFrame]) -> list[Violation]:
    """Collect violation counts (one row per rule) in a single job and return the nonzero ones."""
    return (
        [
            Violation(spec.name, *row)
            for row in union_by_name(counts).collect()
            if row.violations
        ]
        if counts
        else []
    )


def duplicate_key_rule(spec: TableSpec) -> Rule:
    """Build a rule that reports one violation per duplicate key. Null keys are covered by a separate rule."""
    not_null_predicates = (f"{column} IS NOT NULL" for column in spec.key)
    return Rule(
        "repeat",
        ", ".join(spec.key),
        " AND ".join([f"{KEY_COUNT_COLUMN} > 1", *not_null_predicates]),
    )


class Batch:
    """Staged changes for the next release of an area. Different tables may be staged concurrently.

    Row-level rules are validated during the write, without an extra pass. Unique and foreign key constraints are
    validated at publish time at the latest. Existing rows are assumed valid. They are rewritten only after all
    validation has passed, and only in the affected buckets.
    """

    def __init__(self, area: Area):
        self.area = area
        self.spark = area.spark
        self.base = area.latest()
        self.violations: list[Violation] = []
        self._stored: dict[str, DataFrame] = {}
        self._staged: dict[str, _StagedTable] = {}
        self._unchecked: list[_StagedTable] = []

    def stored(self, spec: TableSpec, near: DataFrame | None = None) -> DataFrame:
        """Return the table as it was before this batch, optionally pruned to the buckets of the rows in ``near``."""
        files = self.base.files(spec)
        if near is not None and files.buckets > 1:
            return read_table(
                self.spark, spec, affected_bucket_paths(files, spec, near)
            )
        if spec.name not in self._stored:
            self._stored[spec.name] = self.base.read(self.spark, spec)
        return self._stored[spec.name]

    def table(self, spec: TableSpec, near: DataFrame | None = None) -> DataFrame:
        """Like :meth:`stored`, but with this batch's changes applied."""
        staged = self._staged.get(spec.name)
        if staged is None or staged.replaces or staged.only_inserts:
            return self._with_inserts(spec, near)
        return staged.applied_to(self.stored(spec, near))

    def identities(self, spec: TableSpec) -> DataFrame:
        """Return the id and key columns of :meth:`table`. Updates change neither, so they need not be applied."""
        staged = self._staged.get(spec.name)
        df = (
            self.table(spec)
            if staged and staged.changes.get(DELETED)
            else self._with_inserts(spec)
        )
        return df.selectExpr(*dict.fromkeys((spec.id, *spec.key)))

    def split(
        self, spec: TableSpec, df: DataFrame, keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split a table's rows into join candidates for the materialized ``keys`` and rows that cannot match.

        The Bloom filter is only worthwhile for a large table and relatively few keys. Otherwise all rows are candidates.
        """
        row_count = self.base.files(spec).rows
        if bucket_count(row_count) > 1 and (key_count := keys.count()) < row_count // 2:
            return split_by_keys(df, keys, key_count)
        return df, df.limit(0)

    def merge(
        self, spec: TableSpec, changes: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Stage a change set and return it as written. New rows get unused ids, ordered by ``order_by`` or the key."""
        if spec.id and not spec.derived_id:
            changes = assign_ids(
                changes, spec.id, order_by or spec.key, self.base.files(spec).last_id
            )
        duplicate_rules = (
            [duplicate_key_rule(spec)] if KEY_COUNT_COLUMN in changes.columns else []
        )
        return self._stage(spec, changes, [*spec.rules, *duplicate_rules], CHANGE_TYPES)

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Stage a full overwrite and return it as written. Any generated ids are unique, but meaningless outside it."""
        if spec.id and spec.id not in df.columns:
            df = df.withColumn(spec.id, monotonically_increasing_id() + 1)
        return self._stage(spec, df, spec.rules, ())

    def run(self, *steps: Callable[[], object]) -> None:
        """Run staging steps concurrently while validating the unique and foreign keys of previously staged tables."""
        unchecked, self._unchecked = self._unchecked, []
        run_steps_concurrently(
            self.spark,
            *steps,
            *(
                partial(self._check_keys, staged)
                for staged in unchecked
                if staged.count
            ),
        )

    def publish(self, **metadata) -> Release:
        """Publish all staged tables with ``metadata`` and change counts, or raise :class:`BatchRejectedError`."""
        if not self.violations:
            self.run()
        if self.violations:
            raise BatchRejectedError(self.violations)
        staged = [self._staged[name] for name in sorted(self._staged)]
        files = run_concurrently(self.spark, self._final_files, staged)
        change_counts = {
            table.spec.name: table.changes for table in staged if not table.replaces
        }
        files_by_table = {
            table.spec.name: table_files for table, table_files in zip(staged, files)
        }
        return self.area.publish(
            self.base, files_by_table, {**metadata, "changes": change_counts}
        )

    def _with_inserts(
        self, spec: TableSpec, near: DataFrame | None = None
    ) -> DataFrame:
        staged = self._staged.get(spec.name)
        if staged and staged.replaces:
            return staged.rows
        if staged and staged.changes[INSERTED]:
            return self.stored(spec, near).unionByName(
                staged.rows.filter(f"{CHANGE_TYPE_COLUMN} = '{INSERTED}'").drop(
                    CHANGE_TYPE_COLUMN
                )
            )
        return self.stored(spec, near)

    def _stage(
        self,
        spec: TableSpec,
        df: DataFrame,
        rules: Sequence[Rule],
        change_types: Sequence[str],
    ) -> DataFrame:
        not_deleted = f"{CHANGE_TYPE_COLUMN} != '{DELETED}'" if change_types else "true"
        observation = Observation()
        observed = df.observe(
            observation,
            expr("count(*) AS count"),
            expr(f"coalesce(max({spec.id or 0}), 0) AS last_id"),
            _count_matching_rows(
                f"{CHANGE_TYPE_COLUMN} = '{change_type}'"
                for change_type in change_types
            ).alias("changes"),
            _count_matching_rows(
                f"({rule.broken}) AND {not_deleted}" for rule in rules
            ).alias("broken"),
        )
        conformed = (
            conform_to_schema(observed, spec, CHANGE_TYPE_COLUMN)
            if change_types
            else conform_to_schema(observed, spec)
        )
        path = self.area.write(spec.name, conformed, *spec.partition_by)

        metrics = observation.get
        violation_counts = zip(rules, metrics["broken"])
        self.violations.extend(
            [
                Violation(spec.name, rule.kind, rule.column, count)
                for rule, count in violation_counts
                if count
            ]
        )
        written = self.spark.read.schema(conformed.schema).parquet(path)
        change_counts = dict(zip(change_types, metrics["changes"]))
        self._staged[spec.name] = _StagedTable(
            spec, path, written, metrics["count"], metrics["last_id"], change_counts
        )
        self._unchecked.append(self._staged[spec.name])
        return written

    def _rivals(self, staged: _StagedTable, rule: Unique) -> DataFrame:
        """Return the updated table's rows that hold a staged value. Existing values are unique, so no others conflict."""
        if staged.replaces:
            return staged.rows
        staged_values = staged.rows.select(*rule.columns)
        candidates, _ = self.split(staged.spec, self.stored(staged.spec), staged_values)
        return staged.applied_to(
            candidates.join(staged_values.distinct(), list(rule.columns), "left_semi")
        )

    def _check_keys(self, staged: _StagedTable) -> None:
        spec = staged.spec
        counts = [
            count_unique_violations(self._rivals(staged, rule), rule)
            for rule in spec.unique
        ]
        # A merge matches on the key, so only a full overwrite can introduce duplicate keys.
        if staged.replaces and spec.key:
            counts.append(count_duplicate_keys(staged.rows, spec))
        if spec.foreign_keys:
            counts.append(
                count_foreign_key_violations(
                    select_foreign_key_values(staged.rows, spec),
                    spec.foreign_keys,
                    self.identities,
                )
            )
        self.violations.extend(collect_violations(spec, counts))

    def _rewrite(
        self, staged: _StagedTable, paths: Sequence[str], num_buckets: int
    ) -> list[str]:
        """Rewrite the given folders with the changes applied. Most unchanged rows are copied without a shuffle.

        All rows are shuffled when compacting small folders, or if each file would fan out to too many buckets.
        """
        spec = staged.spec
        base_files = self.base.files(staged.spec)
        existing = read_table(self.spark, spec, paths)
        unchanged = None
        is_low_fanout = num_buckets <= MAX_OPEN_FILES * base_files.buckets
        if not staged.only_inserts:
            if is_low_fanout:
                existing, unchanged = self.split(
                    spec, existing, staged.rows.select(*staged.identity)
                )
            df = staged.applied_to(existing)
        elif is_low_fanout and num_buckets > base_files.buckets:
            df = staged.rows.drop(CHANGE_TYPE_COLUMN)
            unchanged = existing
        else:
            df = existing.unionByName(staged.rows.drop(CHANGE_TYPE_COLUMN))
        return write_buckets(self.area, spec, df, num_buckets, unchanged)

    def _final_files(self, staged: _StagedTable) -> TableFiles:
        if staged.replaces:
            return TableFiles([staged.path], staged.count, staged.last_id)
        spec = staged.spec
        base_files = self.base.files(staged.spec)
        if not staged.count and base_files.paths:
            return base_files
        row_count = base_files.rows + staged.changes[INSERTED] - staged.changes[DELETED]
        num_buckets = max(bucket_count(row_count), base_files.buckets)
        if num_buckets > base_files.buckets:
            paths = self._rewrite(staged, base_files.paths, num_buckets)
        elif staged.only_inserts and len(base_files.paths) < MOST_FOLDERS * num_buckets:
            new_paths = (
                write_buckets(
                    self.area, spec, staged.rows.drop(CHANGE_TYPE_COLUMN), num_buckets
                )
                if num_buckets > 1
                else [staged.path]
            )
            paths = base_files.paths + new_paths
        else:
            affected_paths = affected_bucket_paths(base_files, spec, staged.rows)
            paths = sorted(set(base_files.paths) - set(affected_paths)) + self._rewrite(
                staged, affected_paths, num_buckets
            )
        return TableFiles(
            paths, row_count, max(base_files.last_id, staged.last_id), num_buckets
        )


def bootstrap_area(area: Area, tables: Tables, specs: Sequence[TableSpec]) -> Area:
    """Initialize an area from existing tables if it has none. They are referenced in place and assumed valid."""

    def describe_table(spec: TableSpec) -> TableFiles:
        paths = [
            folders.qualify_path(area.spark, path) for path in tables.paths[spec.name]
        ]
        df = read_table(area.spark, spec, paths)
        ((row_count, last_id),) = df.selectExpr(
            "count(*)", f"coalesce(max({spec.id or 0}), 0)"
        ).collect()
        return TableFiles(paths, row_count, last_id)

    base = area.latest()
    if not base.tables:
        files = run_concurrently(area.spark, describe_table, specs)
        area.publish(
            base,
            {spec.name: table_files for spec, table_files in zip(specs, files)},
            {},
        )
    return area
