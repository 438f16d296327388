"""Table constraint validation. Parquet does not enforce constraints itself."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, when, xxhash64

from bunkhouse.model.spec import ForeignKey, Rule, TableSpec, Unique
from bunkhouse.operators.bloom import split_by_filter
from bunkhouse.operators.keys import ParentReader
from bunkhouse.operators.rows import any_of, union_by_name

VIOLATED_RULES_COLUMN = "broken_rules"


def conform_to_schema(df: DataFrame, spec: TableSpec, *extra_columns: str) -> DataFrame:
    """Select a table's columns, cast to their declared types. Numeric overflow yields null; see the size rules."""
    return df.selectExpr(
        *(f"try_cast({f.name} AS {f.type}) AS {f.name}" for f in spec.fields),
        *extra_columns,
    )


def rule_violations(
    df: DataFrame, rules: Sequence[Rule], value_type: str = "string"
) -> DataFrame:
    """Return one row per input row and violated rule, adding ``rule_kind``, ``column_name`` and ``bad_value``."""
    violation_exprs = (
        f"IF({rule.broken}, named_struct('rule_kind', '{rule.kind}', 'column_name', '{rule.column}', "
        f"'bad_value', CAST({rule.column} AS {value_type})), NULL)"
        for rule in rules
    )
    invalid_df = df.filter(any_of(rule.broken for rule in rules))
    return invalid_df.selectExpr(
        "*", f"inline(array_compact(array({', '.join(violation_exprs)})))"
    )


def find_duplicate_keys(
    df: DataFrame, columns: Sequence[str], where: str | None = None
) -> DataFrame:
    """Return duplicate values of ``columns`` with their ``count``. As in SQL, keys containing nulls are ignored."""
    candidates = df.filter(where) if where else df
    return (
        candidates.dropna(subset=list(columns))
        .groupBy(*columns)
        .count()
        .filter("count > 1")
    )


def find_orphans(
    children: DataFrame, column: str, parents: DataFrame, parent_id: str
) -> DataFrame:
    """Return the child rows whose non-null ``column`` matches no parent."""
    parent_ids = parents.select(col(parent_id).alias(column))
    return children.filter(col(column).isNotNull()).join(
        parent_ids, column, "left_anti"
    )


def count_rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count violations in one pass, returning a row of ``rule_kind``, ``column_name`` and ``violations`` per rule."""
    count_exprs = (
        f"struct('{rule.kind}' AS rule_kind, '{rule.column}' AS column_name, count_if({rule.broken}) AS violations)"
        for rule in rules
    )
    return df.selectExpr(f"array({', '.join(count_exprs)}) AS counts").select(
        inline("counts")
    )


def count_unique_violations(df: DataFrame, constraint: Unique) -> DataFrame:
    """Count the values that violate a unique constraint, in the format of :func:`count_rule_violations`."""
    duplicates = find_duplicate_keys(df, constraint.columns, constraint.where)
    return count_rule_violations(
        duplicates, [Rule("unique", ", ".join(constraint.columns), "true")]
    )


def count_unique_violations_across_codes(
    df: DataFrame, code_column: str, constraint: Unique
) -> DataFrame:
    """Count values duplicated across different natural keys, in the format of :func:`count_unique_violations`.

    A value is shuffled only if its hash may be a duplicate.
    """
    hashed = df.select(
        code_column, *constraint.columns, xxhash64(*constraint.columns).alias("_value")
    )
    candidates, _ = split_by_filter(
        hashed, find_duplicate_keys(hashed, ["_value"]), "_value"
    )
    return count_unique_violations(candidates.distinct(), constraint)


def violated_rule_indices(rules: Sequence[Rule]) -> Column:
    """Return an array column with the indices of the rules a row violates, or null if there are none."""
    indices = ", ".join(
        f"IF({rule.broken}, {index}, NULL)" for index, rule in enumerate(rules)
    )
    return when(
        any_of(rule.broken for rule in rules),
        expr(f"array_except(array({indices}), array(int(NULL)))"),
    )


def count_flagged_violations(
    df: DataFrame, code_column: str, rules: Sequence[Rule]
) -> DataFrame:
    """Count violations flagged by :func:`violated_rule_indices`, in the format of :func:`count_rule_violations`.

    Duplicate natural keys are counted in the same pass.
    """
    exploded = df.selectExpr(
        code_column,
        f"explode(concat(array(-1), coalesce({VIOLATED_RULES_COLUMN}, array()))) AS place",
    )
    grouped = exploded.groupBy(
        "place", expr(f"IF(place = -1, {code_column}, NULL)").alias("code")
    ).count()
    violations = grouped.selectExpr(
        "place",
        "IF(place = -1, bigint(count > 1 AND code IS NOT NULL), count) AS faults",
    )
    rule_labels = [
        ("repeat", code_column),
        *((rule.kind, rule.column) for rule in rules),
    ]
    count_exprs = (
        f"struct('{kind}' AS rule_kind, '{column}' AS column_name, "
        f"coalesce(sum(IF(place = {index}, faults, 0)), 0) AS violations)"
        for index, (kind, column) in enumerate(rule_labels, -1)
    )
    return (
        violations.filter("faults > 0")
        .selectExpr(f"array({', '.join(count_exprs)}) AS counts")
        .select(inline("counts"))
    )


def count_duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count duplicates of a table's key, in the format of :func:`count_unique_violations`.

    A monthly table is first aggregated to one bitmask of months per entity and year.
    """
    if not spec.monthly:
        return count_unique_violations(df, Unique(spec.key))
    month = f"int({spec.monthly} DIV 100 % 100)"
    entity_columns = (column for column in spec.key if column != spec.monthly)
    by_year = df.groupBy(*entity_columns, expr(f"{spec.monthly} - 100 * {month}"))
    duplicate_counts = by_year.agg(
        expr(f"count(*) - bit_count(bit_or(shiftleft(1, {month}))) AS surplus")
    )
    return count_rule_violations(
        duplicate_counts, [Rule("unique", ", ".join(spec.key), "surplus > 0")]
    )


def select_foreign_key_values(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows covering all foreign key values. A monthly table is reduced to its distinct months and entities."""
    if not spec.monthly:
        return df
    entity_columns = [
        fk.column for fk in spec.foreign_keys if fk.column != spec.monthly
    ]
    return union_by_name(
        df.select(*columns).distinct()
        for columns in ([spec.monthly], entity_columns)
        if columns
    )


def count_foreign_key_violations(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], read_parent: ParentReader
) -> DataFrame:
    """Count distinct orphaned ids, in the format of :func:`count_rule_violations`.

    All foreign keys are checked with one pass and one join.
    """
    child_ids = df.selectExpr(
        f"posexplode(array({', '.join(fk.column for fk in foreign_keys)})) AS (place, id)"
    )
    parent_ids = union_by_name(
        read_parent(fk.parent).selectExpr(f"{index} AS place", f"{fk.parent.id} AS id")
        for index, fk in enumerate(foreign_keys)
    )
    orphans = (
        child_ids.filter("id IS NOT NULL")
        .distinct()
        .join(parent_ids, ["place", "id"], "left_anti")
    )
    return count_rule_violations(
        orphans,
        [
            Rule("parent", fk.column, f"place = {index}")
            for index, fk in enumerate(foreign_keys)
        ],
    )
