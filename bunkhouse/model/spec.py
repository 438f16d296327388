"""Building blocks for declaring table schemas, keys and validation rules."""

from __future__ import annotations

from dataclasses import dataclass, replace

MONEY = "decimal(10,2)"
TOTAL = "decimal(20,2)"


@dataclass(frozen=True)
class Field:
    """A column and its Spark type. ``length`` is the maximum string length in Unicode code points."""

    name: str
    type: str
    length: int | None = None
    nullable: bool = False


def text(name: str, length: int) -> Field:
    return Field(name, "string", length)


def unconstrained_fields(**types: str) -> tuple[Field, ...]:
    """Declare nullable columns that accept any value of their type."""
    return tuple(Field(name, type_, nullable=True) for name, type_ in types.items())


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule. The SQL predicate ``broken`` is true for a violation; a null result passes."""

    kind: str
    column: str
    broken: str
    compared_with: str | None = None


def within(column: str, min_value: int, max_value: int) -> Rule:
    return Rule("range", column, f"{column} NOT BETWEEN {min_value} AND {max_value}")


def at_least(column: str, min_value: int) -> Rule:
    return Rule("range", column, f"{column} < {min_value}")


def one_of(column: str, *allowed: str) -> Rule:
    return Rule("status", column, f"{column} NOT IN ({', '.join(map(repr, allowed))})")


def not_before(end: str, start: str) -> Rule:
    return Rule("dates", end, f"{end} < {start}", compared_with=start)


@dataclass(frozen=True)
class Unique:
    """A unique constraint on ``columns``, optionally limited to rows that satisfy ``where``."""

    columns: tuple[str, ...]
    where: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: ``column`` must reference an id in ``parent``."""

    column: str
    parent: TableSpec


@dataclass(frozen=True)
class Lookup:
    """A mapping from a source column holding a parent's natural key to the target column for its surrogate id."""

    code_column: str
    id_column: str
    parent: TableSpec


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    ``id`` is the column that foreign keys reference, and ``key`` is the merge key. New rows are assigned a
    surrogate id unless ``derived_id`` is set, in which case the id is derived from the key.

    Large merge targets are hash-bucketed by ``bucket_by``, which defaults to the key. Tables that are fully
    overwritten may be partitioned by ``partition_by``. For a table with a row for nearly every month, ``monthly``
    names the date key column, which is part of ``key``.
    """

    name: str
    fields: tuple[Field, ...]
    id: str | None = None
    key: tuple[str, ...] = ()
    checks: tuple[Rule, ...] = ()
    unique: tuple[Unique, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    derived_id: bool = False
    bucket_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    monthly: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def code(self) -> str:
        """The natural key column. Requires a single-column key."""
        (code,) = self.key
        return code

    @property
    def rules(self) -> list[Rule]:
        """All row-level rules: those derived from the fields, followed by the declared checks."""
        rules = []
        for field in self.fields:
            name = field.name
            if not field.nullable:
                rules.append(Rule("null", name, f"{name} IS NULL"))
            if field.length is not None:
                rules.append(Rule("length", name, f"length({name}) > {field.length}"))
            if field.type == "int" or field.type.startswith("decimal"):
                rules.append(
                    Rule(
                        "size",
                        name,
                        f"{name} IS NOT NULL AND try_cast({name} AS {field.type}) IS NULL",
                    )
                )
        return [*rules, *self.checks]

    def with_date(self, column: str) -> TableSpec:
        """Return a copy of the spec with a nullable audit column for the row's load date."""
        return replace(
            self, fields=(*self.fields, Field(column, "date", nullable=True))
        )
