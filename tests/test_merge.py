"""Unit tests for the merge, id assignment, SCD2 and constraint operators."""

from datetime import date

import pytest

from bunkhouse.model.spec import Field, TableSpec, at_least, text
from bunkhouse.operators.constraints import (
    conform_to_schema,
    find_duplicate_keys,
    find_orphans,
    rule_violations,
)
from bunkhouse.operators.history import scd2_changes
from bunkhouse.operators.keys import assign_ids
from bunkhouse.operators.merge import (
    apply_changes,
    delete_changes,
    increment_changes,
    insert_changes,
    versioned_upsert_changes,
    replace_changes,
    upsert_changes,
)
from bunkhouse.operators.rows import create_small_dataframe
from tests.tables import to_sorted_tuples


@pytest.fixture
def target(spark):
    return create_small_dataframe(
        spark,
        [(1, "a", 10), (2, "b", 20), (3, "c", None), (4, "d", 40)],
        "id long, code string, v int",
    )


@pytest.fixture
def source(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "code string, v int")


def test_upsert_overwrites_with_nulls_preserves_ids_and_skips_unchanged_rows(
    target, source
):
    changes_df = upsert_changes(
        target, source(("a", None), ("b", 20), ("c", None), ("e", 50)), ["code"]
    )
    assert to_sorted_tuples(changes_df, "id", "code", "v", "change") == [
        (1, "a", None, "updated"),
        (None, "e", 50, "inserted"),
    ]
    merged_df = apply_changes(target, changes_df, ["code"])
    assert to_sorted_tuples(merged_df, "code", "v") == [
        ("a", None),
        ("b", 20),
        ("c", None),
        ("d", 40),
        ("e", 50),
    ]


def test_upsert_reports_duplicate_keys_even_if_unchanged(target, source):
    assert to_sorted_tuples(
        upsert_changes(target, source(("b", 20), ("b", 20)), ["code"]), "code", "copies"
    ) == [("b", 2)]


def test_insert_skips_existing_keys_and_deduplicates_source(target, source):
    assert to_sorted_tuples(
        insert_changes(target, source(("a", 0), ("e", 5), ("e", 5)), ["code"])
    ) == [("e", 5, "inserted")]


def test_delete_removes_all_keys_missing_from_snapshot(target, source):
    assert to_sorted_tuples(
        delete_changes(target, source(("a", 0), (None, 0)), ["code"]), "code"
    ) == [("b",), ("c",), ("d",)]
    assert apply_changes(
        target, delete_changes(target, source(), ["code"]), ["code"]
    ).isEmpty()


def test_versioned_upsert_applies_only_newer_versions(target, source):
    changes_df = versioned_upsert_changes(
        target,
        source(("a", 9), ("b", 21), ("b", 22), ("c", 0), ("d", 40), ("e", 1)),
        ["code"],
        "v",
    )
    assert to_sorted_tuples(changes_df) == [
        ("b", 22, "updated"),
        ("c", 0, "updated"),
        ("e", 1, "inserted"),
    ]


def test_increment_skips_keys_with_zero_net_delta(source):
    totals_df = source(("a", 1), ("b", 2), ("c", 3))
    deltas_df = source(
        ("a", -1),
        ("b", 1),
        ("b", -1),
        ("c", 1),
        ("c", 1),
        ("d", 1),
        ("e", 1),
        ("e", -1),
    )
    changes_df = increment_changes(totals_df, deltas_df, ["code"], "v")
    assert to_sorted_tuples(changes_df) == [
        ("a", 0, "deleted"),
        ("c", 5, "updated"),
        ("d", 1, "inserted"),
    ]


def test_replace_allows_key_reuse(source):
    changes_df = replace_changes(source(("a", 1), ("b", 2)), source(("b", 5)))
    assert to_sorted_tuples(
        apply_changes(source(("a", 1), ("b", 2), ("c", 3)), changes_df, ["code"])
    ) == [("b", 5), ("c", 3)]


def test_new_ids_are_unique_above_max_id_and_independent_of_partitioning(spark):
    df = spark.range(40_000).selectExpr(
        "string(id) AS code", "IF(id % 4 = 0, id, NULL) AS id"
    )
    ids = dict(to_sorted_tuples(assign_ids(df, "id", ["code"], 50_000)))
    assert len(set(ids.values())) == 40_000
    assert all(
        id_ == int(code) if int(code) % 4 == 0 else id_ > 50_000
        for code, id_ in ids.items()
    )
    assert (
        dict(to_sorted_tuples(assign_ids(df.repartition(3), "id", ["code"], 50_000)))
        == ids
    )


def test_scd2_expires_changed_versions_and_inserts_new_ones(spark):
    load_date = date(2026, 6, 15)
    previous_date = date(2026, 6, 14)
    earlier_date = date(2026, 6, 1)
    history_df = create_small_dataframe(
        spark,
        [
            ("same", None, earlier_date, None, True),
            ("changed today", 1, load_date, None, True),
            ("absent", 1, earlier_date, None, True),
            ("closed", 1, earlier_date, earlier_date, False),
        ],
        "code string, v int, effective_start_date date, effective_end_date date, is_current boolean",
    )
    source_df = create_small_dataframe(
        spark,
        [("same", None), ("changed today", None), ("closed", 1)],
        "code string, v int",
    )
    assert to_sorted_tuples(
        scd2_changes(history_df, source_df, ["code"], load_date)
    ) == [
        ("changed today", 1, load_date, previous_date, False, "updated"),
        ("changed today", None, load_date, None, True, "inserted"),
        ("closed", 1, load_date, None, True, "inserted"),
    ]


def test_row_rules_count_code_points_and_digits(spark):
    fields = (text("code", 2), Field("rate", "decimal(5,2)", nullable=True))
    spec = TableSpec("t", fields, checks=(at_least("rate", 0),))
    df = create_small_dataframe(
        spark,
        [("😀😀", 999), ("", None), ("ab ", 1000), (None, -1)],
        "code string, rate int",
    )
    assert to_sorted_tuples(
        rule_violations(df, spec.rules), "rule_kind", "bad_value"
    ) == [
        ("length", "ab "),
        ("null", None),
        ("range", "-1"),
        ("size", "1000"),
    ]
    assert conform_to_schema(df, spec).dtypes == [
        ("code", "string"),
        ("rate", "decimal(5,2)"),
    ]


def test_nulls_are_neither_duplicates_nor_orphans(target, source):
    df = source(("a", 1), ("a", 9), (None, 2), (None, None))
    assert to_sorted_tuples(find_duplicate_keys(df, ["code"])) == [("a", 2)]
    assert find_duplicate_keys(df, ["code"], where="v < 5").isEmpty()
    assert to_sorted_tuples(find_orphans(df, "v", target, "id"), "v") == [(9,)]
