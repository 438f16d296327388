"""Tests for batch validation and atomic publishing."""

import shutil

import pytest

from bunkhouse.model.spec import Field, ForeignKey, TableSpec, Unique, text
from bunkhouse.operators.merge import delete_changes, upsert_changes
from bunkhouse.operators.rows import create_small_dataframe, union_by_name
from bunkhouse.plans.batch import Batch, BatchRejectedError, Violation
from bunkhouse.sources.releases import Area
from bunkhouse.sources.scratch import CHECKPOINT_SETTING, materialize
from tests.tables import to_sorted_tuples

PARENTS = TableSpec(
    "parents",
    (Field("id", "bigint"), text("code", 3), text("tag", 3)),
    "id",
    ("code",),
    unique=(Unique(("tag",)),),
)
CHILDREN = TableSpec(
    "children",
    (Field("parent", "bigint"),),
    key=("parent",),
    foreign_keys=(ForeignKey("parent", PARENTS),),
)


@pytest.fixture
def area(spark, tmp_path) -> Area:
    return Area(spark, str(tmp_path))


def make_batch_with_parents(area: Area, *rows: tuple) -> Batch:
    batch = Batch(area)
    source_df = create_small_dataframe(area.spark, rows, "code string, tag string")
    batch.merge(
        PARENTS,
        upsert_changes(batch.stored(PARENTS, near=source_df), source_df, ["code"]),
    )
    return batch


def test_uniqueness_is_validated_after_merge(area):
    make_batch_with_parents(area, ("a", "x"), ("b", "y")).publish()
    with pytest.raises(BatchRejectedError, match="parents.tag"):
        make_batch_with_parents(area, ("a", "y")).publish()
    make_batch_with_parents(area, ("a", "y"), ("b", "x")).publish()
    assert to_sorted_tuples(area.read(PARENTS), "code", "tag") == [
        ("a", "y"),
        ("b", "x"),
    ]


def test_each_duplicated_value_counts_as_one_violation(area):
    make_batch_with_parents(area, ("a", "x"), ("b", "y"), ("c", "z")).publish()
    with pytest.raises(BatchRejectedError) as exc_info:
        make_batch_with_parents(
            area, ("d", "x"), ("e", "x"), ("f", "w"), ("b", "w"), ("g", "y")
        ).publish()
    assert exc_info.value.violations == [Violation("parents", "unique", "tag", 2)]


def test_unique_value_of_deleted_row_can_be_reused(area):
    make_batch_with_parents(area, ("a", "x")).publish()
    batch = Batch(area)
    source_df = create_small_dataframe(
        area.spark, [("b", "x")], "code string, tag string"
    )
    target_df = batch.stored(PARENTS)
    batch.merge(
        PARENTS,
        union_by_name(
            [
                upsert_changes(target_df, source_df, ["code"]),
                delete_changes(target_df, source_df, ["code"]),
            ]
        ),
    )
    batch.publish()
    assert to_sorted_tuples(area.read(PARENTS), "code", "tag") == [("b", "x")]


def test_keys_are_validated_while_later_tables_are_staged(area):
    batch = make_batch_with_parents(area, ("a", "x"), ("b", "x"))
    batch.run(
        lambda: batch.replace(
            CHILDREN, batch.identities(PARENTS).selectExpr("id AS parent")
        )
    )
    assert batch.violations == [Violation("parents", "unique", "tag", 1)]
    with pytest.raises(BatchRejectedError):
        batch.publish()


def test_one_invalid_table_rejects_entire_batch(area):
    batch = make_batch_with_parents(area, ("a", "x"))
    batch.replace(
        CHILDREN, create_small_dataframe(area.spark, [(-1,), (-1,)], "parent long")
    )
    with pytest.raises(BatchRejectedError) as exc_info:
        batch.publish()
    assert exc_info.value.violations == [
        Violation("children", kind, "parent", 1) for kind in ("parent", "unique")
    ]
    assert area.latest().number == 0 and area.read(PARENTS).isEmpty()


def test_only_updates_rewrite_files_and_old_releases_stay_readable(area):
    initial = make_batch_with_parents(area, ("a", "x")).publish()
    unchanged = make_batch_with_parents(area, ("a", "x")).publish()
    appended = make_batch_with_parents(area, ("b", "y")).publish()
    updated = make_batch_with_parents(area, ("a", "z")).publish()
    (path,) = initial.files(PARENTS).paths
    assert unchanged.tables == initial.tables
    assert (
        path in appended.files(PARENTS).paths
        and path not in updated.files(PARENTS).paths
    )
    assert to_sorted_tuples(initial.read(area.spark, PARENTS), "tag") == [("x",)]
    assert area.history() == [initial, unchanged, appended, updated]


def test_small_inserts_are_compacted_into_one_directory(area, monkeypatch):
    monkeypatch.setattr("bunkhouse.plans.batch.MOST_FOLDERS", 2)
    releases = [make_batch_with_parents(area, (code, code)).publish() for code in "abc"]
    assert [len(release.files(PARENTS).paths) for release in releases] == [1, 2, 1]
    assert to_sorted_tuples(area.read(PARENTS), "code") == [("a",), ("b",), ("c",)]
    old_paths = set(releases[1].files(PARENTS).paths)
    assert old_paths <= set(area.unused_folders(keep=1)) and old_paths.isdisjoint(
        area.unused_folders(keep=2)
    )


def test_small_change_to_large_table_rewrites_one_bucket(area, monkeypatch):
    monkeypatch.setattr("bunkhouse.sources.buckets.ROWS_PER_BUCKET", 20)
    rows = {str(number): str(number) for number in range(100)}
    initial = make_batch_with_parents(area, *rows.items()).publish().files(PARENTS)
    updated = make_batch_with_parents(area, ("7", "new")).publish().files(PARENTS)
    (rewritten_path,) = set(initial.paths) - set(updated.paths)
    assert len(initial.paths) == len(updated.paths) == updated.buckets == 8
    assert rewritten_path in area.unused_folders(keep=1) and set(
        updated.paths
    ).isdisjoint(area.unused_folders(keep=1))

    appended = make_batch_with_parents(area, ("one", "one")).publish().files(PARENTS)
    assert appended.paths[:-1] == updated.paths
    batch = Batch(area)
    assert (
        len(
            batch.stored(
                PARENTS,
                near=create_small_dataframe(area.spark, [("8",)], "code string"),
            ).inputFiles()
        )
        <= 2
    )
    batch.merge(
        PARENTS,
        delete_changes(
            batch.stored(PARENTS), batch.stored(PARENTS).filter("code != '8'"), ["code"]
        ),
    )
    assert batch.publish().files(PARENTS).rows == len(rows)
    del rows["8"]
    assert to_sorted_tuples(area.read(PARENTS), "code", "tag") == sorted(
        {**rows, "7": "new", "one": "one"}.items()
    )


def test_monthly_table_rejects_duplicate_composite_keys(area):
    spec = TableSpec(
        "grid",
        (Field("date_key", "int"), Field("k", "int")),
        key=("date_key", "k"),
        monthly="date_key",
    )

    def publish(*rows: tuple) -> None:
        batch = Batch(area)
        batch.replace(spec, create_small_dataframe(area.spark, rows, spec.schema))
        batch.publish()

    valid_rows = [
        (20260101, 1),
        (20261201, 1),
        (20250101, 1),
        (20260102, 1),
        (20260101, 2),
    ]
    publish(*valid_rows)
    with pytest.raises(BatchRejectedError, match="unique"):
        publish(*valid_rows, (20261201, 1))


def test_copied_area_reads_its_own_files(area, tmp_path, tmp_path_factory):
    make_batch_with_parents(area, ("a", "x")).publish()
    backup_dir = str(
        shutil.copytree(tmp_path, tmp_path_factory.mktemp("backup") / "area")
    )
    backup_area = Area(area.spark, backup_dir)
    assert to_sorted_tuples(backup_area.read(PARENTS)) == to_sorted_tuples(
        area.read(PARENTS)
    )
    assert all(backup_dir in path for path in backup_area.read(PARENTS).inputFiles())
    assert backup_area.unused_folders(keep=1) == []


def test_publish_fails_after_concurrent_commit(area):
    stale_batch = make_batch_with_parents(area, ("a", "x"))
    make_batch_with_parents(area, ("b", "x")).publish()
    with pytest.raises(FileExistsError):
        stale_batch.publish()
    assert to_sorted_tuples(area.read(PARENTS), "code") == [("b",)]


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    root = spark.conf.get(
        CHECKPOINT_SETTING, None
    ) or spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert files and all(root in path for path in files)
