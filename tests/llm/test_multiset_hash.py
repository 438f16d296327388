from itertools import product

import pytest
from pyspark.sql.functions import col

from bunkhouse.llm.multiset_hash import (
    LANES,
    MODULUS,
    delete_paragraphs,
    from_hex,
    insert_paragraphs,
    tanimoto_similarity,
    multiset_hash,
    split_paragraphs,
    to_hex,
    with_edits,
    with_fingerprints,
)
from bunkhouse.operators.rows import create_small_dataframe
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    get_executed_plan,
)
from tests.tables import to_records, to_sorted_tuples

REPEATED_LINE_TEXT = "a\n" * 30_000 + "b"
TEXTS = [
    "a",
    "b",
    "😀",
    "a\nb\n😀",
    "😀\n\na\nb\n",
    "a\na\nb",
    "a\na\nb",
    "a b",
    REPEATED_LINE_TEXT,
    "",
    None,
]


@pytest.fixture(scope="module")
def prints(spark) -> dict:
    rows = to_records(
        with_fingerprints(
            make_corpus(spark, [(None, text) for text in TEXTS], "fingerprint")
        )
    )
    assert len(rows) == len(TEXTS)
    assert_extra_columns_preserved(rows)
    return {row["text"]: row["fingerprint"] for row in rows}


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_fingerprint_is_sum_of_paragraph_fingerprints(prints, text):
    paragraphs = [paragraph for paragraph in (text or "").split("\n") if paragraph]
    counts = {paragraph: paragraphs.count(paragraph) for paragraph in set(paragraphs)}
    lane_sums = [
        sum(prints[paragraph][lane] * count for paragraph, count in counts.items())
        for lane in range(LANES)
    ]
    assert prints[text] == [total % MODULUS for total in lane_sums]


def test_fingerprints_match_only_for_equal_paragraph_multisets(prints):
    assert prints["a\nb\n😀"] == prints["😀\n\na\nb\n"] and prints[""] == prints[None]
    assert len(set(map(tuple, prints.values()))) == len(prints) - 2


def test_stored_fingerprint_can_be_updated_incrementally(spark):
    edits = [
        (list("abca"), list("ac"), list("dd"), list("dbad")),
        (["a"], ["a"], [None], None),
    ]
    df = create_small_dataframe(
        spark,
        edits,
        "before array<string>, gone array<string>, new array<string>, after array<string>",
    )
    stored = from_hex(to_hex(multiset_hash(col("before"))))
    updated = insert_paragraphs(delete_paragraphs(stored, col("gone")), col("new"))
    assert to_sorted_tuples(df.select(updated == multiset_hash(col("after")))) == [
        (True,),
        (True,),
    ]


def test_span_replacement_matches_recomputed_fingerprint(spark):
    offsets = [None, -1, *range(9), 99]
    edits = list(
        product(["ab\n\n😀c\nd", "", None], offsets, offsets, [None, "x", "\nab\n"])
    )
    df = with_fingerprints(
        create_small_dataframe(
            spark, edits, "text string, start long, end long, new string"
        )
    )
    edited_df = with_edits(df, col("start"), col("end"), col("new"))
    results = to_records(
        edited_df.withColumn(
            "afresh", multiset_hash(split_paragraphs(col("edited_text")))
        )
    )
    assert len(results) == len(edits)
    for row in results:
        text = row["text"] or ""
        start = max(row["start"] or 0, 0)
        assert (
            row["edited_text"]
            == text[:start] + (row["new"] or "") + text[max(row["end"] or 0, start) :]
        )
        assert row["edited_fingerprint"] == row["afresh"]
        assert (row["near_edited"] == 1) == (row["afresh"] == row["fingerprint"])


def test_tanimoto_similarity_approximates_paragraph_jaccard(spark):
    def make_paragraphs(start: int, count: int) -> list[str]:
        return [str(i) for i in range(start, start + count)]

    cases = [
        (
            make_paragraphs(0, 200),
            make_paragraphs(shift, 200),
            (200 - shift) / (200 + shift),
        )
        for shift in (0, 1, 50, 100, 200)
    ]
    df = create_small_dataframe(
        spark,
        [*cases, ([], [], 1.0), ([], ["a"], 0.0)],
        "a array<string>, b array<string>, s double",
    )
    hashed_df = df.select(
        "s", *(multiset_hash(col(column)).alias(column) for column in "ab")
    )
    for expected, actual in to_sorted_tuples(
        hashed_df.select("s", tanimoto_similarity(col("a"), col("b")))
    ):
        assert (
            actual == pytest.approx(expected, abs=0.15)
            and 0 <= actual <= 1
            and (actual == 1) == (expected == 1)
        )


def test_empty_corpus(spark):
    assert to_records(with_fingerprints(make_corpus(spark, []))) == []


def test_fingerprint_plan_has_no_shuffle_or_python_udf(spark, small_dir):
    plan = get_executed_plan(
        with_fingerprints(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert "Exchange" not in plan and "Python" not in plan
