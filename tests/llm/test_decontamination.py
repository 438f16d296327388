import re

import pytest

from bunkhouse.llm.decontamination import drop_contaminated, with_leaks
from bunkhouse.llm.jobs import benchmark_leaks
from bunkhouse.llm.templates import as_templates
from bunkhouse.operators.rows import create_small_dataframe
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    generate_text,
    read_rows,
)
from tests.tables import to_records, to_sorted_tuples

# These benchmark questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} runs {2} {4} along the river and {1} runs {3} {4} through the park. Then {5} rests while {6} walks back "
    "home. How much farther than {7} has {8} gone in all?"
)
QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "Bob", 12, "five", "km", "Alice", "Bob", "Bob", "Alice"
)
PASSAGE = generate_text("passage", 60)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, PASSAGE),
    (3, "What is 17 plus 25?"),
    (4, " ".join(map(str, range(100, 120)))),
    (5, "too short"),
    (6, None),
    (None, generate_text("unnumbered", 20)),
]
QUESTION_VARIANT = QUESTION_TEMPLATE.format(
    "Carla", "Dev", "1,250.5", 7, "miles", "Carla", "Dev", "Dev", "Carla"
)
CASES = {
    "pasted into a sentence": (
        f"{generate_text(1, 9)} {QUESTION} {generate_text(2, 9)}",
        [1],
    ),
    "other parameters": (QUESTION_VARIANT, [1]),
    "twice, with different parameters": (f"{QUESTION_VARIANT}\n{QUESTION}", [1]),
    "one name becomes many": (
        QUESTION_TEMPLATE.format("Ann", "Ben", 1, 2, "km", "Cat", "Dan", "Eve", "Flo"),
        [],
    ),
    "shouted, without punctuation": (re.sub(r"\W+", " !! ", QUESTION).upper(), [1]),
    "one word changed": (PASSAGE.replace(PASSAGE.split()[30], "other words"), [2]),
    "thirteen words": (" ".join(PASSAGE.split()[20:33]), [2]),
    "twelve words": (" ".join(PASSAGE.split()[20:32]), []),
    "short item": ("Tell me: what is 3 plus 4?", [3]),
    "same numbers": (BENCHMARK_ITEMS[4][1], [4]),
    "other numbers": (" ".join(map(str, range(300, 340))), []),
    "item without id": (BENCHMARK_ITEMS[-1][1], [None]),
    "at the end of a very long text": (f"{generate_text(3, 60_000)} {PASSAGE}", [2]),
    "too short to tell": ("too short", []),
    "empty": ("", []),
    "null": (None, []),
}
ROWS = [*enumerate(text for text, _ in CASES.values())]
NULL_AND_DUPLICATE_ID_ROWS = [
    (None, PASSAGE),
    (None, "clean"),
    (90, PASSAGE),
    (90, PASSAGE),
    (90, "clean"),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return create_small_dataframe(spark, rows, "item_id long, text string")


@pytest.fixture(scope="module")
def marked(spark) -> list[dict]:
    return to_records(
        with_leaks(
            make_corpus(spark, ROWS + NULL_AND_DUPLICATE_ID_ROWS, "contaminated"),
            items(spark),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_only_expected_leaks(marked, case):
    (row,) = (row for row in marked if row["doc_id"] == list(CASES).index(case))
    assert ([leak["item_id"] for leak in row["leaks"]], row["contaminated"]) == (
        CASES[case][1],
        bool(CASES[case][1]),
    )


def test_leak_reports_changed_slot_count(marked):
    leaks = {row["doc_id"]: row["leaks"] for row in marked}
    assert leaks[0] == [{"item_id": 1, "coverage": 1.0, "changed_slots": 0}]
    assert leaks[1] == [{"item_id": 1, "coverage": 1.0, "changed_slots": 10}]


def test_rows_with_null_or_duplicate_ids_are_checked_independently(marked):
    edge_case_rows = [row for row in marked if row["doc_id"] in (None, 90)]
    assert len(edge_case_rows) == len(NULL_AND_DUPLICATE_ID_ROWS) and all(
        row["contaminated"] == (row["text"] == PASSAGE) for row in edge_case_rows
    )
    assert_extra_columns_preserved(marked)


def test_placeholders_are_typed(spark):
    texts = create_small_dataframe(
        spark, [("If Élise buys 1,200.50 kg or TWO Pounds",)], "text string"
    )
    assert (
        to_records(as_templates(texts))[0]["template"]
        == "if <name> buys <number> <unit> or <number> <unit>".split()
    )


def test_empty_tables(spark):
    assert drop_contaminated(
        make_corpus(spark, NULL_AND_DUPLICATE_ID_ROWS), items(spark, [])
    ).count() == len(NULL_AND_DUPLICATE_ID_ROWS)
    assert with_leaks(make_corpus(spark, []), items(spark)).count() == 0


def test_sample_results_match_naive_substring_search(spark, medium_dir):
    def normalize_text(text: str) -> str:
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    benchmark_texts = [
        normalize_text(text) for (text,) in read_rows(medium_dir, "benchmark", "text")
    ]
    docs = [
        (doc_id, normalize_text(text))
        for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, any(item in text for item in benchmark_texts)) for doc_id, text in docs
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        to_sorted_tuples(benchmark_leaks(spark, medium_dir), "doc_id", "contaminated")
        == expected
    )
