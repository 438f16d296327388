from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bunkhouse.llm import line_dedup
from bunkhouse.llm.jobs import texts_without_copied_lines
from bunkhouse.llm.line_dedup import remove_copied_lines
from bunkhouse.llm.patience import IndexedLines, align, common_blocks
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    sort_rows,
    generate_text,
    read_rows,
)
from tests.tables import to_records, to_sorted_tuples


def make_page(*names: object) -> str:
    """Build a page with one eight-word line per name. Uppercase and empty names are used verbatim as short and blank lines."""
    return "\n".join(
        name if str(name).isupper() or name == "" else generate_text(name, 8)
        for name in names
    )


LONG_PAGE_NAMES = [f"long{i}" for i in range(20_000)]
CASES = {
    "original": (1, make_page("a", "b", "", "OK", "c", "d", "e"), ...),
    "block with a blank and a short line": (
        2,
        make_page("f", "b", "", "OK", "c", "g"),
        make_page("f", "g"),
    ),
    "near copy": (3, make_page("a", "b", "", "OK", "h", "d", "e"), make_page("h")),
    "two sources": (4, make_page("d", "i", "g"), make_page("i")),
    "other blanks": (5, f"\t{make_page('a')} \r\n{make_page('j')}", make_page("j")),
    "short line alone": (6, make_page("k", "OK", "l"), ...),
    "moved line": (7, make_page("e", "m", "a", "b"), make_page("e", "m")),
    "short original": (8, "HELLO", ...),
    "short copy": (9, "HELLO", ""),
    "very long": (10, make_page(*LONG_PAGE_NAMES), ...),
    "very long copy": (
        11,
        make_page(*LONG_PAGE_NAMES[:-1], "n", LONG_PAGE_NAMES[-1]),
        make_page("n"),
    ),
    "empty": (12, "", ...),
    "null": (13, None, ...),
    "null id": (None, make_page("o", "d"), make_page("o")),
}
DUPLICATE_ID_ROWS = [
    (20, make_page("p", "q")),
    (20, make_page("p", "r")),
    (21, make_page("p", "s")),
    (21, make_page("p", "s")),
]
DUPLICATE_TEXT_ROWS = [(100 + i, make_page("t", "u")) for i in range(300)]
SHARED_FOOTER_ROWS = [(500 + i, make_page(i, -i - 1, "footer")) for i in range(50)]


@pytest.fixture(scope="module")
def edited(spark) -> list[dict]:
    rows = (
        [case[:2] for case in CASES.values()]
        + DUPLICATE_ID_ROWS
        + DUPLICATE_TEXT_ROWS
        + SHARED_FOOTER_ROWS
    )
    return to_records(
        remove_copied_lines(make_corpus(spark, rows[::-1], "removed_lines"))
    )


def get_edited_texts(records: list[dict], rows: list[tuple]) -> list[tuple]:
    doc_ids = {row[0] for row in rows}
    return sort_rows(
        (row["doc_id"], row["text"]) for row in records if row["doc_id"] in doc_ids
    )


@pytest.mark.parametrize("case", CASES)
def test_removes_only_copied_blocks(edited, case):
    doc_id, text, expected = CASES[case]
    assert get_edited_texts(edited, [CASES[case]]) == [
        (doc_id, text if expected is ... else expected)
    ]


def test_reports_removed_line_count_and_source_ids(edited):
    reports = {
        row["doc_id"]: (row["removed_lines"], row["copied_from"]) for row in edited
    }
    assert (reports[1], reports[2], reports[4]) == ((0, []), (4, [1]), (2, [1, 2]))
    assert_extra_columns_preserved(edited)


def test_rows_with_same_id_are_not_deduplicated_against_each_other(edited):
    assert get_edited_texts(edited, DUPLICATE_ID_ROWS) == sort_rows(
        [*DUPLICATE_ID_ROWS[:2], (21, make_page("s")), (21, make_page("s"))]
    )


def test_large_duplicate_group_keeps_only_first_text(edited):
    assert get_edited_texts(edited, DUPLICATE_TEXT_ROWS) == [
        DUPLICATE_TEXT_ROWS[0],
        *((doc_id, "") for doc_id, _ in DUPLICATE_TEXT_ROWS[1:]),
    ]


def test_common_footer_does_not_count_as_overlap(edited):
    assert get_edited_texts(edited, SHARED_FOOTER_ROWS) == SHARED_FOOTER_ROWS


def test_pairs_all_documents_sharing_a_short_rare_line(spark):
    rows = [
        (600, make_page("RARE", "v")),
        (601, make_page("w", "RARE", "footer")),
        (602, make_page("x", "y", "RARE", "footer")),
    ]
    records = to_records(
        remove_copied_lines(make_corpus(spark, SHARED_FOOTER_ROWS + rows))
    )
    assert get_edited_texts(records, SHARED_FOOTER_ROWS + rows) == [
        *SHARED_FOOTER_ROWS,
        *rows[:2],
        (602, make_page("x", "y")),
    ]
    assert [row["copied_from"] for row in records if row["removed_lines"]] == [[601]]


def test_deduplicates_text_whose_lines_are_all_frequent_and_first_seen_elsewhere(spark):
    sources = [(i, make_page(f"own{i}", f"common{i}")) for i in range(3)]
    duplicates = [
        (i, make_page("common0", "common1", "common2")) for i in range(10, 30)
    ]
    actual = to_sorted_tuples(
        remove_copied_lines(make_corpus(spark, sources + duplicates)), "doc_id", "text"
    )
    assert actual == [
        *sources,
        duplicates[0],
        *((doc_id, "") for doc_id, _ in duplicates[1:]),
    ]


def test_long_document_is_not_replicated_per_overlapping_pair(spark):
    lines = make_page(*LONG_PAGE_NAMES[:2000]).split("\n")
    excerpts = [(i, "\n".join(lines[i : i + 2])) for i in range(0, 2000, 4)]
    docs = make_corpus(spark, [(999, "\n".join(lines)), *excerpts])
    signatures = line_dedup._line_signatures(docs)
    alignment_groups = line_dedup._build_alignment_groups(
        signatures,
        line_dedup._find_overlapping_pairs(signatures, line_dedup.OverlapRules()),
    )
    assert to_sorted_tuples(alignment_groups.selectExpr("sum(size(hash))")) == [
        (len(lines) + 2 * len(excerpts),)
    ]
    remaining_text = "\n".join(
        line for i, line in enumerate(lines) if i > 999 or i % 4 > 1
    )
    expected = [
        (999, remaining_text),
        *((doc_id, text if doc_id < 999 else "") for doc_id, text in excerpts),
    ]
    assert to_sorted_tuples(remove_copied_lines(docs), "doc_id", "text") == sort_rows(
        expected
    )


def test_alignment_group_can_be_split_across_tasks(scattered, monkeypatch):
    monkeypatch.setattr(line_dedup, "GUEST_LINES", 10)
    actual = to_sorted_tuples(
        remove_copied_lines(make_corpus(scattered, DUPLICATE_TEXT_ROWS)),
        "doc_id",
        "text",
    )
    assert actual == [
        DUPLICATE_TEXT_ROWS[0],
        *((doc_id, "") for doc_id, _ in DUPLICATE_TEXT_ROWS[1:]),
    ]


def test_empty_corpus(spark):
    assert to_records(remove_copied_lines(make_corpus(spark, []))) == []


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 7), max_size=14)] * 2)
def test_alignment_is_a_common_subsequence(old, new):
    matches = align(old, new)
    assert all(old[i] == new[j] for i, j in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert align(old, old) == [(i, i) for i in range(len(old))]


@settings(deadline=None)
@given(st.permutations(range(7)))
def test_alignment_of_unique_lines_matches_longest_increasing_subsequence(new):
    increasing_lengths = [
        size
        for size in range(8)
        for subsequence in combinations(new, size)
        if list(subsequence) == sorted(subsequence)
    ]
    assert len(align(range(7), new)) == max(increasing_lengths)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(0, 12), max_size=30), st.lists(st.integers(0, 5), max_size=8)
)
def test_excerpt_yields_same_common_blocks_as_full_document(long_doc, short_doc):
    excerpt = IndexedLines(long_doc).excerpt(short_doc)
    long_lines = list(enumerate(long_doc))
    short_lines = list(enumerate(short_doc))
    assert list(common_blocks(excerpt, short_lines)) == list(
        common_blocks(long_lines, short_lines)
    )
    assert list(common_blocks(short_lines, excerpt)) == list(
        common_blocks(short_lines, long_lines)
    )


def test_aligns_repeated_lines_between_anchors():
    assert align("1x2A3x4", "5x6A7x8") == [(1, 1), (3, 3), (5, 5)]


def test_sample_documents_lose_only_lines_retained_in_earlier_documents(
    scattered, medium_dir
):
    results = dict(
        to_sorted_tuples(
            texts_without_copied_lines(scattered, medium_dir), "doc_id", "text"
        )
    )
    retained_lines, seen_texts = set(), set()
    for doc_id, text in read_rows(medium_dir, "documents", "doc_id", "text"):
        assert (
            set(text.split("\n")) - set(results[doc_id].split("\n")) <= retained_lines
        )
        assert text not in seen_texts or not results[doc_id]
        retained_lines.update(results[doc_id].split("\n"))
        seen_texts.add(text)
    assert len(seen_texts) < len(results)
