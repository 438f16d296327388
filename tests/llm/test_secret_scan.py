import re
from hashlib import sha256
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from bunkhouse.llm.jobs import secret_spans
from bunkhouse.llm.secret_scan import with_secrets
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    sort_rows,
    generate_text,
    read_rows,
)
from tests.tables import to_records, to_sorted_tuples

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HEX_SECRET = "0123456789abcdef" * 2
TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "PASSWD",
    "to\u212aen",
    *'=: "😀\n',
    "abc",
    "k3y+v/",
    "AKIA",
    ACCESS_KEY,
    HEX_SECRET,
]
BASE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
COLUMNS = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")


def reference_scan(doc_id: int | None, text: str | None) -> tuple:
    matches = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            BASE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in matches)
    return (
        doc_id,
        *(spans.count(f"{kind}:") for kind, *_ in BASE_PATTERNS),
        sha256(spans.encode()).hexdigest(),
        spans,
    )


def test_edge_case_texts_match_reference_scan(spark, tmp_path):
    rng = Random(1)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))))
        for doc_id in range(600)
    ]
    rows += [
        (700, None),
        (701, "token: token :abcdefg"),
        (702, f"{generate_text(1, 50_000)} {f'{HEX_SECRET} ' * 3000}"),
    ]
    rows += [
        (None, HEX_SECRET),
        (None, "nothing"),
        (703, f"{HEX_SECRET} {HEX_SECRET}"),
        (703, f"{HEX_SECRET} {HEX_SECRET}"),
        (703, ACCESS_KEY),
    ]
    doc_ids, texts = zip(*rows)
    sources = [rng.choice(["one", "other", None]) for _ in rows]
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts, "source": sources}),
        tmp_path / "documents.parquet",
    )
    assert to_sorted_tuples(secret_spans(spark, str(tmp_path)), *COLUMNS) == sort_rows(
        reference_scan(*row) for row in rows
    )


def test_sample_documents_match_reference_scan(spark, medium_dir):
    expected = [
        reference_scan(*row)
        for row in read_rows(medium_dir, "documents", "doc_id", "text")
    ]
    assert to_sorted_tuples(secret_spans(spark, medium_dir), *COLUMNS) == expected


# The tens digit of each doc_id identifies its owner.
SECRET_CASES = {
    "one owner, many repositories": (
        [10, 11, 12, 13],
        "secret=q8Zr4wLp",
        [("assign", 4, 1, "live")],
    ),
    "two owners": ([14, 20], "password: 'm2Vx7sKd'", [("assign", 2, 2, "shared")]),
    "many owners": ([15, 21, 30], ACCESS_KEY, [("access", 3, 3, "example")]),
    "twice in one text": (
        [16],
        f"{HEX_SECRET} {HEX_SECRET}",
        [("hex", 1, 1, "live")] * 2,
    ),
    "stand-in": ([17], "token=your_token_here", [("assign", 1, 1, "placeholder")]),
    "monotonous": ([18], "0" * 30, [("hex", 1, 1, "placeholder")]),
    "service token": (
        [22],
        "ghp_" + "madeUp0123456789" * 2,
        [("service", 1, 1, "live")],
    ),
    "copied service token": ([19, 23, 31], "xoxb-" + "madeUp0123456789" * 2, []),
    "login": ([24], "db://admin:h7Gq2mZx@host.invalid/", [("login", 1, 1, "live")]),
    "key file": (
        [25],
        "\n".join(
            [
                "-----BEGIN TEST PRIVATE KEY-----",
                "madeUp+/" * 6,
                "-----END TEST PRIVATE KEY-----",
            ]
        ),
        [("key", 1, 1, "live")],
    ),
}


@pytest.fixture(scope="module")
def scanned(spark) -> list[dict]:
    docs = make_corpus(
        spark,
        [
            (doc_id, text)
            for doc_ids, text, _ in SECRET_CASES.values()
            for doc_id in doc_ids
        ],
        "secrets",
    )
    return to_records(
        with_secrets(docs.withColumn("team", expr("doc_id div 10")), "team", "doc_id")
    )


@pytest.mark.parametrize("case", SECRET_CASES)
def test_classifies_secrets_by_owner_count(scanned, case):
    doc_ids, _, expected = SECRET_CASES[case]
    actual = [
        [
            (
                secret["kind"],
                secret["repositories"],
                secret["owners"],
                secret["verdict"],
            )
            for secret in row["secrets"]
        ]
        for row in scanned
        if row["doc_id"] in doc_ids
    ]
    assert actual == [expected] * len(doc_ids)
    assert_extra_columns_preserved(scanned)


def test_empty_corpus(spark):
    assert to_records(with_secrets(make_corpus(spark, []), "owner", "doc_id")) == []
