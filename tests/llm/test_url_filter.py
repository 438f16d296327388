from random import Random

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from bunkhouse.catalog import sql_definition
from bunkhouse.llm.jobs import URL_RULES, url_verdicts
from bunkhouse.llm.url_filter import with_url_verdicts
from bunkhouse.operators.rows import create_small_dataframe
from tests.llm.corpora import assert_extra_columns_preserved, make_corpus, sort_rows
from tests.tables import to_records, to_sorted_tuples

CASES = [
    (
        "https://WWW.Example.com/en/A?x=/#y",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    (
        "https://m.example.com/en/\U0010ffff",
        "m.example.com",
        "/en/\U0010ffff",
        "example.com/en/",
        "block",
    ),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("https://example.com?next=http://net/es/", "example.com", "", None, "allow"),
    ("https://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
    ("://net/fr/" + "x" * 50_000, "net", "/fr/" + "x" * 50_000, "net/fr/", "block"),
    ("net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_url_corpus(spark, urls):
    return make_corpus(
        spark, [(None, url) for url in urls], "host", "verdict"
    ).withColumnRenamed("text", "url")


def make_rule_table(spark, rules):
    return create_small_dataframe(
        spark, rules, "host string, path string, verdict string"
    )


def test_edge_case_and_duplicate_urls(spark):
    rows = to_records(
        with_url_verdicts(
            make_url_corpus(spark, [case[0] for case in CASES * 2]),
            make_rule_table(spark, URL_RULES),
        )
    )
    actual = [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows(CASES * 2)
    assert_extra_columns_preserved(rows)


def test_matches_brute_force_with_nested_rules_and_skewed_host(scattered):
    rng = Random(3)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/é", k=rng.randrange(4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ] + [("b.b", "", "block")]
    host_path_pairs = [generate_host_and_path() for _ in range(600)] + [
        ("a.b", f"/x{i}") for i in range(300)
    ]
    expected = []
    for host, path in host_path_pairs:
        matching_rules = [
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                host_suffix + path_prefix,
                verdict,
            )
            for host_suffix, path_prefix, verdict in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:])
        )
    raw_rules = rules[:-1] + [
        ("B.b", None, "block"),
        (None, "/", "block"),
        ("a", "/", None),
    ]
    urls = [f"http://{host}{path}" for host, path in host_path_pairs]
    verdicts_df = with_url_verdicts(
        make_url_corpus(scattered, urls), make_rule_table(scattered, raw_rules)
    )
    assert to_sorted_tuples(
        verdicts_df, "host", "path", "rule", "verdict"
    ) == sort_rows(expected)


def test_empty_tables(spark):
    verdicts_df = with_url_verdicts(
        make_url_corpus(spark, ["http://a/"]),
        make_rule_table(spark, []),
        default="block",
    )
    assert to_sorted_tuples(verdicts_df, "rule", "verdict") == [(None, "block")]
    assert (
        to_sorted_tuples(
            with_url_verdicts(
                make_url_corpus(spark, []), make_rule_table(spark, URL_RULES)
            )
        )
        == []
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(SparkRuntimeException, match="allow or block, not deny"):
        with_url_verdicts(
            make_url_corpus(spark, []), make_rule_table(spark, [("com", "/", "deny")])
        )


def test_sample_pages_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/pages.parquet").create_view("pages")
        expected = pa.table(conn.sql(sql_definition(url_verdicts)))
    assert to_sorted_tuples(url_verdicts(spark, medium_dir)) == to_sorted_tuples(
        expected
    )
