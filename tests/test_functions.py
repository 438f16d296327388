from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, lit

from bunkhouse.functions.dates import date_key, housing_year, months_spanning
from bunkhouse.functions.numbers import exact_mean, percentage, rounded_ratio
from bunkhouse.functions.text import split_distinct, normalize_text, readable_name


@pytest.fixture
def value_of(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


@pytest.mark.parametrize(
    ("numerator", "denominator", "expected"),
    [
        (1, 200, "0.01"),
        (-1, 200, "-0.01"),
        (1, 3, "0.33"),
        (-2, 3, "-0.67"),
        (Decimal("2.01"), 2, "1.01"),
        (Decimal("10000.00"), 2_000_001, "0.00"),
        (2**31 - 1, 2**31 - 1, "1.00"),
    ],
)
def test_rounded_ratio_rounds_once_half_away_from_zero(
    value_of, numerator, denominator, expected
):
    assert value_of(rounded_ratio(lit(numerator), lit(denominator))) == Decimal(
        expected
    )


def test_zero_denominator_and_all_null_mean_return_null(value_of):
    assert value_of(percentage(lit(1), lit(0))) is None
    assert value_of(exact_mean(lit(None).cast("int"))) is None


@pytest.mark.parametrize(
    ("code", "name"),
    [
        ("PRIVATE_BATH", "Private Bath"),
        ("AIR-CON", "Air-Con"),
        ("TV_4K", "Tv 4k"),
        (" éclair__ÉTÉ", " Éclair  Été"),
        ("😀a\nB", "😀A\nB"),
        ("", ""),
    ],
)
def test_readable_name_converts_code_to_title_case(value_of, code, name):
    assert value_of(readable_name(lit(code))) == name


def test_split_distinct_preserves_case_and_whitespace(value_of):
    assert value_of(split_distinct(lit("|WIFI||wifi| DESK|WIFI|"))) == [
        "WIFI",
        "wifi",
        " DESK",
    ]


def test_normalize_text_only_trims_spaces_and_lowercases_ascii(value_of):
    assert value_of(normalize_text(lit("  \tÉCOLE X "))) == "\tÉcole x"


def test_calendar_expressions(value_of):
    july = lit(date(2024, 7, 31))
    august = lit(date(2024, 8, 1))
    assert value_of(date_key(july)) == 20240731
    assert value_of(array(housing_year(july), housing_year(august))) == [2023, 2024]
    assert value_of(months_spanning(july, august)) == [
        date(2024, 7, 1),
        date(2024, 8, 1),
    ]
    assert value_of(months_spanning(august, july)) is None


def test_months_spanning_handles_dst_gap_at_midnight(spark, value_of):
    spark.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    try:
        months = value_of(
            months_spanning(lit(date(2023, 10, 1)), lit(date(2023, 11, 1)))
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert months == [date(2023, 10, 1), date(2023, 11, 1)]
