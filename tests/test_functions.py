from __future__ import annotations

import itertools
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, date_add, explode, expr, lit

from crewledger.functions.dates import ReportingCalendar, days_between, years_between
from crewledger.functions.formatting import (
    format_with_commas,
    register_sql_functions,
    to_currency,
    to_percent,
)
from crewledger.functions.numbers import pct_change, pct_difference, round_half_up
from crewledger.functions.packing import AMOUNT_DAYS_PACKER, DAYS_AMOUNT_PACKER
from crewledger.functions.text import (
    CONTROL_ESCAPES,
    decode_field,
    full_name,
    gender_group,
    parse_strict,
)
from tests.datasets import INT_MAX
from tests.support import assert_same_rows, create_df, collect_rows

CURRENCY_CASES = [
    (123456.456, 2, "$123,456.46"),
    (7.12, 0, "$7"),
    (2.5, 0, "$3"),
    (-2.5, 0, "$-3"),
    (1.0005, 3, "$1.001"),
    (-1234.5, 2, "$-1,234.50"),
    (-0.0001, 3, "$0.000"),
    (999999.9995, 3, "$1,000,000.000"),
    (0.12345678906, 12, "$0.123456789100"),
    (None, 2, None),
]
PERCENT_CASES = [
    (0.123456, 2, 100, "12.35%"),
    (12.3456, 2, 1, "12.35%"),
    (12.5, 1, 100, "1,250.0%"),
    (0.0000000015, 7, 100, "0.0000002%"),
    (None, 1, 100, None),
]


@pytest.mark.parametrize(("value", "places", "text"), CURRENCY_CASES)
def test_to_currency_matches_in_dataframe_api_and_sql(spark, value, places, text):
    register_sql_functions(spark)
    df = create_df(spark, [(value, places)], "x double, places int")
    assert collect_rows(
        df.select(to_currency("x", places), expr("to_currency(x, places)"))
    ) == [(text, text)]


@pytest.mark.parametrize(("value", "places", "factor", "text"), PERCENT_CASES)
def test_to_percent_matches_in_dataframe_api_and_sql(
    spark, value, places, factor, text
):
    register_sql_functions(spark)
    df = create_df(spark, [(value, places, factor)], "x double, places int, factor int")
    sql_expr = expr("to_percent(x, places, factor)")
    assert collect_rows(df.select(to_percent("x", places, factor), sql_expr)) == [
        (text, text)
    ]


def test_sql_functions_replace_existing_definitions(spark):
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION to_currency(x INT, places INT) RETURNS STRING RETURN 'old'"
    )
    register_sql_functions(spark)
    assert spark.sql("SELECT to_currency(5, 1)").first()[0] == "$5.0"


def test_floating_point_midpoints_round_up(spark):
    midpoint = expr("(id / 1000 + (id + 1) / 1000) / 2")
    assert (
        spark.range(20_000, 50_000)
        .filter(round_half_up(midpoint, 3) * 1000 != col("id") + 1)
        .isEmpty()
    )
    assert (
        spark.range(1).select(format_with_commas(lit(65000.5))).first()[0]
        == "65,000.500"
    )


@pytest.mark.parametrize("days_per_year", [365, 365.25])
def test_years_between_rounds_exact_quotient_once(spark, days_per_year):
    birth_date = lit(date(1960, 1, 1))
    hire_date = date_add(birth_date, col("id").cast("int"))
    ages_df = spark.range(-2000, 40_000).select(
        days_between(hire_date, birth_date),
        years_between(hire_date, birth_date, days_per_year),
    )
    for days, years in ages_df.collect():
        assert years == (days / Decimal(days_per_year)).quantize(
            Decimal("0.001"), ROUND_HALF_UP
        )


def test_percentages_handle_division_by_zero_and_overflow(spark):
    pairs_df = create_df(
        spark,
        [(150, 100), (-50, -100), (5, 0), (5, -5), (None, 1), (INT_MAX, INT_MAX)],
        "a int, b int",
    )
    assert_same_rows(
        pairs_df.select(
            pct_change("a", "b"), pct_difference("a", "b"), pct_difference("b", "a")
        ),
        [
            (50, 40, 40),
            (50, 200 / 3, 200 / 3),
            (None, 200, 200),
            (200, None, None),
            (None, None, None),
            (0, 0, 0),
        ],
    )


def test_packed_pairs_preserve_sort_order_and_round_trip(spark):
    days = [-1_500_000, -1, 0, 1, 6_000_000]
    amounts = [-INT_MAX - 1, -1, 0, 1, INT_MAX]
    for packer, first_values, second_values in (
        (DAYS_AMOUNT_PACKER, days, amounts),
        (AMOUNT_DAYS_PACKER, amounts, days),
    ):
        pairs = list(itertools.product(first_values, [None, *second_values]))
        packed_df = create_df(spark, pairs[::-1], "a int, b int").select(
            packer.pack("a", "b").alias("packed")
        )
        assert (
            collect_rows(
                packed_df.orderBy("packed").select(
                    packer.first("packed"), packer.second("packed")
                )
            )
            == pairs
        )


def test_full_name_and_gender_group(spark):
    rows = [
        ("Ada ", "Ames", "f"),
        (None, "Bell", "M"),
        ("", "", " F"),
        ("Cy", None, None),
    ]
    df = create_df(spark, rows, "first_name string, last_name string, gender string")
    expected = [("Ada  Ames", "F"), (None, "M"), (" ", "other"), (None, "other")]
    assert collect_rows(df.select(full_name(), gender_group())) == expected


def test_decode_field_matches_left_to_right_unescaping(spark):
    fields = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("\\tnNBT\r", repeat=length)
    ]
    fields += [r"\0\b\Z\r", "\\😀"]
    for field, decoded in (
        create_df(spark, zip(fields), "field string")
        .select("field", decode_field("field"))
        .collect()
    ):
        expected = re.sub(
            r"\\(.)",
            lambda match: CONTROL_ESCAPES.get(match[1], match[1]),
            field,
            flags=re.DOTALL,
        )
        assert decoded == (None if field == r"\N" else expected), repr(field)


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            "int",
            {"+7": 7, "-0": 0, "0" * 30 + "1": 1, "-2147483648": -(2**31)},
            ["", " 7", "7\n", "1.0", str(2**31)],
        ),
        ("bigint", {str(2**63 - 1): 2**63 - 1}, [str(2**63), "٧", "1e3", "7L", "-"]),
        ("date", {"2024-02-29": date(2024, 2, 29)}, ["2023-02-29", "2024", "2024-2-9"]),
        (
            "timestamp_ntz",
            {"2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30)},
            [
                "2024-01-01",
                "2024-01-01 24:00:00",
                "2024-01-01T10:00:00",
                "2024-01-01 10:00:00Z",
                "0000-01-01 00:00:00",
            ],
        ),
    ],
)
def test_strict_parsing(spark, data_type, good, bad):
    df = create_df(spark, zip([*good, *bad]), "text string")
    assert dict(
        collect_rows(df.select("text", parse_strict("text", data_type)))
    ) == good | dict.fromkeys(bad)


@pytest.mark.parametrize("step", [1, 3, 12])
def test_next_tick_counts_earlier_reporting_days(spark, step):
    calendar = ReportingCalendar(2019, 2020, step)
    reporting_days = [
        date(2019 + month // 12, month % 12 + 1, 1) for month in range(0, 24, step)
    ]
    days = [date(2018, 11, 1) + timedelta(offset) for offset in range(900)] + [
        date(1, 1, 1),
        date(9999, 1, 1),
    ]
    for day, tick in (
        create_df(spark, zip(days), "day date")
        .select("day", calendar.next_tick("day"))
        .collect()
    ):
        assert tick == sum(reporting_day < day for reporting_day in reporting_days)
    ticks_df = spark.range(1).select(explode(calendar.ticks()).alias("tick"))
    assert collect_rows(ticks_df.select(calendar.day("tick"))) == list(
        zip(reporting_days)
    )
