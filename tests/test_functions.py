"""Tests for column-level cleansing rules, checked against worked examples and Python's ``datetime``."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from cupel import functions as rules
from cupel.plans.silver import standardize_code
from tests.support import assert_rows, configured, create_df

# (raw amount, raw quantity, raw price, expected amount, expected price)
SALES_AMOUNT_CASES = [
    (20, 2, 10, 20, 10),
    (None, 2, 10, 20, 10),
    (0, 2, 10, 20, 10),
    (-20, 2, 10, 20, 10),
    (25, 2, 10, 20, 10),
    (20, 2, -10, 20, 10),
    (25, 2, None, 25, 12),
    (20, 2, 0, 0, 10),
    (-7, 2, None, None, -3),
    (None, 2, None, None, None),
    (20, 0, None, 20, None),
    (20, 0, 10, 0, 10),
    (20, None, 10, 20, 10),
    (20, -2, 10, -20, 10),
    (1, 2**31 - 1, -(2**31), (2**31 - 1) * 2**31, 2**31),
    (-(2**31), -1, None, None, 2**31),
]

LABEL_CASES = {
    "cst_marital_status": {
        " s ": "Single",
        "M": "Married",
        "Single": "N/A",
        "": "N/A",
        "S\t": "N/A",
        None: "N/A",
    },
    "cst_gndr": {"f": "Female", "M ": "Male", "Female": "N/A", None: "N/A"},
    "prd_line": {
        "M": "Mountain",
        "r ": "Road",
        "S": "Other Sales",
        " T": "Touring",
        "Z": "N/A",
        None: "N/A",
    },
    "gen": {
        " F ": "Female",
        "m": "Male",
        "Male ": "Male",
        "female": "female",
        " X ": "X",
        "  ": "N/A",
        None: "N/A",
    },
    "cntry": {
        "de": "Germany",
        "US": "United States",
        " USA": "United States",
        " Peru": " Peru",
        " ": "N/A",
    },
}


def test_amount_and_price_are_corrected_independently_from_raw_values(spark):
    sales_df = create_df(
        spark,
        [row[:3] for row in SALES_AMOUNT_CASES],
        "amount int, quantity int, price int",
    )
    raw_cols = [col(name) for name in sales_df.columns]
    assert_rows(
        sales_df.select(
            *raw_cols,
            rules.reconcile_amount(*raw_cols),
            rules.derive_unit_price(*raw_cols),
        ),
        SALES_AMOUNT_CASES,
    )


@pytest.mark.parametrize("column", LABEL_CASES)
def test_standardize_code_maps_codes_to_labels(spark, column):
    codes_df = create_df(
        spark, [(raw,) for raw in LABEL_CASES[column]], f"{column} string"
    )
    assert_rows(
        codes_df.select(column, standardize_code(column)), LABEL_CASES[column].items()
    )


def parse_date_or_none(number: int) -> date | None:
    try:
        return (
            date(number // 10_000, number // 100 % 100, number % 100)
            if len(str(number)) == 8
            else None
        )
    except ValueError:
        return None


def test_parse_int_date_matches_python_for_every_month_and_day(spark):
    years = (-203, 0, 999, 1000, 1582, 1900, 2000, 2023, 2024, 2100, 2400, 9999, 10_000)
    numbers = [
        year * 10_000 + month_day for year in years for month_day in range(10_000)
    ] + [2**31 - 1, -(2**31)]
    number_col = col("number")
    parsed_df = create_df(spark, zip(numbers), "number int").select(
        number_col,
        rules.parse_int_date(number_col),
        rules.is_impossible_date(number_col),
    )
    assert_rows(
        parsed_df,
        [
            (
                n,
                parse_date_or_none(n),
                len(str(n)) == 8 and parse_date_or_none(n) is None,
            )
            for n in numbers
        ],
    )


def test_strict_date_parsing_raises_only_for_invalid_eight_character_values(spark):
    def parse_strict(*numbers: int | None) -> list:
        df = create_df(spark, zip(numbers), "number int")
        return [
            row[0]
            for row in df.select(
                rules.parse_int_date(col("number"), strict=True)
            ).collect()
        ]

    assert parse_strict(20240229, 0, 1234, 202402291, None) == [
        date(2024, 2, 29),
        None,
        None,
        None,
        None,
    ]
    for invalid_date in (20230229, -2023011):
        with pytest.raises(Exception, match=f"impossible date: {invalid_date}"):
            parse_strict(invalid_date)


def test_parse_integer_accepts_only_ascii_digits_with_optional_sign_and_padding(spark):
    valid_cases = {
        " 8 ": 8,
        "+8": 8,
        "008": 8,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "0" * 30 + "1": 1,
    }
    invalid_cases = dict.fromkeys(
        [
            "2147483648",
            "1.0",
            "1e3",
            "\t1",
            "1\n",
            "1 1",
            "+",
            "",
            " ",
            "１",
            "0x1",
            None,
        ]
    )
    df = create_df(spark, zip(valid_cases | invalid_cases), "text string")
    assert_rows(
        df.select("text", rules.parse_integer(col("text"), "int")),
        (valid_cases | invalid_cases).items(),
    )


def test_key_suffix_preserves_whitespace_and_short_ids(spark):
    expected = {
        "ERPCU00000042": "00042",
        "CU-00100042": "00042",
        "42": "42",
        "CU00012345 ": "2345 ",
        None: None,
    }
    ids_df = create_df(spark, zip(expected), "id string")
    assert_rows(ids_df.select("id", rules.key_suffix(col("id"))), expected.items())


def test_prefer_source_falls_back_only_when_primary_value_is_missing(spark):
    expected = [
        ("Male", "Female", "Male"),
        ("N/A", "Female", "Female"),
        (None, "Male", "Male"),
        ("N/A", None, "N/A"),
    ]
    sources_df = create_df(
        spark, [row[:2] for row in expected], "crm string, erp string"
    )
    assert_rows(
        sources_df.select("*", rules.prefer_source(col("crm"), col("erp"))), expected
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_load_time_is_independent_of_session_time_zone(spark, zone):
    load_time = datetime(2025, 1, 1)
    dates_df = create_df(
        spark,
        zip([date(1900, 1, 1), date(2025, 1, 1), date(2025, 1, 2), None]),
        "day date",
    )
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        result_df = dates_df.select(
            rules.null_future_dates(col("day"), load_time),
            rules.timestamp_literal(load_time),
        )
        assert_rows(
            result_df,
            [
                (day, load_time)
                for day in (date(1900, 1, 1), date(2025, 1, 1), None, None)
            ],
        )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    ages = {
        date(2000, 2, 28): None,
        date(2000, 2, 29): 0,
        date(2010, 2, 28): 9,
        date(2010, 3, 1): 10,
        None: None,
    }
    dates_df = create_df(spark, zip(ages), "day date")
    assert_rows(
        dates_df.select(
            "day", rules.completed_years(lit(date(2000, 2, 29)), col("day"))
        ),
        ages.items(),
    )
