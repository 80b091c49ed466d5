"""Value-level tests for the cleansing operators."""

from datetime import date, datetime, timedelta

import pytest

from starlayer.operators import cleanse
from starlayer.operators.conform import (
    conform_to_schema,
    split_by_max_length,
    with_load_timestamp,
)
from starlayer.plans import silver
from starlayer.schemas import BIGINT, LOAD_TIMESTAMP_COLUMN, TEXT, columns
from starlayer.session import session_settings, create_small_dataframe
from tests.support import column

MEASURES_SCHEMA = "amount int, qty int, price int"


def assert_maps(spark, data_type, operator, cases):
    df = create_small_dataframe(
        spark, [(value,) for value in cases], f"value {data_type}"
    )
    assert column(operator(df), "value") == list(cases.values())


def test_trim_removes_spaces_only(spark):
    cases = {" a ": "a", "\ta ": "\ta ", "  ": "", None: None}
    assert_maps(spark, "string", lambda df: cleanse.trim_columns(df, ["value"]), cases)


def test_decode_codes_ignores_case_and_surrounding_spaces(spark):
    cases = {
        " s ": "Single",
        "M": "Married",
        "Single": "n/a",
        "\tS": "n/a",
        None: "n/a",
    }
    assert_maps(
        spark,
        "string",
        lambda df: cleanse.decode_codes(df, "value", silver.MARITAL_STATUSES),
        cases,
    )


def test_synonyms_map_to_canonical_label(spark):
    cases = {" female ": "Female", "MALE": "Male", "m": "Male", " ": "n/a", None: "n/a"}
    assert_maps(
        spark,
        "string",
        lambda df: cleanse.unify_synonyms(df, "value", silver.ERP_GENDERS),
        cases,
    )


def test_unmapped_countries_are_trimmed_and_preserved(spark):
    cases = {
        "de": "GERMANY",
        "USA ": "united states",
        " Perú ": "Perú",
        "Germany": "Germany",
        " ": "n/a",
        None: "n/a",
    }
    assert_maps(
        spark,
        "string",
        lambda df: cleanse.standardize_values(df, "value", silver.COUNTRIES),
        cases,
    )


def test_strip_prefix_removes_only_one_leading_occurrence(spark):
    cases = {
        "NASK1": "K1",
        "nasK1": "K1",
        "NASNAS1": "NAS1",
        " NAS1": " NAS1",
        "NAS": "",
        None: None,
    }
    assert_maps(
        spark, "string", lambda df: cleanse.strip_prefix(df, "value", "NAS"), cases
    )


def test_future_dates_become_null_and_today_is_preserved(spark):
    today = date(2025, 1, 1)
    cases = {
        today: today,
        today + timedelta(1): None,
        date(1910, 5, 5): date(1910, 5, 5),
    }
    assert_maps(
        spark, "date", lambda df: cleanse.null_future_dates(df, ["value"], today), cases
    )


def test_split_composite_key_extracts_both_parts_from_raw_key(spark):
    keys_df = create_small_dataframe(
        spark, [("AA-BB-X-1",), ("A-B",), (None,)], "prd_key string"
    )
    split_df = cleanse.split_composite_key(keys_df, "prd_key", silver.PRODUCT_KEY_PARTS)
    assert split_df.select("cat_id", "prd_key").collect() == [
        ("AA_BB", "X-1"),
        ("A_B", ""),
        (None, None),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_date_parsing_matches_python_dates(spark, ansi):
    def parse_date(number):
        try:
            return (
                date(number // 10000, number // 100 % 100, number % 100)
                if number >= 10**7
                else None
            )
        except ValueError:
            return None

    years = [-202, 0, 999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10000]
    numbers = [year * 10000 + month_day for year in years for month_day in range(1400)]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        cases = {number: parse_date(number) for number in numbers}
        assert_maps(
            spark,
            "int",
            lambda df: cleanse.int_columns_to_date(df, ["value"], "null"),
            cases,
        )


def test_strict_date_parsing_maps_zero_and_wrong_length_values_to_null(spark):
    cases = {
        20240229: date(2024, 2, 29),
        0: None,
        2023011: None,
        -20230101: None,
        None: None,
    }
    assert_maps(
        spark, "int", lambda df: cleanse.int_columns_to_date(df, ["value"]), cases
    )


@pytest.mark.parametrize("number", [20230230, -2023011])
def test_strict_date_parsing_raises_on_invalid_eight_character_values(spark, number):
    with pytest.raises(Exception, match=f"value is no calendar day: {number}"):
        cleanse.int_columns_to_date(
            create_small_dataframe(spark, [(number,)], "value int"), ["value"]
        ).collect()


# Input (amount, quantity, price), then expected (amount, price) after the default repair and with derive=True.
REPAIR_CASES = [
    ((20, 2, 10), (20, 10), (20, 10)),
    ((None, 2, 10), (20, 10), (20, 10)),
    ((25, 2, 10), (20, 10), (20, 10)),
    ((20, 2, -10), (20, -10), (20, 10)),
    ((25, 2, None), (25, None), (25, 12)),
    ((25, -2, None), (25, None), (25, -12)),
    ((20, 2, 0), (0, 0), (20, 10)),
    ((20, 0, 0), (0, None), (20, None)),
    ((20, None, 10), (20, 10), (20, 10)),
    ((20, -2, 10), (-20, 10), (-20, 10)),
    ((-5, 2, None), (None, None), (None, None)),
    ((1, 2, -(2**31)), (2**32, -(2**31)), (2**32, 2**31)),
]


def test_amount_and_price_repairs(spark):
    sales_df = create_small_dataframe(
        spark, [row for row, _, _ in REPAIR_CASES], MEASURES_SCHEMA
    )
    measure_columns = ("amount", "qty", "price")
    default_df = cleanse.repair_price(
        cleanse.repair_amount(sales_df, *measure_columns), *measure_columns
    )
    derived_df = cleanse.repair_price(sales_df, *measure_columns, derive=True)
    assert default_df.select("amount", "price").collect() == [
        expected_row for _, expected_row, _ in REPAIR_CASES
    ]
    assert derived_df.select("amount", "price").collect() == [
        expected_row for _, _, expected_row in REPAIR_CASES
    ]


def test_prefer_source_selects_first_known_value(spark):
    sources_df = create_small_dataframe(
        spark,
        [("M", "F"), ("n/a", "F"), (None, "F"), ("n/a", None)],
        "crm string, erp string",
    )
    assert column(
        cleanse.prefer_source(sources_df, "best", ["crm", "erp"]), "best"
    ) == ["M", "F", "F", "n/a"]


def test_conform_to_schema_orders_and_casts_columns(spark):
    df = create_small_dataframe(
        spark, [("x", "a", "7")], "extra string, NAME string, id string"
    )
    conformed_df = conform_to_schema(df, columns(id=BIGINT, name=TEXT))
    assert conformed_df.dtypes == [("id", "bigint"), ("name", "string")]
    assert conformed_df.collect() == [(7, "a")]


def test_conform_to_schema_rejects_missing_columns_and_never_truncates_text(spark):
    df = create_small_dataframe(
        spark, [("é" * 50,), ("é" * 51,), (None,)], "name string"
    )
    with pytest.raises(ValueError, match="lacks declared columns: id"):
        conform_to_schema(df, columns(id=BIGINT, name=TEXT))
    with pytest.raises(Exception, match="longer than 50"):
        conform_to_schema(df, columns(name=TEXT)).collect()
    assert [column(split_df, "name") for split_df in split_by_max_length(df)] == [
        ["é" * 50, None],
        ["é" * 51],
    ]


def test_load_timestamp_ignores_session_time_zone(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert column(
            with_load_timestamp(spark.range(1), datetime(2025, 1, 1)),
            LOAD_TIMESTAMP_COLUMN,
        ) == [datetime(2025, 1, 1)]
