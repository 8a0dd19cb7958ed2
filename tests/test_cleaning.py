"""Tests for parsing raw cells into typed values. The edge-case inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.helpers import create_df
from tillwatch.functions import cleaning
from tillwatch.functions.rows import full_name
from tillwatch.functions.temporal import to_epoch_micros


def assert_cleans_to(spark, clean_fn, expected):
    df = create_df(spark, [(text,) for text in expected], {"text": "string"})
    assert dict(df.select("text", clean_fn(F.col("text"))).collect()) == expected


def test_clean_id_trims_only_surrounding_whitespace(spark):
    padded = "\t\N{NO-BREAK SPACE}0 7\N{IDEOGRAPHIC SPACE}\r"
    assert_cleans_to(
        spark, cleaning.clean_id, {"007": "007", padded: "0 7", " \t": None, None: None}
    )


def test_normalizes_status_synonyms(spark):
    expected = {
        " ok\t": "SUCCESS",
        "Denied": "REJECT",
        "pending": "PENDING",
        "отмена": "ОТМЕНА",
        " ": "",
        None: None,
    }
    assert_cleans_to(spark, cleaning.normalize_result, expected)


def test_parses_amounts(spark):
    valid = {
        "1046,40": "1046.40",
        " -2.005 ": "-2.01",
        "+,5": "0.50",
        "7.": "7.00",
        "1e3": "1000.00",
        "5E-3": "0.01",
        "0.00499999999999999999999999999999999999999999999": "0.00",
        "0" * 50 + "1": "1.00",
        "0e999": "0.00",
        "1e-999999999": "0.00",
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid = [
        "9999999999999999.995",
        "1e16",
        "1e999999999999",
        "1 046,40",
        "1,046.40",
        "NaN",
        "Infinity",
        "1d",
        ".",
        "٣",
        None,
    ]
    expected = {
        text: Decimal(amount) for text, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert_cleans_to(
        spark,
        lambda text: cleaning.parse_amount(cleaning.normalize_number_text(text)),
        expected,
    )


def test_parses_timestamps(spark):
    valid = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500000),
    }
    suffixes = [
        "",
        " 24:00:00",
        " 10:00",
        " 10:00:60",
        " 10:00:00Z",
        " 10:00:00 ",
        " 10:00:00\n",
        " 10:00:00.1234567",
    ]
    invalid = [f"2024-03-10{suffix}" for suffix in suffixes] + [
        "2023-02-29 10:00:00",
        "0000-01-01 00:00:00",
        "now",
    ]
    assert_cleans_to(spark, cleaning.parse_time, valid | dict.fromkeys(invalid))


def test_parses_date_strings(spark):
    valid = dict.fromkeys(["2024-03-10", "2024-03-10 23:59:59"], date(2024, 3, 10))
    assert_cleans_to(
        spark,
        cleaning.parse_date,
        valid
        | dict.fromkeys(
            ["2024-03-10T10:00:00", "2024-03-10 25:00:00", "2024-02-30", "45361"]
        ),
    )


def test_parses_excel_serial_dates(spark):
    valid = {
        "45361": date(2024, 3, 10),
        "45361.99999": date(2024, 3, 10),
        "-0.5": date(1899, 12, 29),
    }
    assert_cleans_to(
        spark,
        cleaning.parse_serial_date,
        valid | dict.fromkeys(["1e30", "2958466", "NaN"]),
    )


def test_full_name_concatenates_name_parts(spark):
    df = create_df(
        spark,
        [("A", "B", "C"), ("A", "B", None), ("A", None, "C")],
        dict.fromkeys("xyz", "string"),
    )
    assert [row[0] for row in df.select(full_name("x", "y", "z")).collect()] == [
        "A B C",
        "A B ",
        None,
    ]


def test_epoch_micros_are_exact_for_any_year_and_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 3, 10, 2, 30),
        datetime(9000, 1, 1, 0, 0, 0, 1),
    ]
    actual = (
        create_df(spark, [(ts,) for ts in timestamps], {"time": "timestamp_ntz"})
        .select(to_epoch_micros("time"))
        .collect()
    )
    assert [row[0] for row in actual] == [
        (ts - datetime(1970, 1, 1)) // datetime.resolution for ts in timestamps
    ]
