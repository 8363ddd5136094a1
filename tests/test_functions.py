"""Tests for scalar column functions. All malformed input is synthetic."""

from datetime import datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from tillhouse.functions import csv_line, keys, numbers, text, times


@pytest.fixture
def check(spark):
    """Provide a helper asserting that a function of one string column maps each key of `expected` to its value."""

    def assert_outputs(column_fn, expected: dict) -> None:
        df = create_df(spark, "value string", [(value,) for value in expected])
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected

    return assert_outputs


def test_number_parses_only_plain_decimal_strings(check):
    max_value = "999999999.999999999999999999"
    invalid = [
        "1,000",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "",
        " ",
        "\t1",
        "1\n",
        "١٢",
        "1234567890",
        max_value + "9",
        "- 1",
        None,
    ]
    valid = {
        "12": 12,
        " -3 ": -3,
        "+4.125": Decimal("4.125"),
        "007": 7,
        max_value: Decimal(max_value),
    }
    check(numbers.number, valid | dict.fromkeys(invalid))


def test_whole_numbers_are_rounded_half_away_from_zero(check):
    expected = {
        "5.0": 5,
        "2.5": 3,
        "-2.5": -3,
        "2.499999999999999999": 2,
        " 7": 7,
        "999999999.5": 10**9,
        "n/a": None,
    }
    check(numbers.whole_number, expected)


def test_line_amounts_are_exact(check):
    expected = {
        "0.335": "1.01",
        "0.334999999999999999": "1.00",
        "-0.335": "-1.01",
        "999999999.99": "2999999999.97",
    }
    check(
        lambda price: numbers.line_amount(F.lit(3), numbers.number(price)).cast(
            "string"
        ),
        expected,
    )


def test_max_line_amount_does_not_overflow(check):
    expected = {"999999999.999999999999999999": 10**18}
    check(
        lambda value: numbers.line_amount(
            numbers.whole_number(value), numbers.number(value)
        ),
        expected,
    )


def test_division_avoids_double_rounding(spark):
    cases = [
        ("49999.99", 10**7),
        ("50000.00", 10**7),
        ("-0.05", 10),
        ("1", 3),
        ("1", 0),
    ]
    quotient = numbers.divide_and_round(
        F.col("amount").cast("decimal(33, 2)"), F.col("count")
    ).cast("double")
    results = (
        create_df(spark, "amount string, count bigint", cases)
        .select(quotient)
        .collect()
    )
    assert [value for (value,) in results] == [0.0, 0.01, -0.01, 0.33, None]


def test_parse_time_requires_valid_zero_padded_timestamps(check):
    invalid = [
        "2023-02-29 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "2024-3-01 10:00:00",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00.5",
        "2024-03-01 10:00:00\n",
        "2024-03-01",
        "0000-01-01 00:00:00",
        None,
    ]
    valid = {
        " 2024-02-29 23:59:59 ": datetime(2024, 2, 29, 23, 59, 59),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
    }
    check(times.parse_time, valid | dict.fromkeys(invalid))


def test_parse_time_detects_format_per_row(check):
    formats = (times.DAY_FIRST_DATE, times.SLASHED_DATE, times.NAMED_MONTH_DATE)
    valid = dict.fromkeys(
        ["07-03-2024", "2024/03/07", "Mar 07, 2024", " mAR 07, 2024"],
        datetime(2024, 3, 7),
    )
    invalid = dict.fromkeys(
        ["03-13-2024", "2024/3/7", "Mär 07, 2024", "Mar 7, 2024", "Arc 07, 2024"]
    )
    check(lambda value: times.parse_time(value, formats), valid | invalid)


def test_canonical_trims_spaces_and_uppercases_unicode(check):
    check(
        text.canonical,
        {" straße ": "STRASSE", "\tǆ1\n": "\tǄ1\n", "  ": "", None: None},
    )


def test_cancel_prefix_is_stripped_once_in_either_case_but_only_uppercase_cancels(
    check,
):
    check(
        text.without_cancel_mark,
        {" C12 ": "12", "c12": "12", "CC12": "C12", "C 12": " 12", "C": "", "1C": "1C"},
    )
    check(text.has_cancel_mark, {" C12": True, "c12": False, "12": False})


def test_surrogate_keys_can_be_computed_outside_spark(check):
    natural_keys = ["P1", "", "é6", *map(str, range(20))]
    check(
        keys.surrogate_key,
        {
            key: int(md5(key.encode()).hexdigest()[:16], 16) % 2**63
            for key in natural_keys
        },
    )


def test_csv_lines_are_split_strictly(check):
    def parse_fields(line):
        return F.when(
            csv_line.is_well_formed(line),
            F.transform(csv_line.split_fields(line), csv_line.unquote),
        )

    well_formed = {
        'a,"b,""c""", d\\,': ["a", 'b,"c"', " d\\", None],
        '"",""""': [None, '"'],
        '"two\nlines"': ["two\nlines"],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
        "," * 20_000: [None] * 20_001,
    }
    check(
        parse_fields,
        well_formed | dict.fromkeys(['a"b', '"a"b', ' "a"', 'a,"b', '"a""']),
    )
