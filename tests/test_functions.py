"""Tests for column expressions. All malformed inputs are synthetic."""

import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cinderlake.functions import dates, payloads, text
from cinderlake.functions.geo import distance_km
from cinderlake.functions.sql import register_sql_functions
from tests.helpers import evaluate_column_function

VALID_DAYS_OF_YEAR = {
    (2022, 365): date(2022, 12, 31),
    (2020, 366): date(2020, 12, 31),
    (2020, 60): date(2020, 2, 29),
}
INVALID_DAYS_OF_YEAR = [
    (None, 365),
    (2022, None),
    (2022, 0),
    (2022, 400),
    (2022, 366),
    (1900, 366),
    (0, 1),
    (10000, 1),
]
INTERVALS = {
    ("2020-02-28", "2020-03-01"): [
        date(2020, 2, 28),
        date(2020, 2, 29),
        date(2020, 3, 1),
    ],
    ("2022-01-01", "2022-01-01"): [date(2022, 1, 1)],
    ("2021-12-30", "2021-01-02"): [],
}
UNPARSEABLE_INTERVALS = [
    pair
    for invalid in (None, "", "soon")
    for pair in ((invalid, invalid), (invalid, "2022-01-01"), ("2022-01-01", invalid))
]


@pytest.fixture(params=["column", "sql"])
def date_helper(request, spark):
    """Look up a date helper by name, as either a column function or a registered SQL function."""
    register_sql_functions(spark)

    def get_sql_function(name):
        return lambda *columns: F.expr(f"{name}({', '.join(columns)})")

    return (
        get_sql_function
        if request.param == "sql"
        else lambda name: getattr(dates, name)
    )


def assert_parsed_values(spark, function, expected_by_input):
    values = evaluate_column_function(
        spark, function, "value string", [(value,) for value in expected_by_input]
    )
    assert dict(zip(expected_by_input, values)) == expected_by_input


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_numbers_and_integers(spark, configured, ansi):
    configured({"spark.sql.ansi.enabled": ansi})
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            " ",
            ".",
            "NaN",
            "inf",
            "1d",
            "0x10",
            "1,5",
            "1 2",
            "1e",
            "١٢",
            " 1",
            "\x001",
        ]
    )
    assert_parsed_values(
        spark,
        text.number,
        {
            " 12 ": 12,
            "12.": 12,
            ".5": 0.5,
            "-1.5E2\n": -150,
            "1e999": None,
            **invalid_cases,
        },
    )
    integer_cases = {
        "12.0": 12,
        "\t+12.9 ": 12,
        "-0.9": 0,
        "12.99999999999999999999": 12,
        "-2147483648.5": -(2**31),
    }
    assert_parsed_values(
        spark,
        text.integer,
        {**integer_cases, "2147483648": None, ".5": None, "1e2": None, **invalid_cases},
    )


def test_blank_handling_and_text_normalization(spark):
    assert_parsed_values(spark, text.is_blank, {None: True, "": True, " ": False})
    assert_parsed_values(
        spark,
        lambda value: text.fill_blank(value, F.lit("-")),
        {None: "-", "": "-", " ": " "},
    )
    assert_parsed_values(
        spark, text.folded, {None: None, "  ": None, " cañón ": "CAÑÓN", "\ta": "\tA"}
    )


def test_date_from_ordinal_converts_valid_days_of_year(spark, date_helper):
    result = evaluate_column_function(
        spark, date_helper("date_from_ordinal"), "y int, d int", VALID_DAYS_OF_YEAR
    )
    assert result == list(VALID_DAYS_OF_YEAR.values())


def test_invalid_day_of_year_raises_or_returns_null(spark, date_helper):
    assert set(
        evaluate_column_function(
            spark, dates.try_date_from_ordinal, "y int, d int", INVALID_DAYS_OF_YEAR
        )
    ) == {None}
    for arguments in INVALID_DAYS_OF_YEAR:
        with pytest.raises(PySparkException, match="There is no day"):
            evaluate_column_function(
                spark, date_helper("date_from_ordinal"), "y int, d int", [arguments]
            )


def test_days_between_returns_inclusive_date_range(spark, date_helper):
    assert evaluate_column_function(
        spark, date_helper("days_between"), "a string, b string", INTERVALS
    ) == list(INTERVALS.values())


def test_days_between_raises_on_unparseable_dates(spark, date_helper):
    for arguments in UNPARSEABLE_INTERVALS:
        with pytest.raises(PySparkException, match="readable date"):
            evaluate_column_function(
                spark, date_helper("days_between"), "a string, b string", [arguments]
            )


def test_days_between_raises_instead_of_truncating_long_interval(spark):
    interval = [("2022-01-01", "2022-01-03")]
    assert (
        len(
            evaluate_column_function(
                spark,
                lambda start, end: dates.days_between(start, end, 3),
                "a string, b string",
                interval,
            )[0]
        )
        == 3
    )
    with pytest.raises(PySparkException, match="longer than 2 days"):
        evaluate_column_function(
            spark,
            lambda start, end: dates.days_between(start, end, 2),
            "a string, b string",
            interval,
        )


def test_distance_km_handles_edge_cases(spark):
    point_pairs = [
        (40.5, -120.5, 40.5, -120.5),
        (0, 179.5, 0, -179.5),
        (12, 0, -12, 180),
        (None, 0, 0, 0),
    ]
    same_point, across_antimeridian, antipodal, null_input = evaluate_column_function(
        spark, distance_km, "a double, b double, c double, d double", point_pairs
    )
    assert (same_point, null_input) == (0, None)
    assert (across_antimeridian, antipodal) == pytest.approx(
        (6371 * math.pi / 180, 6371 * math.pi)
    )


def test_parse_json_object_accepts_only_single_strict_object(spark):
    valid_payloads = [
        "{}",
        ' {"a":1,"a":2}\n',
        '{"last":5,"error":1,"items":[]}',
        '{"a":"' + '\\"x' * 20_000 + '"}',
    ]
    invalid_payloads = [
        *(
            None,
            "",
            "null",
            '""',
            "[{}]",
            "{} x",
            "{}{}",
            "{},{}",
            "{}]}",
            '{},{"last":true}]}',
            '{},{}],"x":[1',
        ),
        *(
            "{'a':1}",
            '{"a":NaN}',
            '{"a":01}',
            '{"a":1,}',
            '{"a":"\t"}',
            '{"a":"\\q}',
            '{"a":[1,}]}',
            '{"b":[1,}]}',
        ),
    ]
    expected = dict.fromkeys(valid_payloads, True) | dict.fromkeys(
        invalid_payloads, False
    )
    assert_parsed_values(
        spark,
        lambda payload: payloads.parse_json_object(payload, ["a"]).isNotNull(),
        expected,
    )


@pytest.mark.parametrize(
    ("decode", "readings"),
    [
        (
            payloads.json_number,
            {
                "12": 12,
                "-1e2": -100,
                "1" + "0" * 30: 1e30,
                '"12"': None,
                "true": None,
                "[1]": None,
            },
        ),
        (
            payloads.json_integer,
            {"-12": -12, "12.0": None, "1e1": None, '"12"': None, "2147483648": None},
        ),
        (
            payloads.json_string,
            {
                '"=a\\n\\u00e9"': "=a\né",
                '""': "",
                "12": None,
                "null": None,
                '{"b":"c"}': None,
            },
        ),
    ],
)
def test_json_fields_are_decoded_without_type_coercion(spark, decode, readings):
    expected_by_payload = {
        f'{{"a":{literal}}}': value for literal, value in readings.items()
    }
    assert_parsed_values(
        spark,
        lambda payload: decode(payloads.parse_json_object(payload, ["a"])["a"]),
        expected_by_payload,
    )
