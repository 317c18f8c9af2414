"""Tests for cell parsing. The malformed values are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from encore.functions import cells
from encore.functions.arithmetic import finite, safe_divide, without_noise
from encore.functions.csv_lines import split_fields, unquoted
from tests.support import table

PARSING_CASES = {
    cells.text: {
        "\t José  M.\u3000\n": "José  M.",
        "\x1cab\x1f": "ab",
        "\u200bab": "\u200bab",
        "na": "na",
        " NA ": None,
        "\xa0": None,
        **dict.fromkeys(cells.MISSING_MARKERS),
    },
    cells.match_key: {" THÉÂTRE ": "théâtre", "NULL": None, "Null": "null"},
    cells.number: {
        "3": 3.0,
        "3.": 3.0,
        "+.5": 0.5,
        " -1.5e3\t": -1500.0,
        **dict.fromkeys(
            ["GA", "1,000", "$5", "1d", "2f", "inf", "nan", "1e999", "٣", ".", "1\n2"]
        ),
    },
    cells.zip_code: {
        "94110-1234": "94110",
        "501": "00501",
        "731.0": "07310",
        "K1A 0B1": "00101",
        **dict.fromkeys(["none", "", "1.#IND", "٣"]),
    },
    cells.season_year: {
        "2013-2014": 2013,
        "\xa02013 - 14": 2013,
        "2013\n": 2013,
        "999999999": 999_999_999,
        **dict.fromkeys(["2013/14", "-5", "+2013", "2013–2014", "1234567890", "tbd"]),
    },
    cells.yes_no: {
        " Y ": 1,
        "True": 1,
        "1": 1,
        "FALSE": 0,
        "n": 0,
        "1.0": None,
        "maybe": None,
    },
    cells.lead_name: {
        "Ana Ruiz , cello, Li": "Ana Ruiz",
        "Li": "Li",
        ", oboe": None,
        "NA": None,
    },
    cells.header_name: {
        " Amount.Donated.2013 ": "amount_donated_2013",
        "First Name": "first name",
    },
}


def apply_column_function(spark, function, values, data_type="string"):
    df = table(spark, f"cell {data_type}", *zip(values))
    return [
        row[0] for row in df.repartition(1).select(function(F.col("cell"))).collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSING_CASES, ids=lambda reader: reader.__name__)
def test_parsing_is_consistent_with_and_without_ansi_mode(
    spark, configure, reader, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {**PARSING_CASES[reader], None: None}
    assert (
        dict(zip(expected, apply_column_function(spark, reader, expected))) == expected
    )


@pytest.mark.parametrize(
    "reader, value", [(cells.text, "12"), (cells.number, 12.0), (cells.season_year, 12)]
)
def test_trims_all_whitespace_characters(spark, reader, value):
    spaces = [chr(code) for code in range(0x3100) if chr(code).isspace()]
    assert set(
        apply_column_function(spark, reader, [f"{space}12{space}" for space in spaces])
    ) == {value}


def test_arithmetic_returns_null_for_non_finite_values(spark):
    values = [1e308, -0.25, 0.0, math.inf, -math.inf, math.nan, None]
    assert apply_column_function(spark, finite, values, "double") == [
        1e308,
        -0.25,
        0.0,
        *[None] * 4,
    ]
    quotients = apply_column_function(
        spark, lambda c: safe_divide(F.lit(1e9), c), [4.0, 0.0, 1e-305, None], "double"
    )
    assert quotients == [2.5e8, None, None, None]


def test_removes_floating_point_noise_and_preserves_large_values(spark):
    assert apply_column_function(
        spark, without_noise, [0.1 + 0.2, 1e305], "double"
    ) == [0.3, 1e305]


def test_splits_csv_lines_with_strict_quoting(spark):
    long_field = 'x"' * 50_000
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,""b""", c ,"",': ['a,"b"', " c ", "", ""],
        '"' + long_field.replace('"', '""') + '"': [long_field],
        '"",' * 20_000: [""] * 20_001,
        **dict.fromkeys(['a,"cut', 'a"b', '"a"b', ' "a"', '"a""']),
    }
    fields = apply_column_function(
        spark, lambda line: F.transform(split_fields(line), unquoted), expected
    )
    assert fields == list(expected.values())


def test_parses_single_digits_without_regex(spark, monkeypatch):
    monkeypatch.setattr(cells, "_NUMBER", "^never$")
    parsed_rows = spark.range(128).select("id", cells.number(F.char("id"))).collect()
    actual = {chr(code): value for code, value in parsed_rows if value is not None}
    assert actual == {str(digit): float(digit) for digit in range(10)}
