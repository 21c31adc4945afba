"""Tests for parsing dates, prices and manually entered text."""

import contextlib
import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation

import pytest
from pyspark.errors import PySparkException

from navmill.functions import parsing, text
from tests.builders import day, create_df


def read(spark, parser, inputs):
    df = create_df(spark, "cell string", [(value,) for value in inputs])
    return dict(df.select("cell", parser("cell")).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def test_prices_are_rounded_half_away_from_zero(spark, either_mode):
    expected = {
        "1.23455": "1.2346",
        "-1.23455": "-1.2346",
        "1.25E+1": "12.5",
        "0.00004": "0",
        "5e-5": "0.0001",
        " 7 ": "7",
        "+.5": "0.5",
        "3.": "3",
        "0e99": "0",
        "1e-999999999": "0",
        "99999999999999.9999": "99999999999999.9999",
        "0" * 60 + "1." + "9" * 60: "2",
    }
    assert read(spark, parsing.lenient_price, expected) == {
        cell: Decimal(value) for cell, value in expected.items()
    }


def test_unparsable_prices_are_null(spark, either_mode):
    inputs = [
        None,
        "",
        " ",
        "-",
        ".",
        "N.A.",
        "NaN",
        "Infinity",
        "1,000.5",
        "1 0",
        "1e",
        "0x10",
        "1d",
        "\t1",
        "1\n",
        "١٢",
        "1e20",
        "1e999999999999",
        "100000000000000",
        "99999999999999.99995",
    ]
    assert read(spark, parsing.lenient_price, inputs) == dict.fromkeys(inputs)


def test_numbers_are_finite_and_unrounded(spark, either_mode):
    expected = {
        "1.234567": 1.234567,
        " 1e20 ": 1e20,
        "1e999": None,
        "NaN": None,
        "1f": None,
    }
    assert read(spark, parsing.lenient_number, expected) == expected


def test_lenient_date_accepts_only_valid_iso_dates(spark, either_mode):
    invalid_dates = [
        None,
        "",
        "2026-09",
        "2026-9-5",
        "2026-09-31",
        "2023-02-29",
        "20260905",
        "05-Sep-2026",
        "2026-09-05T00:00",
        "2026-09-05\n",
        "\t2026-09-05",
        "0000-01-01",
    ]
    expected = dict.fromkeys(invalid_dates) | {" 2024-02-29  ": day("2024-02-29")}
    assert read(spark, parsing.lenient_date, expected) == expected


def generate_corrupted_strings(base_strings, count=20_000):
    """Generate fuzzed strings with up to three characters replaced, inserted or deleted."""
    rng = random.Random(14)
    characters = [*"0123456789--..+eET:, \t\n\0\x7f\xa0٣", ""]
    corrupted = set()
    for value in rng.choices(base_strings, k=count):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(value))
            value = (
                value[:pos] + rng.choice(characters) + value[pos + rng.randint(0, 1) :]
            )
        corrupted.add(value)
    return corrupted


def reference_parse_date(cell):
    with contextlib.suppress(ValueError):
        if re.fullmatch(r" *\d{4}-\d\d-\d\d *", cell, re.ASCII):
            return day(cell.strip())
    return None


def reference_parse_price(cell):
    with contextlib.suppress(InvalidOperation):
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell, re.ASCII):
            return Context(18, ROUND_HALF_UP).quantize(Decimal(cell), Decimal("0.0001"))
    return None


def test_fuzzed_dates_match_reference_parser(spark, either_mode):
    inputs = generate_corrupted_strings(
        ["2024-02-29", "0001-01-01", "9999-12-31", "2026-9-5"]
    )
    assert read(spark, parsing.lenient_date, inputs) == {
        cell: reference_parse_date(cell) for cell in inputs
    }


def test_fuzzed_prices_match_reference_parser(spark, either_mode):
    inputs = generate_corrupted_strings(
        ["12.34565", "9", "1.25E+1", "99999999999999.9999"]
    )
    assert read(spark, parsing.lenient_price, inputs) == {
        c: reference_parse_price(c) for c in inputs
    }


@pytest.mark.parametrize("cell", ["05-Sep-2026", "2026-09", ""])
def test_strict_date_error_includes_malformed_value(spark, cell):
    with pytest.raises(
        PySparkException, match=f"Malformed date in column cell: '{cell}'"
    ):
        read(spark, parsing.strict_date, ["2026-09-05", cell])


def test_strict_date_allows_null(spark):
    assert read(spark, parsing.strict_date, [None]) == {None: None}


def test_strip_matches_python_str_strip(spark):
    spaces = [chr(codepoint) for codepoint in range(0x3100) if chr(codepoint).isspace()]
    inputs = [f"{space} a{space}b {space}" for space in spaces] + ["\u200ba", "  ", ""]
    assert read(spark, text.strip, inputs) == {cell: cell.strip() for cell in inputs}


def test_missing_value_markers_match_exactly(spark):
    expected = {
        "NA": None,
        "": None,
        "nan": None,
        " NA": " NA",
        "N.A.": "N.A.",
        "-": "-",
    }
    assert read(spark, text.null_if_missing, expected) == expected
