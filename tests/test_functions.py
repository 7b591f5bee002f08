"""Test cell parsing and text normalization. The malformed cells are synthetic."""

import itertools
import unicodedata
from datetime import date, datetime
from decimal import Decimal

import pytest

from pumpwatch.functions.cells import (
    date_cell,
    decimal_cell,
    integer_cell,
    timestamp_cell,
)
from pumpwatch.functions.sql import quote
from pumpwatch.functions.stats import round_half_away
from pumpwatch.functions.text import normalize_label, match_key
from tests import brute_force
from tests.building import make_df


def evaluate(spark, sql_expr: str, cells) -> dict:
    return dict(
        make_df(spark, "cell STRING", [(cell,) for cell in cells])
        .selectExpr("cell", sql_expr)
        .collect()
    )


def test_decimal_cell_requires_plain_numbers_within_range(spark):
    valid = {
        "5.89": "5.890",
        "+6": "6",
        "-1.2345": "-1.235",
        "\xa0 1.0005\u2003": "1.001",
        "0" * 50 + "7": "7",
        "1." + "4" * 60: "1.444",
        "9999999.99949": "9999999.999",
    }
    invalid = [
        "",
        " ",
        "-",
        "5,89",
        "1e3",
        ".5",
        "5.",
        "NaN",
        "\t5",
        "5\n",
        "٣",
        "1 0",
        "10000000",
        "09999999.9995",
    ]
    expected = {cell: Decimal(value) for cell, value in valid.items()} | dict.fromkeys(
        [*invalid, None]
    )
    assert evaluate(spark, decimal_cell("cell").value_or_null, expected) == expected
    assert evaluate(spark, decimal_cell("cell").acceptable, expected) == {
        c: c not in invalid for c in expected
    }


def test_decimal_comma_is_not_parsed_as_thousands_separator(spark):
    expected = dict.fromkeys(["5,89", "5.89"], Decimal("5.89")) | dict.fromkeys(
        ["1.000,5", "1,000,5", "9999999,9995"]
    )
    assert (
        evaluate(spark, decimal_cell("cell", comma=True).value_or_null, expected)
        == expected
    )


def test_integer_cell_rounds_half_away_from_zero_and_rejects_overflow(spark):
    expected = {
        "12.0": 12,
        "12.5": 13,
        "-2.5": -3,
        "2147483647.4": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    assert evaluate(spark, integer_cell("cell").value, expected) == expected
    assert not any(
        evaluate(
            spark, integer_cell("cell").readable, ["2147483647.5", "9" * 45, "1e1"]
        ).values()
    )


@pytest.mark.parametrize(
    ("form", "day_first"),
    [("{0}-{1}-{2}", False), ("{0}-{1}-{2}", True), ("{2}/{1}/{0}", True)],
)
def test_date_cell_accepts_only_valid_calendar_dates(spark, form, day_first):
    expected = {}
    for year in (0, 4, 400, 1900, 2000, 2016, 2023, 2024, 2100, 9999):
        for month, day in (divmod(number, 33) for number in range(14 * 33)):
            cell = form.format(f"{year:04}", f"{month:02}", f"{day:02}")
            try:
                expected[cell] = (True, date(year, month, day))
            except ValueError:
                expected[cell] = (False, None)
    parser = date_cell("cell", day_first)
    assert (
        evaluate(spark, f"struct({parser.readable}, {parser.value_or_null})", expected)
        == expected
    )


def test_date_cell_rejects_unsupported_formats(spark):
    cells = [
        "2026",
        "2026-1-4",
        "2026-01-04 00:00",
        "04/01/2026",
        "2026/01/04",
        "+2026-01-04",
    ]
    assert not any(evaluate(spark, date_cell("cell").readable, cells).values())


def test_timestamp_cell_converts_to_utc(spark):
    expected = {
        "2018-11-04T00:30:00+00:00": datetime(2018, 11, 4, 0, 30),
        "\xa02025-01-02T03:04:05.678+00:00": datetime(2025, 1, 2, 3, 4, 5, 678000),
        "2025-01-02T22:00:00-03:00 ": datetime(2025, 1, 3, 1),
        "2025-01-02 03:04:05Z": datetime(2025, 1, 2, 3, 4, 5),
        "2025-01-02T03:04": datetime(2025, 1, 2, 3, 4),
        "2025-02-30T00:00:00+00:00": None,
        "2025-01-02T24:00:00+00:00": None,
        "2025-01-02T00:00:00+99:00": None,
    }
    assert evaluate(spark, timestamp_cell("cell").value_or_null, expected) == expected


def test_match_key(spark):
    expected = {
        " SÃO  Tivó-Mirim ": "sao tivo-mirim",
        "SA\u0303O\t\nBento": "sao bento",
        "\xa0Olho-d'Água\xa0Nº 1\t": "olho-d'agua\xa0nº 1",
        "Łódź\x0b": "łodz\x0b",
        " \xa0": "",
        None: None,
    }
    assert evaluate(spark, match_key("cell"), expected) == expected


def test_match_key_follows_unicode_for_every_accented_character(spark):
    ucd = unicodedata.ucd_3_2_0
    texts = [
        f"x{char}x"
        for char in map(chr, range(0xA0, 0x30000))
        if ucd.decomposition(char) or ucd.combining(char)
    ]
    keys = evaluate(spark, match_key("cell"), texts)
    assert keys == {text: brute_force.match_key(text) for text in texts}
    assert all(
        key == renormalized
        for key, renormalized in evaluate(
            spark, match_key("cell"), set(keys.values())
        ).items()
    )


def test_match_key_recomposes_hangul_syllables(spark):
    letters = "\u1100\u1112\u1113\u1161\u1175\u11a7\u11a8\u11c2가각히É\u0301\n"
    texts = [
        unicodedata.normalize("NFD", "서울"),
        *map("".join, itertools.product(letters, repeat=3)),
    ]
    assert evaluate(spark, match_key("cell"), texts) == {
        text: brute_force.match_key(text) for text in texts
    }


def test_normalize_label_preserves_accents_inner_spaces_and_tabs(spark):
    expected = {" óleo  diesel\xa0": "ÓLEO  DIESEL", "\tglp ": "\tGLP"}
    assert evaluate(spark, normalize_label("cell"), expected) == expected


def test_round_half_away(spark):
    expected = {"0.0625": "0.063", "-0.0625": "-0.063", "-0.0001": "0.0", None: None}
    assert (
        evaluate(spark, f"string({round_half_away('double(cell)', 3)})", expected)
        == expected
    )


def test_quote_round_trips_any_text(spark):
    text = 'd\'Oeste \\ "x"\n%_ ${spark.app.name}'
    assert spark.sql(f"SELECT {quote(text)}").first()[0] == text
