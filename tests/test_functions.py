"""Tests for column functions on hand-picked values, with and without ANSI mode."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, ShortType

from birthlake.functions.categories import (
    category_label,
    gestation_band,
    recode_sex,
    restrict_domain,
)
from birthlake.functions.dates import month_calendar, generate_run_id
from birthlake.functions.documents import parse_document
from birthlake.functions.parsing import (
    bounded_int,
    day_month_year,
    facility_code,
    municipality_code,
    strict_cast,
)
from birthlake.functions.text import clean_text, digits_only, is_blank, matches_format
from birthlake.registry import CODEBOOK


def expect_nulls(*inputs):
    return dict.fromkeys([None, *inputs])


CASES = {
    "clean_text": (
        clean_text,
        {
            "\tx\xa0": "x",
            "9": "9",
            "9 ": "9",
            "1 2": "1 2",
            "NaN": "NaN",
            **expect_nulls("", " na ", "Sem Informação", "."),
        },
    ),
    "clean_text_with_numeric_marker": (
        lambda c: clean_text(c, ["99"]),
        {"NA": "NA", "9": "9", **expect_nulls("99", " ", "")},
    ),
    "is_blank": (
        is_blank,
        {None: True, "": True, "\t\xa0\x85": True, "NA": False, "1": False},
    ),
    "digits_only": (digits_only, {"-3.2²5g": "325", "٣": "", None: None}),
    "matches_format": (
        lambda c: matches_format(c, "[A-Z]{2}"),
        {"SP": True, "SP\n": False, " SP": False, None: None},
    ),
    "municipality_code": (
        municipality_code,
        {
            "3509502": "350950",
            "35.095-0": "350950",
            "000000": "000000",
            **expect_nulls("35095", ""),
        },
    ),
    "facility_code": (
        facility_code,
        {
            "123": "0000123",
            "999999": "0999999",
            **expect_nulls("0", "9999999", "12345678", "00000123", ""),
        },
    ),
    "bounded_int": (
        lambda c: bounded_int(c, 10, 70, "smallint"),
        {
            "-25": 25,
            "10": 10,
            "70": 70,
            "0" * 40 + "33": 33,
            **expect_nulls("9", "71", "", "65561", "9" * 23),
        },
    ),
    "day_month_year": (
        day_month_year,
        {
            "29/02/2020": date(2020, 2, 29),
            "01010001": date(1, 1, 1),
            "10101582": date(1582, 10, 10),
            **expect_nulls(
                "29022021", "31042020", "1012020", "2020-01-15", "01010000", "00012020"
            ),
        },
    ),
    "strict_number": (
        lambda c: strict_cast(c, ShortType()),
        {
            "036": 36,
            "+38": 38,
            "-1": -1,
            **expect_nulls("36.5", "38s", " 38", "70000", ""),
        },
    ),
    "strict_date": (
        lambda c: strict_cast(c, DateType()),
        {
            "2020-02-29": date(2020, 2, 29),
            **expect_nulls("2020", "2020-2-9", "2021-02-29", "2020-02-29 10:00"),
        },
    ),
    "category_label": (
        lambda c: category_label(c, CODEBOOK["sexo"]),
        {
            "1": "Masculino",
            "9": "Ignorado",
            "M": "Não mapeado",
            "01": "Não mapeado",
            None: None,
        },
    ),
    "restrict_domain": (
        lambda c: restrict_domain(c, CODEBOOK["parto"]),
        {"2": "2", **expect_nulls("3", "02", " 2")},
    ),
    "recode_sex": (
        recode_sex,
        {
            "m": "1",
            "Masculino": "1",
            "F": "2",
            "0": "0",
            **expect_nulls("I", "01", " M"),
        },
    ),
    "gestation_band": (
        lambda c: gestation_band(c.cast("int")),
        {"21": "1", "22": "2", "36": "4", "37": "5", "41": "5", "42": "6", None: None},
    ),
    "parse_document": (
        lambda c: parse_document(c, "array<struct<a: int>>"),
        {
            ' [{"a": 1}, {}]\n': [(1,), (None,)],
            "[]": [],
            **expect_nulls('[{"a": 1}, {', "[] x", "[],[]", "[]]", '{"a": 1}', ""),
        },
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, configure, name, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    column_fn, expected = CASES[name]
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("value"))
    assert (
        dict(input_df.select("value", column_fn(F.col("value"))).collect()) == expected
    )


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        (date(2019, 12, 1), date(2020, 1, 1), [date(2019, 12, 1), date(2020, 1, 1)]),
        (date(2020, 1, 31), date(2020, 3, 30), [date(2020, 2, 1), date(2020, 3, 1)]),
        (date(2020, 1, 2), date(2020, 1, 31), None),
        (date(2020, 5, 1), date(2020, 1, 1), None),
    ],
)
def test_month_calendar(spark, first, last, expected):
    assert (
        spark.range(1).select(month_calendar(F.lit(first), F.lit(last))).first()[0]
        == expected
    )


def test_run_id_uses_utc():
    assert (
        generate_run_id(
            datetime(2025, 12, 31, 22, 5, 9, tzinfo=timezone(timedelta(hours=-3)))
        )
        == "20260101T010509Z"
    )
