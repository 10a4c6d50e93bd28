"""Column expressions on hand-made values, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicpay.functions import (
    clean_text,
    four_digit_year,
    leading_us_date,
    plain_decimal,
    range_midpoint,
    truncate_to_int,
    whole_amount,
    year_of,
)
from civicpay.functions.amounts import whole_amount_problem


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_whole_amount_truncates_and_rejects(spark):
    # Made-up salary texts in the shapes the extracts hold, well-formed and malformed.
    values = [
        "80000.99", "100000", "$90,000", "n/a", None, "", " 12.5 ", "-5.75", "+7", "007.10",
        "99999999999.00", "2147483647.99", "-2147483648", "1e3", "12.", ".5", "12\n",
    ]
    got = one_column(spark, values, whole_amount)
    assert got == [
        80000, 100000, None, None, None, None, None, -5, 7, 7,
        None, 2147483647, -2147483648, None, None, None, None,
    ]


def test_whole_amount_problem_names_the_reason(spark):
    got = one_column(spark, ["60000.00", "$85,292.00", "", " 1 ", "99999999999.00", "n/a"], whole_amount_problem)
    assert got == [None, "malformed", "malformed", "malformed", "overflow", "malformed"]


def test_clean_text_trims_ascii_space_only(spark):
    nbsp = " "
    got = one_column(spark, ["  POLICE ", "\tFIRE\r\n", "", "   ", None, f"LAW{nbsp}", "  Mixed  Case "], clean_text)
    assert got == ["POLICE", "FIRE", None, None, None, f"LAW{nbsp}", "Mixed  Case"]


def test_leading_us_date_years(spark):
    values = [
        "06/24/2016", "1/2/20", "03/01/2020 00:00", "2016-06-24T00:00:00.000", "unknown", None,
        "13/45/2019", "02/29/2019", "02/29/2020", "1/2/201", "12/31/15", "1/1/0000", "1/1/00",
    ]
    got = one_column(spark, values, lambda c: year_of(leading_us_date(c)))
    assert got == ["2016", "2020", "2020", None, None, None, None, None, "2020", None, "2015", None, "2000"]


def test_plain_decimal_and_midpoint(spark):
    df = spark.createDataFrame(
        [("50000", "60001"), ("40000", None), ("$55,000", "60000"), ("30000", "TBD"), ("30000", ""), ("1e3", "5")],
        "lo string, hi string",
    )
    got = [r[0] for r in df.select(range_midpoint("lo", "hi")).collect()]
    assert got == [55000.5, None, None, None, None, None]
    assert one_column(spark, [" 5", "5.", ".5", "-1.25"], plain_decimal) == [None, 5.0, 0.5, -1.25]


def test_truncate_to_int(spark):
    got = one_column(spark, [12.9, -12.9, 3e10, None], truncate_to_int, "double")
    assert got == [12, -12, None, None]


@pytest.mark.parametrize("text,year", [("2019", 2019), (" 2019", None), ("FY2019", None), ("201", None), (None, None)])
def test_four_digit_year(spark, text, year):
    assert one_column(spark, [text], four_digit_year) == [year]
