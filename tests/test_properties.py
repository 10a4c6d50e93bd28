"""Amount and date parsing against plain-Python versions of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicpay.functions import leading_us_date, plain_decimal, whole_amount

AMOUNT_CHARS = st.sampled_from(list("0123456789") * 4 + list("+-.,$ \tnaNA"))
amount_texts = st.lists(st.text(AMOUNT_CHARS, min_size=0, max_size=14), min_size=50, max_size=200)

DATE_CHARS = st.sampled_from(list("0123456789") * 3 + list("/ -T:"))
date_texts = st.lists(
    st.one_of(
        st.text(DATE_CHARS, min_size=0, max_size=16),
        st.builds(
            lambda m, d, y, tail: f"{m}/{d}/{y}{tail}",
            st.integers(0, 13).map(str),
            st.integers(0, 32).map(str),
            st.sampled_from(["15", "20", "99", "00", "2016", "2020", "1999", "0000", "201", "20201"]),
            st.sampled_from(["", " 00:00", "x", "7"]),
        ),
    ),
    min_size=50,
    max_size=200,
)


def whole_amount_py(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    value = int(text.split(".")[0])
    return value if -(2**31) <= value <= 2**31 - 1 else None


def plain_decimal_py(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None
    return float(text)


def leading_date_py(text):
    if text is None:
        return None
    m = re.match(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})(?![0-9])", text)
    if not m:
        return None
    year = int(m.group(3)) + (2000 if len(m.group(3)) == 2 else 0)
    try:
        return dt.date(year, int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def spark_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(amount_texts)
def test_whole_amount_matches_the_rule(spark, values):
    assert spark_column(spark, values, whole_amount) == [whole_amount_py(v) for v in values]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(amount_texts)
def test_plain_decimal_matches_the_rule(spark, values):
    assert spark_column(spark, values, plain_decimal) == [plain_decimal_py(v) for v in values]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(date_texts)
def test_leading_date_matches_the_rule(spark, values):
    assert spark_column(spark, values, leading_us_date) == [leading_date_py(v) for v in values]
