"""Dates and years stored as text in the extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpay.functions.text import _col

# A month/day/year date at the start of the text: one or two digit month and day, then a
# four or two digit year not followed by another digit. Anything after the date is ignored.
LEADING_US_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})(?![0-9])"

# Posting versions are stamped like 2019-12-08T13:02:51.000.
VERSION_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def leading_us_date(c: Column | str) -> Column:
    """Date of a leading `M/d/yy` or `M/d/yyyy` in the text; two-digit years are 20yy.

    `03/04/2018`, `3/4/18` and `03/04/2018 00:00` read; `2016-06-24T...`, `unknown` and
    impossible dates such as `13/45/2019` or year `0000` give null.
    """
    text = _col(c)
    month = F.regexp_extract(text, LEADING_US_DATE_PATTERN, 1)
    day = F.regexp_extract(text, LEADING_US_DATE_PATTERN, 2)
    year = F.regexp_extract(text, LEADING_US_DATE_PATTERN, 3)
    full_year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    return F.when(
        text.rlike(LEADING_US_DATE_PATTERN) & (full_year != F.lit("0000")),
        F.try_to_date(F.concat_ws("/", month, day, full_year), "M/d/yyyy"),
    )


def year_of(c: Column | str) -> Column:
    """Calendar year of a date, as text."""
    return F.year(_col(c)).cast("string")


def four_digit_year(c: Column | str) -> Column:
    """Int of a year text when it is exactly four digits, else null (`FY2019` gives null)."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]{4}\z"), text.cast("int"))


def year_start(c: Column | str) -> Column:
    """First day of the year given as text, as a date; null when the text is not a year (or is 0000)."""
    year = four_digit_year(c)
    return F.when(year >= F.lit(1), F.make_date(year, F.lit(1), F.lit(1)))


def parse_version_time(c: Column | str) -> Column:
    """Timestamp of a posting version stamp; malformed stamps give null."""
    return F.try_to_timestamp(_col(c), F.lit(VERSION_TIME_FORMAT))
