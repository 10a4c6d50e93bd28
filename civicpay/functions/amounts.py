"""Reading money amounts stored as text.

Extracts type amounts by hand: `60000.00`, `$85,292.00`, `n/a`, ` 12.5 `, overflowing values.
These expressions never raise under ANSI mode; text that is not a plain number gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpay.functions.text import _col

# A whole amount: optional sign, digits, optionally a point followed by digits, nothing else.
# Group 1 is the part before the point. `\z` is the absolute end (`$` would allow a final newline).
WHOLE_AMOUNT_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def is_whole_amount(c: Column | str) -> Column:
    """True when the text is entirely a sign, digits and an optional fraction."""
    return _col(c).rlike(WHOLE_AMOUNT_PATTERN)


def whole_amount(c: Column | str) -> Column:
    """Whole-dollar int of an amount text, cents truncated (never rounded).

    Any other text, or a whole part outside the 32-bit range, gives null: `$90,000.00`,
    `n/a`, ` 12 `, `1e3` and `99999999999.00` all become null.
    """
    whole = F.regexp_extract(_col(c), WHOLE_AMOUNT_PATTERN, 1)
    return whole.try_cast("int")


def whole_amount_problem(c: Column | str) -> Column:
    """Why an amount text has no whole amount: 'malformed', 'overflow', or null when it reads."""
    text = _col(c)
    whole = F.regexp_extract(text, WHOLE_AMOUNT_PATTERN, 1)
    return (
        F.when(~text.rlike(WHOLE_AMOUNT_PATTERN), F.lit("malformed"))
        .when(whole.try_cast("int").isNull(), F.lit("overflow"))
    )


def plain_decimal(c: Column | str) -> Column:
    """Double of a plain decimal text; null for empty, `TBD`, `$55,000` or exponent forms."""
    text = _col(c)
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def range_midpoint(lo: Column | str, hi: Column | str) -> Column:
    """Midpoint of a salary range given as two texts; null if either end does not read."""
    return (plain_decimal(lo) + plain_decimal(hi)) / F.lit(2.0)


def truncate_to_int(c: Column | str) -> Column:
    """Truncate a double toward zero to an int; out-of-range values give null."""
    x = _col(c)
    return F.when(x.between(F.lit(INT_MIN), F.lit(INT_MAX)), x.cast("int"))
