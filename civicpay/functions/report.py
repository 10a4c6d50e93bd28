"""Formatting statistics into report sentences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpay.functions.text import _col


def format_line(template: str, *cols: Column | str) -> Column:
    """printf-style sentence built from columns, evaluated on the executors."""
    return F.format_string(template, *[_col(c) for c in cols])
