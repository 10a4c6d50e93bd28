"""Text cleanup for names and titles typed by hand in the extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
# A no-break space (U+00A0) is data, not padding, and is kept.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(c: Column | str) -> Column:
    """Trim ASCII white space at both ends of the text."""
    return F.btrim(_col(c), F.lit(ASCII_WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Trim ASCII white space at both ends; empty text becomes null."""
    return F.nullif(trim_ascii(c), F.lit(""))
