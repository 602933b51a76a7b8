"""Text and delimited-line column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
# Characters treated as surrounding white space.
WHITE_SPACE = " \t\n\r\f"


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line ends)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return and a leading byte-order mark."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.regexp_replace(no_cr, "^" + BYTE_ORDER_MARK, "")


def split_fields(line: Column) -> Column:
    """Split a cleaned CSV line on commas (keeping empty fields) and trim each."""
    return F.transform(F.split(line, ",", -1), lambda f: strip_ws(f))


def is_blank(line: Column) -> Column:
    """True for empty and white-space-only lines."""
    return line.rlike(r"^\s*$")


def quoted_fields(line: Column) -> Column:
    """Split a CSV line on the commas outside double quotes; text stays as it is, without the quotes around it."""
    fields = F.split(line, ',(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    return F.transform(
        fields, lambda f: F.when(f.rlike('^".*"$'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    )


def null_if_empty(text: Column) -> Column:
    """NULL for empty text, the text otherwise."""
    return F.when(text != F.lit(""), text)
