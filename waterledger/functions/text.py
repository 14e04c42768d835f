"""Tidying of free-text address fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waterledger.functions.numbers import col_of, trim_space


def squeeze_space(text: Column | str) -> Column:
    """Surrounding white space removed, inner runs of white space made one space."""
    return trim_space(F.regexp_replace(col_of(text), r"(?U)\s+", " "))


def upper_trimmed(text: Column | str) -> Column:
    """Trimmed and upper-cased with Unicode rules (``é`` becomes ``É``)."""
    return F.upper(trim_space(text))


def first_chars(text: Column | str, n: int) -> Column:
    """The first ``n`` characters, e.g. the five-digit ZIP of a ZIP+4 code."""
    return F.substring(col_of(text), 1, n)


def decode_or_keep(code: Column | str, mapping: dict) -> Column:
    """Known codes mapped to their text (for example a numeric state code to
    its abbreviation); any other value printed as it is."""
    c = col_of(code)
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return (expr.otherwise(c.cast("string")) if expr is not None else c.cast("string"))


def format_count(n: Column | str) -> Column:
    """A count with thousands separators and no decimals, e.g. ``12,345``."""
    return F.format_number(col_of(n), 0)
