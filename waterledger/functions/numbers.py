"""Identifiers and numeric codes held as text in the source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waterledger.config import PREMISE_SCALE


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(text: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks and the
    other Unicode white-space characters)."""
    return F.regexp_replace(col_of(text), r"(?U)^\s+|\s+$", "")


def text_to_long(text: Column | str, signed: bool = True) -> Column:
    """Identifier text as a long: surrounding white space is ignored and
    leading zeros are allowed; anything that is not a base-10 integer
    (decimals, letters, empty text, out-of-range numbers) gives null.
    ``signed=False`` also rejects a leading sign."""
    trimmed = trim_space(text)
    pattern = r"^[+-]?[0-9]+$" if signed else r"^[0-9]+$"
    return F.when(trimmed.rlike(pattern), trimmed.try_cast("long"))


def size_code_hundredths(code: Column | str) -> Column:
    """Pipe size code in hundredths of an inch as an integer.

    Every ``T`` and ``F`` suffix letter is removed and the rest, trimmed,
    is read as a decimal number truncated to an integer: ``200F`` is 200,
    `` 100`` is 100 and ``2X`` is null.
    """
    stripped = trim_space(F.regexp_replace(col_of(code), "[TF]", ""))
    as_decimal = stripped.try_cast("decimal(38,6)")
    return F.when(stripped != "", as_decimal.try_cast("long").try_cast("int"))


def current_to_legacy_premise(premise_no: Column | str, scale: int = PREMISE_SCALE) -> Column:
    """Current-system premise number divided by ``scale``, kept exact as
    ``decimal(20,4)``; a number that is not a multiple keeps its fraction."""
    value = col_of(premise_no).cast("decimal(20,0)")
    return (value / F.lit(scale)).cast("decimal(20,4)")


def exact_long(value: Column | str) -> Column:
    """A decimal as a long when it has no fraction, else null."""
    value = col_of(value)
    return F.when(value == F.floor(value), value.cast("long"))
