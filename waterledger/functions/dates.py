"""Date encodings of the source systems.

* day key   - integer ``yyyyMMdd``; 0 means none
* month key - integer ``yyyyMM``
* mdy       - integer ``MMddyyyy`` whose leading zero is lost (1152021 is 2021-01-15)
* ymd6      - archive text ``yyMMdd``; ``000000`` means none
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waterledger.functions.numbers import col_of


def day_key_to_date(key: Column | str) -> Column:
    """``yyyyMMdd`` integer as a date; null for 0, null, negative or impossible keys."""
    key = col_of(key)
    return F.when(key > 0, F.try_to_date(key.cast("string"), "yyyyMMdd"))


def date_to_day_key(date: Column | str) -> Column:
    """Date as a ``yyyyMMdd`` integer; null stays null."""
    date = col_of(date)
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def mdy_to_date(mdy: Column | str) -> Column:
    """Month-first integer ``MMddyyyy`` as a date.

    The value is written as decimal text and left-padded with zeros to
    eight characters.  0, negative, null, more than eight digits or an
    impossible date (2302021 would be day 2 of month 23) give null.
    """
    mdy = col_of(mdy)
    text = F.lpad(mdy.cast("string"), 8, "0")
    return F.when((mdy > 0) & (mdy <= 99999999), F.try_to_date(text, "MMddyyyy"))


def month_is_valid(month_key: Column | str) -> Column:
    """True for a six-digit ``yyyyMM`` key whose month is 01 to 12."""
    key = col_of(month_key)
    month = key % 100
    return (key >= 100001) & (key <= 999912) & (month >= 1) & (month <= 12)


def month_year(month_key: Column | str) -> Column:
    """Year of a ``yyyyMM`` key."""
    return (col_of(month_key) / 100).cast("int")


def month_key_to_day_key(month_key: Column | str) -> Column:
    """``yyyyMM`` padded to the partial day key ``yyyyMM00`` (not a real date)."""
    return col_of(month_key) * 100


def year_to_day_key(year: Column | str) -> Column:
    """A year padded to the partial day key ``yyyy0000`` (not a real date)."""
    return col_of(year) * 10000


def repair_archive_date(ymd6: Column | str, century_pivot: str = "00", check_calendar: bool = False) -> Column:
    """Archive ``yyMMdd`` text as a ``yyyyMMdd`` day key.

    ``000000`` gives 0 and null gives null.  Six digits are read with the
    archive's century rule: year ``century_pivot`` (``00``) is 2000 and any
    other two-digit year is 19yy, so ``850101`` is 19850101 and ``010315``
    is 19010315.  Text that is not six digits gives null.  With
    ``check_calendar`` an impossible month or day also gives null.
    """
    text = col_of(ymd6)
    yy = F.substring(text, 1, 2)
    century = F.when(yy == F.lit(century_pivot), F.lit("20")).otherwise(F.lit("19"))
    full = F.concat(century, text)
    repaired = full.cast("int")
    if check_calendar:
        repaired = F.when(F.try_to_date(full, "yyyyMMdd").isNotNull(), repaired)
    six_digits = text.rlike("^[0-9]{6}$")
    return (
        F.when(text == F.lit("000000"), F.lit(0))
        .when(six_digits, repaired)
    )


def long_date(date: Column | str) -> Column:
    """Date as English month name, two-digit day and year, e.g. ``July 01, 1962``."""
    return F.date_format(col_of(date), "MMMM dd, yyyy")


def iso_to_day_key(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a day key; anything else is null."""
    parsed = F.try_to_date(col_of(text), "yyyy-MM-dd")
    return F.when(col_of(text).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), date_to_day_key(parsed))


def month_key_to_date(month_key: Column | str) -> Column:
    """``yyyyMM`` as the first day of the month; null for an invalid month."""
    key = col_of(month_key)
    return F.when(month_is_valid(key), F.try_to_date(key.cast("string"), "yyyyMM"))
