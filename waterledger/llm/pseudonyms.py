"""Replacing personal numbers, dates and addresses by pseudonyms of the same format.

A value found in a text is checked (a card number by its check digit, a date by
the calendar, an address by its ranges) and then mapped to another value of its
format by a keyed permutation: a Feistel network over the values of that format.
Equal values get equal pseudonyms in every document, different values different
ones, and without the key nobody can tell which value stood there.

===============  =======================================================
card numbers     13 to 19 digits; the issuer's six stay, the check digit fits
bank accounts    IBAN; the country stays, the check digits fit
phone numbers    the last seven digits change
social security  the last six digits change
IPv4, IPv6       all digits change; IPv6 addresses keep their layout
dates            as 2001-12-31, 31.12.2001, 12/31/2001 or, if that is no date,
                 31/12/2001; another day of the same hundred years (1930 to
                 2029, and so on; the ends of the calendar have spans of their own)
e-mail           letters and digits of the name change; the domain stays
===============  =======================================================
"""

from __future__ import annotations

import math
import os
import secrets
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterledger.sources.tables import table_path

ROUNDS = 8  # an even number, so both halves are back in place
FIRST_DAY, DAYS = "1930-01-01", (75, 487)  # 36,525 days, as a product


def _product(days: int) -> tuple[int, int]:
    low = next(n for n in range(math.isqrt(days), 0, -1) if days % n == 0)
    return low, days // low


# Days from FIRST_DAY to the ends of the calendar.  The first and last span hold what is left there.
SPAN = DAYS[0] * DAYS[1]
LEAST_DAY, MOST_DAY = ((day - date.fromisoformat(FIRST_DAY)).days for day in (date.min, date.max))
FIRST_SPAN, LAST_SPAN = -(-LEAST_DAY // SPAN) - 1, (MOST_DAY + 1) // SPAN - 1
FIRST_DAYS, LAST_DAYS = _product((FIRST_SPAN + 1) * SPAN - LEAST_DAY), _product(MOST_DAY + 1 - LAST_SPAN * SPAN)

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?:\d{1,3}\.){3}\d{1,3}"
HEX = "[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = rf"(?=[A-Fa-f:]*\d)(?:(?:{HEX}:){{7}}{HEX}|(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}}|(?:{HEX}:){{2,7}}:)"
ACCOUNT = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
DATE = r"\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
PHONE = (r"(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}"
         r"|0\d(?:[ .-]\d{2}){4}")
CARD = r"\d(?:[ -]?\d){12,18}"
CARD_WITHIN = r"\d{16}|3[47]\d{13}|3[0689]\d{12}|4\d{12}|[456]\d{16,18}"  # issuers' lengths, for a card beside other numbers
# A card, or any number of numbers in a row.  Possessive, so that a run of any length matches without recursion.
NUMBERS = r"(?=\d(?:[ -]?\d){12})\d++(?![\w@]|\.\d)(?:[ -]\d++(?![\w@]|\.\d))*+"
FOUND = (rf"(?<![\w@.+:-])(?:(?:{EMAIL}|{DATE}|{SOCIAL}|{ADDRESS}|{LONG_ADDRESS}|{ACCOUNT})(?![\w@:]|[.-]\d)|{NUMBERS}"
         rf"|(?:{PHONE})(?![\w@]|[.-]\d))")
GROUPS = 18  # a card's further groups of digits at most

_LETTERS, _NUMERALS = "abcdefghijklmnopqrstuvwxyz", "0123456789"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _keyed(key: str, *parts: Column) -> Column:
    """A number below 2**60 that depends on the key and ``parts``."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256), 1, 15), 16, 10).cast("long")


def _feistel(a: Column, b: Column, a_size: Column, b_size: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs ``a < a_size``, ``b < b_size``."""
    start = F.struct(*[c.cast("long").alias(name) for name, c in (("a", a), ("b", b), ("m", a_size), ("n", b_size))])
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda x, step: F.struct(
        x["b"].alias("a"), F.pmod(x["a"] + _keyed(key, F.lit(kind), step, x["b"]), x["m"]).alias("b"),
        x["n"].alias("m"), x["m"].alias("n")))


def _other_digits(digits: Column, key: str, kind: str) -> Column:
    """The pseudonym of a string of 2 to 18 digits, as long as itself."""
    half = F.shiftright(F.length(digits), 1)
    rest = F.length(digits) - half
    a, b = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest)
    size = lambda length: F.rpad(F.lit("1"), length + 1, "0")
    return _let(_feistel(a, b, size(half), size(rest), key, kind), lambda pair: F.concat(
        F.lpad(pair["a"].cast("string"), half, "0"), F.lpad(pair["b"].cast("string"), rest, "0")))


def _other_letters(text: Column, key: str, kind: str, alphabets: tuple[str, ...]) -> Column:
    """The pseudonym of a text in which each character keeps its alphabet, and those
    of none stay.

    A Feistel network over the two halves of the text: in each round the characters of
    one half move on in their alphabets by numbers drawn from the other half."""
    def moved(half: Column, drawn: Column) -> Column:
        def move(c: Column, k: Column) -> Column:
            step = F.conv(F.substring(drawn, 1 + 2 * F.pmod(k, F.lit(64)), F.lit(2)), 16, 10).cast("int")
            out = c
            for alphabet in alphabets:
                place = F.instr(F.lit(alphabet), c)
                out = F.when(place > 0, F.substring(F.lit(alphabet), F.pmod(place - 1 + step, F.lit(len(alphabet))) + 1, F.lit(1))).otherwise(out)
            return out

        return F.transform(half, move)

    def round_(x: Column, step: Column) -> Column:
        drawn = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), F.array_join(x["b"], "")), 512)
        return F.struct(x["b"].alias("a"), _let(drawn, lambda d: moved(x["a"], d)).alias("b"))

    def whole(chars: Column) -> Column:
        half = F.shiftright(F.size(chars), 1)
        start = F.struct(F.slice(chars, F.lit(1), half).alias("a"), F.slice(chars, half + 1, F.size(chars)).alias("b"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_, lambda x: F.array_join(F.concat(x["a"], x["b"]), ""))

    return _let(F.split(text, ""), whole)


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits`` in turn."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.split(value, ""), start, lambda done, c: F.struct(
        F.concat(done["text"], F.when(c.rlike(r"^\d$"), F.substring(digits, done["next"], F.lit(1))).otherwise(c)).alias("text"),
        (done["next"] + c.rlike(r"^\d$").cast("int")).alias("next")))["text"]


def _check_sum(digits: Column) -> Column:
    """Sum over a card number, every second digit from the right doubled, modulo 10."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - k, F.lit(1)).cast("int") * (1 + F.pmod(k, F.lit(2)))
        return F.pmod(total + F.when(digit > 9, digit - 9).otherwise(digit), F.lit(10))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    def other(digits: Column) -> Column:
        size = F.length(digits)
        body = F.concat(F.substring(digits, 1, 6), _other_digits(F.substring(digits, F.lit(7), size - 7), key, "card"))
        full = _let(body, lambda b: F.concat(b, F.pmod(10 - _check_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
        return F.when(_check_sum(digits) == 0, _let(full, lambda f: _refilled(value, f)))

    return _let(_digits(value), other)


def _remainder(account: Column) -> Column:
    """What the number that an IBAN stands for leaves when divided by 97."""
    def add(total: Column, c: Column) -> Column:
        value = F.instr(F.lit(_NUMERALS + _LETTERS.upper()), c) - 1
        return F.pmod(total * F.when(value > 9, 100).otherwise(10) + value, F.lit(97))

    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), add)


def _account(value: Column, key: str) -> Column:
    def other(plain: Column) -> Column:
        country = F.substring(plain, 1, 2)
        body = _other_letters(F.substring(plain, F.lit(5), F.length(plain)), key, "account", (_NUMERALS, _LETTERS.upper()))
        return F.when(_remainder(plain) == 1, _let(body, lambda b: F.concat(
            country, F.lpad((98 - _remainder(F.concat(country, F.lit("00"), b))).cast("string"), 2, "0"), b)))

    def spaced(text: Column) -> Column:
        """With the spaces of ``value``."""
        start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
        return F.aggregate(F.split(value, ""), start, lambda x, c: F.struct(
            F.concat(x["text"], F.when(c == " ", c).otherwise(F.substring(text, x["next"], F.lit(1)))).alias("text"),
            (x["next"] + (c != " ").cast("int")).alias("next")))["text"]

    return _let(_let(F.replace(value, F.lit(" "), F.lit("")), other), lambda text: F.when(text.isNotNull(), spaced(text)))


def _parts(value: Column) -> Column:
    """``value`` cut into personal numbers and what stands between them.

    Only numbers in a row that are no card as a whole are cut, at their borders:
    from the left, the longest part that is a date, a card or another number of a
    known format.  Such parts are looked for from every border first; where none
    reaches over a border, the numbers on both sides are cut on their own."""
    def known(part: Column) -> Column:
        formats = part.rlike(f"^(?:{DATE}|{SOCIAL}|{PHONE})$")
        return _let(_digits(part), lambda digits: F.when(
            F.length(digits).between(8, 19), formats | (digits.rlike(f"^(?:{CARD_WITHIN})$") & (_check_sum(digits) == 0))).otherwise(False))

    def cut(groups: Column) -> Column:
        size = F.size(groups)

        def text(begin: Column, end: Column) -> Column:
            return F.regexp_replace(F.array_join(F.slice(groups, begin + 1, end - begin + 1), ""), "^[ -]", "")

        def reach(at: Column) -> Column:
            ends = F.sequence(F.least(at + GROUPS, size - 1), at, F.lit(-1))
            return F.coalesce(F.get(F.filter(ends, lambda end: known(text(at, end))), F.lit(0)), F.lit(-1))

        def from_left(reaches: Column, begin: Column, end: Column) -> Column:
            def add(x: Column, at: Column) -> Column:
                group, last = F.get(groups, at), F.get(reaches, at)
                found = F.when(last < 0, F.struct(F.array(group).alias("parts"), (at + 1).alias("next"))).otherwise(
                    F.struct(F.array(F.regexp_extract(group, "^[ -]?", 0), text(at, last)).alias("parts"), (last + 1).alias("next")))
                return F.when(at < x["next"], x).otherwise(_let(found, lambda f: F.struct(
                    F.concat(x["parts"], f["parts"]).alias("parts"), f["next"].alias("next"))))

            start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("next"))
            return F.aggregate(F.sequence(begin, end), start, add, lambda x: x["parts"])

        def apart(reaches: Column) -> Column:
            free = lambda at: F.forall(F.slice(reaches, F.greatest(at - GROUPS, F.lit(0)) + 1, F.least(at, F.lit(GROUPS))), lambda r: r < at)
            return _let(F.filter(F.sequence(F.lit(0), size - 1), free), lambda begins: F.flatten(F.transform(
                begins, lambda begin, k: from_left(reaches, begin, F.coalesce(F.get(begins, k + 1), size) - 1))))

        return _let(F.transform(F.sequence(F.lit(0), size - 1), reach), apart)

    card = value.rlike(f"^{CARD}$") & (_check_sum(_digits(value)) == 0)
    return F.when(value.rlike(f"^{NUMBERS}$") & ~card, _let(F.regexp_extract_all(value, F.lit(r"[ -]?\d+"), F.lit(0)), cut)).otherwise(F.array(value))


def _tail(value: Column, count: int, key: str, kind: str) -> Column:
    """``value`` with its last ``count`` digits replaced."""
    def other(digits: Column) -> Column:
        kept = F.length(digits) - count
        return F.concat(F.substring(digits, F.lit(1), kept), _other_digits(F.substring(digits, kept + 1, F.lit(count)), key, kind))

    return _let(_let(_digits(value), other), lambda text: _refilled(value, text))


def _address(value: Column, key: str) -> Column:
    def other(part: Column) -> Column:
        pair = _feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(1 << 16), F.lit(1 << 16), key, "address")
        return F.when(F.array_max(part) < 256, _let(pair, lambda p: F.concat_ws(".", *[number.cast("string") for number in (
            F.shiftright(p["a"], 8), F.pmod(p["a"], F.lit(256)), F.shiftright(p["b"], 8), F.pmod(p["b"], F.lit(256)))])))

    return _let(F.split(value, r"\.").cast("array<int>"), other)


def _date(value: Column, layout: str, key: str) -> Column:
    def other(day: Column) -> Column:
        span = F.greatest(F.lit(FIRST_SPAN), F.least(F.lit(LAST_SPAN), F.floor(day / SPAN)))
        begin = F.when(span == FIRST_SPAN, LEAST_DAY).otherwise(span * SPAN)
        a_size, b_size = (F.when(span == FIRST_SPAN, first).when(span == LAST_SPAN, last).otherwise(usual)
                          for first, last, usual in zip(FIRST_DAYS, LAST_DAYS, DAYS))
        pair = _feistel(F.floor((day - begin) / b_size), F.pmod(day - begin, b_size), a_size, b_size, key, "date")
        moved = _let(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (begin + p["a"] * b_size + p["b"]).cast("int")))
        return F.when(day.isNotNull(), F.date_format(moved, layout))

    return _let(F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), F.lit(FIRST_DAY).cast("date")), other)


def _email(value: Column, key: str) -> Column:
    name = F.lower(F.substring_index(value, "@", 1))
    return F.concat(_other_letters(name, key, "email", (_LETTERS, _NUMERALS)), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``FOUND`` matches; the value itself if it
    fails its check."""
    kinds = [
        (EMAIL, _email(value, key)), (r"\d{4}-\d{2}-\d{2}", _date(value, "yyyy-MM-dd", key)),
        (r"\d{2}\.\d{2}\.\d{4}", _date(value, "dd.MM.yyyy", key)), 
        (r"\d{2}/\d{2}/\d{4}", F.coalesce(_date(value, "MM/dd/yyyy", key), _date(value, "dd/MM/yyyy", key))),
        (SOCIAL, _tail(value, 6, key, "social")), (ADDRESS, _address(value, key)),
        (LONG_ADDRESS, _other_letters(F.lower(value), key, "long address", (_NUMERALS + _LETTERS[:6],))),
        (ACCOUNT, _account(value, key)), (PHONE, _tail(value, 7, key, "phone")),
        (CARD, _card(value, key)),
    ]
    chosen = F
    for pattern, other in kinds:  # one choice with many branches, not nested ones
        chosen = chosen.when(value.rlike(f"^(?:{pattern})$"), other)
    return F.coalesce(chosen, value)


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced (see the table
    above), and ``n_replaced``, how many were.  All else in a text stays as it
    is; a null text stays null, with 0 replaced.  Repeated rows stay repeated, and no
    other column is looked at."""
    values = F.regexp_extract_all("text", F.lit(FOUND), F.lit(0))
    found = docs.withColumn("_values", F.when(F.col("text").rlike(r"[0-9@]|::"), values))
    some = F.size("_values") > 0
    found = found.withColumn("_parts", F.when(some, F.transform("_values", _parts)))
    others = F.transform("_parts", lambda parts: F.transform(parts, lambda part: pseudonym(part, key)))
    found = found.withColumn("_others", F.when(some, others))
    between = F.split("text", FOUND, -1)
    text = F.array_join(F.zip_with(between, F.concat(F.transform("_others", lambda parts: F.array_join(parts, "")), F.array(F.lit(""))), lambda gap, value: F.concat(gap, value)), "")
    changed = F.size(F.filter(F.zip_with(F.flatten("_parts"), F.flatten("_others"), lambda a, b: a != b), lambda different: different))
    names = [name for name in docs.columns if name != "n_replaced"]
    return found.withColumn("n_replaced", F.when(some, changed).otherwise(0)).withColumn(
        "text", F.when(some, text).otherwise(F.col("text"))).select(*names, "n_replaced")


def secret_key(spark: SparkSession) -> str:
    """The key in the session's setting ``spark.waterledger.pseudonymKey`` or the
    variable ``PSEUDONYM_KEY``.  Without either a new random key, which links values
    within one run only."""
    return spark.conf.get("spark.waterledger.pseudonymKey", None) or os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16)


def pseudonymous_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All ``documents`` with pseudonyms for personal values."""
    return pseudonymised(spark.read.parquet(table_path(folder, "documents")), key or secret_key(spark))
