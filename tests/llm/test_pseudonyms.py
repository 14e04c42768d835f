"""Pseudonyms keep formats and stay linked.  All personal values are made up."""

import datetime
import ipaddress
import re

from pyspark.sql import functions as F

from waterledger.llm.pseudonyms import DAYS, _feistel, pseudonymised

SCHEMA = "doc_id long, text string, n_replaced string"


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(digits)) % 10 == 0


def replaced(spark, texts, key="k"):
    rows = pseudonymised(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA), key).collect()
    return [(r.text, r.n_replaced) for r in sorted(rows, key=lambda r: r.doc_id)]


VALUES = {  # value: pattern of its pseudonym
    "4539 1488 0343 6467": r"4539 14\d\d \d{4} \d{4}", "4539148803436467": r"453914\d{10}", "+1 (415) 555-2671": r"\+1 \(415\) \d{3}-\d{4}",
    "123-45-6789": r"123-\d\d-\d{4}", "69.113.115.146": r"[\d.]+", "1984-02-29": r"\d{4}-\d\d-\d\d",
    "29.02.1984": r"\d\d\.\d\d\.\d{4}", "02/29/1984": r"\d\d/\d\d/\d{4}", "jo.doe7@mail.example.com": r"[a-z]{2}\.[a-z]{3}\d@mail\.example\.com",
    "415-555-2671": r"415-\d{3}-\d{4}",
}


def test_formats_and_checks(spark):
    got = replaced(spark, list(VALUES))
    for (value, pattern), (other, count) in zip(VALUES.items(), got):
        assert other != value and count == 1 and re.fullmatch(pattern, other), (value, other)
    assert luhn(got[0][0]) and luhn(got[1][0]) and got[0][0].replace(" ", "") == got[1][0]
    ipaddress.ip_address(got[4][0])
    iso = datetime.date.fromisoformat(got[5][0])
    assert iso.strftime("%d.%m.%Y") == got[6][0] and iso.strftime("%m/%d/%Y") == got[7][0] and 1930 <= iso.year < 2030


def test_texts_keep_all_else(spark):
    value, other = "69.113.115.146", replaced(spark, ["69.113.115.146"])[0][0]
    texts = [f"{value}", f" a {value}, b\n{value}.", "x" * 500_000 + f" {value} ", None, "", "no values 12 3.4.5 2020",
             "4539148803436468 300.1.1.1 2023-02-30 1812-13-01"]
    assert replaced(spark, texts) == [(t and t.replace(value, other), t.count(value) if t else 0) for t in texts]
    assert replaced(spark, [value], "another key")[0][0] != other
    assert replaced(spark, []) == []


def test_each_day_has_its_own_pseudonym(spark):
    a, b = F.floor(F.col("id") / DAYS[1]), F.pmod("id", F.lit(DAYS[1]))
    pair = _feistel(a, b, F.lit(DAYS[0]), F.lit(DAYS[1]), "k", "date")
    rows = spark.range(DAYS[0] * DAYS[1]).select(pair.alias("p")).select("p.a", "p.b").distinct()
    assert rows.count() == DAYS[0] * DAYS[1]


def test_numbers_beside_others(spark):
    card, phone = "4111 1111 1111 1111", "555-123-4567"
    new_card, new_phone = (text for text, _ in replaced(spark, [card, phone]))
    texts = [f"{card} 12/26", f"{card} 123", f"{phone} 100", f"1000 {card}", f"100 {phone} {card} 99", "1000 2000 3000 4001 5"]
    expected = [text.replace(card, new_card).replace(phone, new_phone) for text in texts]
    assert replaced(spark, texts) == list(zip(expected, [1, 1, 1, 1, 2, 0]))


def test_dates_of_all_years_and_day_first(spark):
    texts = ["31/12/1985", "1925-03-04", "2031-05-06", "1812-01-01", "0001-01-01", "9999-12-31", "9950-06-01", "29.02.1600"]
    got = replaced(spark, texts)
    assert all(other != text and count == 1 and len(other) == 10 for text, (other, count) in zip(texts, got))
    assert datetime.datetime.strptime(got[0][0], "%d/%m/%Y").year in range(1930, 2030)
    assert datetime.date.fromisoformat(got[1][0]).year in range(1829, 1930)
    assert all(datetime.date.fromisoformat(other) for other, _ in got[1:7])


def test_cards_in_long_runs_of_numbers(spark):
    """A thousand cards in a row, after numbers that move them to every place."""
    cards = ["4111 1111 1111 1111", "5500 0055 5555 5559", "378282246310005"]
    others = dict(zip(cards, (text for text, _ in replaced(spark, cards))))
    texts = [" ".join(["12"] * shift + [cards[k % 3] for k in range(1000)]) for shift in range(5)] + [" ".join(map(str, range(20_000)))]
    for text, (other, count) in zip(texts[:5], replaced(spark, texts)):
        assert count >= 1000 and not any(card in other for card in cards)
        assert sum(other.count(card) for card in others.values()) >= 900  # the others begin within a longer number


def test_email_names_stay_apart(spark):
    names = [a + b for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmnopqrst"]
    got = [text for text, _ in replaced(spark, [f"{name}@x.org" for name in names])]
    assert len(set(got)) == 400 and all(re.fullmatch(r"[a-z]{2}@x\.org", text) for text in got)
    long = [f"{'n' * 80}{k}@x.org" for k in range(10)]
    assert len({text for text, _ in replaced(spark, long)}) == 10


def test_accounts_and_foreign_numbers(spark):
    values = {"DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d", "GB82WEST12345698765432": r"GB\d\d[A-Z]{4}\d{14}",
              "01 23 45 67 89": r"01 2\d \d\d \d\d \d\d", "+49 30 1234567": r"\+49 30 \d{7}",
              "2001:db8:0:0:8:800:200c:417a": r"[0-9a-f:]{28}", "2001:db8::8a2e:7334": r"[0-9a-f:]{19}"}
    for (value, pattern), (other, count) in zip(values.items(), replaced(spark, list(values))):
        assert other != value and count == 1 and re.fullmatch(pattern, other), (value, other)
        if value[0] in "DG":
            turned = other.replace(" ", "")[4:] + other[:4]
            assert int("".join(str(int(c, 36)) for c in turned)) % 97 == 1
        if ":" in value:
            ipaddress.ip_address(other)
    assert replaced(spark, ["DE89 3704 0044 0532 0130 01", "12:30:45", "a::b"])[1:] == [("12:30:45", 0), ("a::b", 0)]
