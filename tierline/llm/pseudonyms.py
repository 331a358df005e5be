"""Format-preserving pseudonyms for personal numbers and dates.

A valid card number, phone number, social security number, IPv4 address or
date is one of a known count of values of its format.  A keyed Feistel network
permutes that range, so the pseudonym is again a valid value of the same
format, no two values share one, and the same value has the same pseudonym in
every document.  E-mail addresses, which have no such range, get a keyed name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
CARD = r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-])"
#: How cards are usually written, whatever digits stand around them: 4-4-4-4, 4-6-5, 4-6-4 or without separators.
CARD_SHAPES = (
    r"(?<![\w.+-])(?=((?:[3-6]\d|2[2-7])\d\d(?:([ -])\d{4}\2\d{4}\2\d{4}|([ -])\d{6}\3\d{4,5}|\d{9,15}))"
    r"(?!\w|-(?!\d{2,4}(?!\w))))"
)
PHONE = r"(?<![\w-])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
SSN = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
IPV4 = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|\.\d)"
DATE = r"(?<![\w-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w-])"
EMAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
PATTERNS = {"card": CARD, "phone": PHONE, "ssn": SSN, "ipv4": IPV4, "date": DATE, "email": EMAIL}
#: Dates from 1900 to 2099 are 17 times 4,297 days.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)


def permuted(a: Column, b: Column, of_a: Column, of_b: Column, key: str, kind: str) -> Column:
    """The pair ``a`` < ``of_a``, ``b`` < ``of_b``, moved among all such pairs by a keyed permutation."""

    def turn(s: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i, s["b"]), 256)
        moved = s["a"] + F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), s["of_a"])
        return F.struct(s["b"].alias("a"), F.pmod(moved, s["of_a"]).alias("b"), s["of_b"].alias("of_a"), s["of_a"].alias("of_b"))

    start = F.struct(*[c.cast("long").alias(n) for n, c in (("a", a), ("b", b), ("of_a", of_a), ("of_b", of_b))])
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)  # an even count ends with the sides in place


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _number(digits: Column, start: int | Column, length: int | Column) -> Column:
    as_column = lambda x: F.lit(x) if isinstance(x, int) else x
    return F.substr(digits, as_column(start), as_column(length)).cast("long")


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits`` in order and everything else in place."""

    def put(s: Column, i: Column) -> Column:
        own = F.substr(value, i, F.lit(1))
        is_digit = own.rlike(r"\d")
        return F.struct(
            F.concat(s["text"], F.when(is_digit, F.substr(digits, s["next"], F.lit(1))).otherwise(own)).alias("text"),
            (s["next"] + is_digit.cast("int")).alias("next"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, put, lambda s: s["text"])


def _luhn(digits: Column) -> Column:
    """Sum of the digits of a card number, every second one from the right doubled; valid if it ends in 0."""

    def add(total: Column, i: Column) -> Column:
        digit = _number(digits, F.length(digits) - i + 1, 1)
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0).cast("long"), add)


def _is_card(value: Column) -> Column:
    return F.pmod(_luhn(_digits(value)), F.lit(10)) == 0


def _valid_cards(text: Column) -> Column:
    """The valid card numbers of a text as they are written, usual groupings first.

    A number in a usual grouping is found between other digits, such as an
    expiry date or a security code; any other run of digits counts as a whole.
    """
    runs = F.concat(F.regexp_extract_all(text, F.lit(CARD_SHAPES), F.lit(1)), F.regexp_extract_all(text, F.lit(CARD), F.lit(0)))
    return F.when(text.rlike(r"\d(?:[ -]?\d){12}"), F.filter(F.array_distinct(runs), _is_card))


def _card(value: Column, key: str) -> Column:
    """First digit, length and separators stay, and the last digit makes the number valid."""
    digits = _digits(value)
    inner = F.length(digits) - 2
    left = F.floor(inner / 2).cast("int")
    right = inner - left
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")
    moved = permuted(_number(digits, 2, left), _number(digits, left + 2, right), power(left), power(right), key, "card")
    body = F.concat(F.substring(digits, 1, 1), F.lpad(moved["a"].cast("string"), left, F.lit("0")), F.lpad(moved["b"].cast("string"), right, F.lit("0")))
    return F.transform(
        F.array(body), lambda b: _refilled(value, F.concat(b, F.pmod(-_luhn(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    )[0]


def _phone(value: Column, key: str) -> Column:
    """Any ten digits; a country code stays."""
    digits = _digits(value)
    own = F.substr(digits, F.length(digits) - 9, F.lit(10))
    moved = permuted(_number(own, 1, 3), _number(own, 4, 7), F.lit(1000), F.lit(10_000_000), key, "phone")
    new = F.format_string("%03d%07d", moved["a"], moved["b"])
    return _refilled(value, F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10), new))


def _ssn(value: Column, key: str) -> Column:
    """Area 001 to 899 without 666, group 01 to 99, serial 0001 to 9999."""
    digits = _digits(value)
    area = _number(digits, 1, 3)
    a = area - F.when(area > 666, 2).otherwise(1)
    moved = permuted(a, (_number(digits, 4, 2) - 1) * 9999 + _number(digits, 6, 4) - 1, F.lit(898), F.lit(99 * 9999), key, "ssn")
    serial = F.pmod(moved["b"], F.lit(9999))
    return F.format_string(
        "%03d-%02d-%04d", moved["a"] + F.when(moved["a"] > 664, 2).otherwise(1), ((moved["b"] - serial) / 9999).cast("long") + 1, serial + 1
    )


def _ipv4(value: Column, key: str) -> Column:
    octet = lambda i: F.split_part(value, F.lit("."), F.lit(i)).cast("long")
    size = F.lit(1 << 16)
    moved = permuted(octet(1) * 256 + octet(2), octet(3) * 256 + octet(4), size, size, key, "ipv4")
    high, low = (lambda x: F.shiftright(x, 8)), (lambda x: F.pmod(x, F.lit(256)))
    return F.format_string("%d.%d.%d.%d", high(moved["a"]), low(moved["a"]), high(moved["b"]), low(moved["b"]))


def _date(value: Column, key: str) -> Column:
    day = F.date_diff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    moved = permuted(F.floor(day / DAYS[1]), F.pmod(day, F.lit(DAYS[1])), F.lit(DAYS[0]), F.lit(DAYS[1]), key, "date")
    return F.date_add(F.lit(FIRST_DAY).cast("date"), (moved["a"] * DAYS[1] + moved["b"]).cast("int")).cast("string")


def _email(value: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256), 1, 16), F.lit("@example.invalid"))


def pseudonym(value: Column, key: str) -> Column:
    """Struct of the kind of a value and its pseudonym; both are null if the value isn't valid."""
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    made = lambda kind, new: F.struct(F.lit(kind).alias("kind"), new.alias("value"))
    return (
        F.when(is_a("email"), made("email", _email(value, key)))
        .when(is_a("ipv4"), made("ipv4", _ipv4(value, key)))
        .when(is_a("date") & F.try_to_date(value, "yyyy-MM-dd").isNotNull(), made("date", _date(value, key)))
        .when(is_a("ssn"), made("ssn", _ssn(value, key)))
        .when(is_a("phone"), made("phone", _phone(value, key)))
        .when(is_a("card") & _is_card(value), made("card", _card(value, key)))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal numbers, dates and e-mail addresses in every document.

    Returns doc_id, text, and replaced, an array of the kind and pseudonym of
    each value in order.  Values that fail their format's check (a card number
    with a wrong last digit, 30 February) stay as they are.  A null text stays
    null and an empty one empty, with an empty array.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    others = "|".join(PATTERNS[k] for k in ("email", "date", "ipv4", "ssn", "phone"))
    cards = F.concat(F.lit(others + r"|(?<![\w.+-])(?:"), F.array_join("cards", "|"), F.lit(r")(?!\w)"))
    pattern = F.when(F.size("cards") > 0, cards).otherwise(F.lit(others))
    found = F.transform(F.regexp_extract_all("text", "pattern", F.lit(0)), lambda v: F.struct(v.alias("was"), pseudonym(v, key).alias("new")))
    cut = (
        docs.select("doc_id", "text", _valid_cards(F.col("text")).alias("cards"))
        .select("doc_id", "text", pattern.alias("pattern"))
        .select("doc_id", "text", "pattern", F.when(F.col("text").rlike(r"\d[ .)-]*\d|@"), found).alias("found"))
    )
    filled = F.zip_with(
        F.split("text", F.col("pattern")), "found", lambda between, v: F.concat(between, F.coalesce(v["new"]["value"], v["was"], F.lit("")))
    )
    replaced = F.filter(F.transform("found", lambda v: v["new"]), lambda v: v.isNotNull())
    return cut.select(
        "doc_id",
        F.when(F.size("found") > 0, F.array_join(filled, "")).otherwise(F.col("text")).alias("text"),
        F.coalesce(replaced, F.array().cast("array<struct<kind: string, value: string>>")).alias("replaced"),
    )
