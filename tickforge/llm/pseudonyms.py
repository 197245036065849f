"""Format-preserving pseudonyms for personal data, in DataFrame functions only.

Card, phone and social security numbers, IPv4 addresses, dates and the local
part of e-mail addresses are found, validated and replaced by values of the same
format. The replacement is a keyed permutation (a Feistel network over the
value's characters), so an equal value gets an equal pseudonym in every document,
whatever separators it is written with, and different values never collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.sources.tables import read_table

ROUNDS = 8                  # even, so that both halves end up where they began
WALK = 64                   # permutations tried until the result is valid again; each try succeeds in over a quarter of the cases
FIRST_DAY, DAYS = "1900-01-01", 73_049      # dates from 1900 to 2099

EMAIL = r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+"
SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d/.])\d{2}([/.])\d{2}\1\d{4}(?![\d/])"
IPV4 = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
PHONE = r"(?<!\d)\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)|(?<![\d(-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
ABROAD = r"(?<![\w+])\+[1-9](?:[ .()-]{0,2}\d){7,14}(?![./-]?\d)"
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
CARD = r"(?<![\d-])\d(?:[ -]?\d){12,18}(?!-?\d)"
PERSONAL = "|".join((EMAIL, SSN, DATE, IPV4, PHONE, ABROAD, CARD))


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _shift(half: Column, pad: Column) -> Column:
    """Move each digit and letter on within its kind by an amount taken from a hex string."""

    def moved(c: Column, i: Column) -> Column:
        by = F.conv(F.substring(pad, 1 + 2 * F.pmod(i, F.lit(32)), F.lit(2)), 16, 10).cast("int")
        within = lambda first, size: F.char(F.lit(ord(first)) + F.pmod(F.ascii(c) - ord(first) + by, F.lit(size)))
        return (
            F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", 26))
            .when(c.between("A", "Z"), within("A", 26)).otherwise(c)
        )

    return F.array_join(F.transform(F.filter(F.split(half, ""), lambda c: c != ""), moved), "")


def permute(value: Column, key: str) -> Column:
    """Keyed permutation of strings that keeps their length and the kind of each character."""
    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), middle).alias("x"), F.substring(value, middle + 1, F.length(value)).alias("y"))
    pad = lambda s, i: F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), s["y"]), 256)
    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, i: F.struct(s["y"].alias("x"), _let(pad(s, i), lambda p: _shift(s["x"], p)).alias("y")))
    return _let(mixed, lambda m: F.concat(m["x"], m["y"]))


def _walk(value: Column, key: str, valid) -> Column:
    """Permute a valid value until the result is valid too, which keeps the mapping one to one."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), permute(value, key), lambda v, _: F.when(valid(v), v).otherwise(permute(v, key)))


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of digits that stand before a check digit."""
    backwards = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    doubled = F.transform(backwards, lambda c, i: F.when(i % 2 == 0, F.lit(2) * c.cast("int")).otherwise(c.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda t, d: t + F.when(d > 9, d - 9).otherwise(d))


def _check_digit(digits: Column) -> Column:
    return F.pmod(-_luhn_sum(digits), F.lit(10)).cast("string")


def _refill(shape: Column, digits: Column) -> Column:
    """Put new digits into the places of the old ones."""
    places = F.filter(F.split(shape, ""), lambda c: c != "")
    nth = lambda i: F.length(F.regexp_replace(F.substring(shape, F.lit(1), i + 1), r"\D", ""))
    fill = lambda new: F.transform(places, lambda c, i: F.when(c.between("0", "9"), F.substring(new, nth(i), F.lit(1))).otherwise(c))
    return F.array_join(_let(digits, fill), "")


def _date(found: Column, key: str) -> Column:
    """Dates are day/month/year, or month/day/year where only that is a date.

    Days after the 12th stay such, so that a pseudonym is read in the same order
    and a day has one pseudonym in all formats.
    """
    iso = found.contains("-")
    mark = F.substring(found, 3, 1)
    first = F.lit(FIRST_DAY).cast("date")
    since = lambda text: F.date_diff(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"), first)
    part = lambda text, at, size: F.substring(text, at, size)
    day_first = since(F.when(iso, found).otherwise(F.concat_ws("-", part(found, 7, 4), part(found, 4, 2), part(found, 1, 2))))
    month_first = since(F.when(~iso, F.concat_ws("-", part(found, 7, 4), part(found, 1, 2), part(found, 4, 2))))
    late = lambda day: F.dayofmonth(F.date_add(first, day)) > 12

    def shown(day: Column) -> Column:
        moved = _walk(F.lpad(day.cast("string"), 5, "0"), key, lambda v: (v.cast("int") < DAYS) & (late(v.cast("int")) == late(day))).cast("int")
        written = lambda new: (
            F.when(iso, new).when(day_first.isNull(), F.concat(part(new, 6, 2), mark, part(new, 9, 2), mark, part(new, 1, 4)))
            .otherwise(F.concat(part(new, 9, 2), mark, part(new, 6, 2), mark, part(new, 1, 4)))
        )
        return F.when(day.between(0, DAYS - 1), _let(F.date_add(first, moved).cast("string"), written)).otherwise(found)

    return _let(F.coalesce(day_first, month_first), shown)


def _address(found: Column, key: str) -> Column:
    parts = F.split(found, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda t, p: t * 256 + p.cast("long"))
    moved = _walk(F.lpad(number.cast("string"), 10, "0"), key, lambda v: v.cast("long") < 1 << 32).cast("long")
    shown = _let(moved, lambda new: F.concat_ws(".", *[F.shiftright(new, 8 * k).bitwiseAND(F.lit(255)).cast("string") for k in (3, 2, 1, 0)]))
    return F.when(F.forall(parts, lambda p: p.cast("int") < 256), shown).otherwise(found)


def _card(found: Column, key: str) -> Column:
    """The card number at the beginning of a run of digits; what follows it, such as an expiry date, stays.

    It is the longest beginning that ends with a group of digits, has 13 digits or more,
    and fits its check digit.
    """
    digits = lambda part: F.regexp_replace(part, r"\D", "")
    sound = lambda number: (F.length(number) >= 13) & (F.right(number, F.lit(1)) == _check_digit(F.substring(number, F.lit(1), F.length(number) - 1)))
    ends = F.filter(F.sequence(F.lit(13), F.length(found)), lambda at: F.substring(found, at + 1, F.lit(1)).isin("", " ", "-") & _let(digits(F.substring(found, F.lit(1), at)), sound))

    def replaced(part: Column) -> Column:
        number = digits(part)
        new = F.concat(F.substring(number, 1, 1), permute(F.substring(number, F.lit(2), F.length(number) - 2), key))
        return _refill(part, _let(new, lambda body: F.concat(body, _check_digit(body))))

    rest = lambda at: F.substring(found, at + 1, F.length(found))
    return _let(F.array_max(ends), lambda at: F.when(at.isNull(), found).otherwise(F.concat(_let(F.substring(found, F.lit(1), at), replaced), rest(at))))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of PERSONAL; a match that is not valid stays as it is."""
    digits = F.regexp_replace(found, r"\D", "")
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    email = F.concat(permute(F.substring_index(found, "@", 1), key), F.lit("@"), F.substring_index(found, "@", -1))
    real_ssn = lambda v: v.rlike("^(?!000|666|9)...(?!00)..(?!0000)")
    national = F.right(digits, F.lit(10))
    dialled = lambda v: v.rlike("^[2-9]..[2-9]")
    # Numbers that can't be dialled identify people all the same; they stay such.
    phone = F.concat(F.when(F.length(digits) == 11, "1").otherwise(""), _walk(national, key, lambda v: dialled(v) == dialled(national)))
    country = F.regexp_extract(digits, COUNTRY, 0)
    abroad = F.concat(country, permute(F.substring(digits, F.length(country) + 1, F.length(digits)), key))
    return (
        F.when(found.contains("@"), email)
        .when(whole(SSN), F.when(real_ssn(digits), _refill(found, _walk(digits, key, real_ssn))).otherwise(found))
        .when(whole(DATE), _date(found, key))
        .when(whole(IPV4), _address(found, key))
        .when(whole(PHONE), _refill(found, phone))
        .when(whole(ABROAD), _refill(found, abroad))
        .otherwise(_card(found, key))
    )


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace the personal data in ``text`` by pseudonyms under a secret ``key``.

    All rows and columns stay; ``replaced`` (int), the number of values replaced,
    is added or overwritten. Numbers that fail their check digit, impossible
    dates and addresses, and everything else in the text stay as they are. Null
    texts stay null with 0 replaced.
    """
    column = F.col(text)
    maybe = F.coalesce(column.rlike(r"@|\d[\d ./()-]{5}"), F.lit(False))
    found = docs.withColumn("__found", F.when(maybe, F.regexp_extract_all(column, F.lit(PERSONAL), F.lit(0))))
    some = F.coalesce(F.size("__found") > 0, F.lit(False))
    named = found.withColumn("__new", F.when(some, F.transform("__found", lambda m: pseudonym(m, key))))
    gaps = F.split(column, PERSONAL, -1)
    filled = F.array_join(F.zip_with(gaps, F.col("__new"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("__found", "__new", lambda a, b: a != b), lambda c: c))
    result = named.withColumn("replaced", F.when(some, changed).otherwise(0)).withColumn(text, F.when(some, filled).otherwise(column))
    return result.drop("__found", "__new")


def document_pseudonyms(spark: SparkSession, base: str, key: str = "set a secret of your own") -> DataFrame:
    """The documents table with personal data replaced: (doc_id, text, replaced)."""
    return replace_personal_data(read_table(spark, base, "documents").select("doc_id", "text"), key)
