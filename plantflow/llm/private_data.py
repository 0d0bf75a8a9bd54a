"""Format-preserving pseudonyms for personal data, in Spark expressions only.

Card and account numbers, phone numbers, network addresses and dates are
permuted within their format by a keyed Feistel network, so an equal value has
the same pseudonym in every document.  Names in e-mail addresses and hexadecimal
secrets become keyed digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantflow.sources.tables import read_table

ROUNDS = 8
# What each kind of value looks like; a match is checked again before it is changed.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,64}(?![0-9A-Za-z])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "date": r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![/-]?\d)",
    "phone": r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}(?!\d)",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
}
# A run of digit groups that may hold numbers with a check digit; it ends before a value of another kind.
PATTERNS["number"] = (r"(?<!\d)(?:\d{13,19}(?!\d)|\d(?:(?![ -](?:%s))[ -]?\d){12,}+)"
                      % "|".join(PATTERNS[kind] for kind in ("address", "date", "identity")))
# How cards are written, likeliest first.
CARD_FORMS = (r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}", r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}")
DATE_FORMATS = {"-": "yyyy-MM-dd", "/": "dd/MM/yyyy", ".": "dd.MM.yyyy"}
FIRST_YEAR, YEARS = 1900, 200


def _number(digest: Column) -> Column:
    """The first 60 bits of a hexadecimal digest."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: Column) -> Column:
    """Permute the pairs of ``left`` (below ``left_size``) and ``right`` (below
    ``right_size``): in turn, each half moves by a keyed digest of the other."""
    def turn(state: Column, step: Column) -> Column:
        even = step % 2 == 0
        fixed = F.when(even, state["right"]).otherwise(state["left"])
        move = _number(F.sha2(F.concat_ws("|", key, left_size, right_size, step, fixed), 256))
        return F.struct(F.when(even, F.pmod(state["left"] + move, left_size)).otherwise(state["left"]).alias("left"),
                        F.when(even, state["right"]).otherwise(F.pmod(state["right"] + move, right_size)).alias("right"))
    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _let(value: Column, body) -> Column:
    """Compute ``value`` once for the several places where ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), (digits + 1).cast("int"), F.lit("0")).cast("long")


def _permuted_digits(digits: Column, key: Column) -> Column:
    """A string of 2 to 36 digits, permuted among the strings of its length."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    moved = _feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), _power(half), _power(size - half), key)
    return _let(moved, lambda m: F.concat(F.lpad(m["left"].cast("string"), half, F.lit("0")),
                                          F.lpad(m["right"].cast("string"), size - half, F.lit("0"))))


def _check_sum(digits: Column) -> Column:
    """Luhn sum of the digits before a check digit."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(place % 2 == 0, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _permuted_number(digits: Column, key: Column) -> Column:
    """Permute all digits but the last, and move the last so that the number has
    a valid check digit exactly if it had one before."""
    body, last = F.substr(digits, F.lit(1), F.length(digits) - 1), F.substr(digits, F.lit(-1), F.lit(1)).cast("int")
    return _let(_permuted_digits(body, key), lambda new: F.concat(
        new, F.pmod(last + _check_sum(body) - _check_sum(new), F.lit(10)).cast("string")))


def _checked_numbers(value: Column) -> Column:
    """The numbers with a valid check digit in a run of digit groups: those in a
    card's form, or else the whole run."""
    def valid(number: Column) -> Column:
        digits = F.regexp_replace(number, r"\D", "")
        total = _check_sum(F.substr(digits, F.lit(1), F.length(digits) - 1)) + F.substr(digits, F.lit(-1), F.lit(1)).cast("int")
        return F.length(digits).between(13, 19) & (total % 10 == 0)

    def take(state: Column, number: Column) -> Column:
        # Numbers that overlap one taken before are no longer in the rest.
        free = state["rest"].contains(number)
        return F.struct(F.when(free, F.replace(state["rest"], number, F.lit("#"))).otherwise(state["rest"]).alias("rest"),
                        F.when(free, F.concat(state["numbers"], F.array(number))).otherwise(state["numbers"]).alias("numbers"))

    written = [F.regexp_extract_all(value, F.lit(rf"(?<!\d)(?=({form})(?!\d))"), F.lit(1)) for form in CARD_FORMS]
    start = F.struct(value.alias("rest"), F.expr("CAST(array() AS array<string>)").alias("numbers"))
    return F.aggregate(F.filter(F.concat(*written, F.array(value)), valid), start, take)["numbers"]


def _filled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in order by ``digits``."""
    def character(place: Column) -> Column:
        before = F.regexp_replace(F.substr(form, F.lit(1), place), r"\D", "")
        old = F.substr(form, place, F.lit(1))
        return F.when(old.rlike(r"\d"), F.substr(digits, F.length(before), F.lit(1))).otherwise(old)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), character), "")


def _address(value: Column, key: Column) -> Column:
    part = F.split(value, r"\.")
    byte = [part[i].cast("int") for i in range(4)]
    moved = _feistel(byte[0] * 256 + byte[1], byte[2] * 256 + byte[3], F.lit(65536), F.lit(65536), key)
    return F.when(F.greatest(*byte) > 255, value).otherwise(_let(moved, lambda m: F.concat_ws(
        ".", F.floor(m["left"] / 256), m["left"] % 256, F.floor(m["right"] / 256), m["right"] % 256)))


def _date(value: Column, key: Column) -> Column:
    """Permute the dates of 1900 to 2099 by year and day of the year; the last
    day of a leap year, which other years lack, goes to another leap year."""
    result = value
    for mark, form in DATE_FORMATS.items():
        day = F.try_to_timestamp(value, F.lit(form)).cast("date")
        year, place = F.year(day) - FIRST_YEAR, F.dayofyear(day) - 1
        usual = _feistel(year, place, F.lit(YEARS), F.lit(365), key)
        leap = F.pmod(year / 4 - 1 + _number(F.sha2(key, 256)), F.lit(49)).cast("int") * 4 + 4
        new = F.when(place < 365, _let(usual, lambda m: F.date_add(
            F.make_date(m["left"].cast("int") + FIRST_YEAR, F.lit(1), F.lit(1)), m["right"].cast("int")))).otherwise(
            F.make_date(leap + FIRST_YEAR, F.lit(12), F.lit(31)))
        result = F.when(value.contains(mark) & year.between(0, YEARS - 1), F.date_format(new, form)).otherwise(result)
    return result


def _pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one matched value; a value that fails its check stays."""
    secret = {kind: F.lit(f"{key}|{kind}") for kind in PATTERNS}
    digits = F.regexp_replace(value, r"\D", "")
    name = F.substring_index(value, "@", 1)
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ (-])", 0)
    local = F.substr(value, F.length(country) + 1)

    def digest(kind: str, text: Column) -> Column:
        return F.sha2(F.concat_ws("|", secret[kind], text), 256)

    choices = {
        "email": F.concat(F.lit("u"), F.substring(digest("email", F.lower(name)), 1, 12), F.lit("@"),
                          F.substring_index(value, "@", -1)),
        "secret": F.substr(digest("secret", value), F.lit(1), F.length(value)),
        "address": _address(value, secret["address"]),
        "date": _date(value, secret["date"]),
        "phone": F.concat(country, _filled(local, _permuted_digits(F.regexp_replace(local, r"\D", ""), secret["phone"]))),
        "identity": _filled(value, _permuted_digits(digits, secret["identity"])),
        "number": F.aggregate(_checked_numbers(value), value, lambda text, number: F.replace(text, number, _filled(
            number, _permuted_number(F.regexp_replace(number, r"\D", ""), secret["number"])))),
    }
    result = value
    for kind, pattern in reversed(PATTERNS.items()):
        result = F.when(value.rlike(f"^(?:{pattern})$"), choices[kind]).otherwise(result)
    return result


def _count(value: Column) -> Column:
    """Values in one match: a run of digit groups can hold none or several numbers."""
    others = "|".join(pattern for kind, pattern in PATTERNS.items() if kind != "number")
    return F.when(value.rlike(f"^(?:{others})$"), 1).otherwise(F.size(_checked_numbers(value)))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in ``text`` by pseudonyms under the secret ``key``.

    Returns the columns of ``docs`` with the new ``text`` and ``n_private``, the
    number of values found, in place of a column of that name.  Equal values
    have equal pseudonyms in all documents and runs with one key.  Network
    addresses above 255 and impossible dates stay, and so do long numbers
    without a valid check digit, which are not counted.  Null texts stay null.
    """
    pattern = F.lit("|".join(PATTERNS.values()))
    text = F.col("text").cast("string")
    kept = [c for c in docs.columns if c.lower() != "n_private"]
    found = docs.select(F.struct(*kept).alias("record"), text.alias("text"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))
    between = F.split("text", "|".join(PATTERNS.values()), -1)
    spliced = F.concat(F.array_join(F.zip_with(
        F.slice(between, F.lit(1), F.size("found")), F.transform("found", lambda v: _pseudonym(v, key)),
        lambda plain, changed: F.concat(plain, changed)), ""),
        F.element_at(between, -1))
    new = F.when(F.size("found") > 0, spliced).otherwise(F.col("text"))
    return found.select(*(new.alias(c) if c.lower() == "text" else F.col("record")[c].alias(c) for c in kept),
                        F.coalesce(F.aggregate("found", F.lit(0), lambda n, v: n + _count(v)), F.lit(0)).alias("n_private"))


def private_documents(spark: SparkSession, root: str, key: str) -> DataFrame:
    """Every row of ``documents`` with its personal data replaced under the secret ``key``."""
    return pseudonymised(read_table(spark, root, "documents").select("doc_id", "text"), key)
