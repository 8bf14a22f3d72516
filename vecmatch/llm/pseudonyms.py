"""Personal data in texts replaced by pseudonyms of the same format.

Card, account, phone and social security numbers, IP addresses and dates are validated and then
permuted, under a key, among all values of their format: a Feistel network maps each value to exactly
one other, so equal values stay equal across documents and different ones stay different. E-mail
and IPv6 addresses and long hexadecimal keys, which have no fixed set of values, get keyed digests of the same
form. All of it is Spark's own functions; no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

# Possessive repeats read runs of any length once.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++(?<=\p{L}\p{L})"
SECRET = r"(?<![\p{L}\p{N}])(?=\d*[a-fA-F])[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])"
ADDRESS = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"
_HEX = "[0-9a-fA-F]{1,4}"
LONG_ADDRESS = (
    rf"(?<![\p{{L}}\p{{N}}:.])(?=[0-9a-fA-F:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}}|(?:{_HEX}:){{1,7}}:|:(?::{_HEX}){{1,7}})(?![\p{{L}}\p{{N}}:])"
)
ACCOUNT = r"(?<![\p{L}\p{N}])[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![\p{L}\p{N}])"
DATE = r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![/-]?\d)"
CARD = r"(?<![\d-])(?:\d{13,19}+|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!-?\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d)"
# Numbers under +1 have ten more digits; what follows them is not theirs.
PHONE = r"(?:\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|\+\d{1,3}[ .-]?(?:\(\d{1,5}\)|\d{1,5})(?:[ .-]?\d{2,4}){2,3}|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}|(?<![\d-])\d{3}-\d{3}-\d{4})(?!\.?\d)"

_ROUNDS = 8
# 120 years from 1 January 1920: 43,830 days = 90 * 487.
_FIRST_YEAR, _YEARS, _DAYS_HIGH, _DAYS_LOW = 1920, 120, 90, 487
_FIRST_DAY = f"{_FIRST_YEAR}-01-01"
# Days that can only be read month first, but for 29 February: 221 in every year.
_MONTH_FIRST = [
    f"{m:02d}/{d:02d}" for m, last in enumerate((31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31), 1) for d in range(13, last + 1)
]


def _number(key: str, kind: str, *parts: Column) -> Column:
    """A keyed pseudo-random number below 2**60."""
    text = F.concat_ws("|", F.lit(key), F.lit(kind), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def feistel(high: Column, low: Column, highs: Column, lows: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs below (``highs``, ``lows``): struct ``high, low``.

    Each round adds to one half a number made from the other, which the reverse round can take off.
    """

    def turn(pair: Column, i: Column) -> Column:
        h, l = pair["high"], pair["low"]
        return F.when(i % 2 == 0, F.struct(((h + _number(key, kind, i, l)) % highs).alias("high"), l.alias("low"))).otherwise(
            F.struct(h.alias("high"), ((l + _number(key, kind, i, h)) % lows).alias("low"))
        )

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, turn)


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 20)."""
    cut = (F.length(digits) / 2).cast("int")
    rest = F.length(digits) - cut

    def values(n: Column) -> Column:
        return F.rpad(F.lit("1"), n + 1, "0").cast("long")

    pair = feistel(F.substring(digits, F.lit(1), cut), F.substring(digits, cut + 1, rest), values(cut), values(rest), key, kind)
    halves = F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["high"].cast("string"), cut, "0"), F.lpad(p["low"].cast("string"), rest, "0")))
    return halves[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _with_digits(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""

    def step(state: Column, char: Column) -> Column:
        number = char.rlike(r"^\d$")
        put = F.when(number, F.substring(digits, state["used"] + 1, F.lit(1))).otherwise(char)
        return F.struct(F.concat(state["text"], put).alias("text"), (state["used"] + number.cast("int")).alias("used"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return F.aggregate(F.split(shape, ""), start, step, lambda state: state["text"])


def _check_digit(payload: Column) -> Column:
    """The digit that makes ``payload`` pass the Luhn test."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(payload, F.length(payload) + 1 - i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), add)
    return F.pmod(-total, F.lit(10)).cast("string")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new = F.array(_permuted_digits(payload, key, "card"))
    whole = F.transform(new, lambda p: _with_digits(value, F.concat(p, _check_digit(p))))[0]
    return F.when(F.endswith(digits, _check_digit(payload)), whole).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The country code stays."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _with_digits(rest, _permuted_digits(_digits(rest), key, "phone")))


def _address(value: Column, key: str) -> Column:
    part = F.split(value, r"\.")
    half = F.lit(1 << 16)
    pair = feistel(part[0].cast("long") * 256 + part[1].cast("long"), part[2].cast("long") * 256 + part[3].cast("long"), half, half, key, "address")
    numbers = F.transform(
        F.array(pair),
        lambda p: F.concat_ws(".", *[x.cast("string") for h in ("high", "low") for x in (F.shiftright(p[h], 8), p[h] % 256)]),
    )
    return numbers[0]


def _only(made: Column, use) -> Column:
    """``use`` of a value that is worked out once."""
    return F.transform(F.array(made), use)[0]


def _date(value: Column, key: str) -> Column:
    """Another day of the same 120 years.

    A text that is no day of the calendar stays, and so do days at either end of the calendar, such as
    9999-12-31, whose 120 years are not whole. Days with slashes that can only be read month first are
    permuted among themselves, all others read day first, so different texts stay different.
    """

    def moved(form: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(_FIRST_DAY).cast("date"))
        days = _DAYS_HIGH * _DAYS_LOW
        within = F.pmod(day, F.lit(days))
        pair = feistel((within / _DAYS_LOW).cast("long"), within % _DAYS_LOW, F.lit(_DAYS_HIGH), F.lit(_DAYS_LOW), key, "date")
        first = F.date_add(F.lit(_FIRST_DAY).cast("date"), (day - within).cast("int"))
        whole = (F.year(first) >= 1) & (F.year(F.date_add(first, days - 1)) <= 9999)
        there = _only(pair, lambda p: (p["high"] * _DAYS_LOW + p["low"]).cast("int"))
        return F.when(whole, F.date_format(F.date_add(first, there), form)).when(day.isNotNull(), value)

    year, place = F.substring(value, 7, 4).cast("long"), F.array_position(F.lit(_MONTH_FIRST), F.substring(value, 1, 5)) - 1
    within = F.pmod(year - _FIRST_YEAR, F.lit(_YEARS))
    first = year - within
    pair = feistel(within, place, F.lit(_YEARS), F.lit(len(_MONTH_FIRST)), key, "month-first date")
    days = F.lit(_MONTH_FIRST)
    there = _only(pair, lambda p: F.concat(days[p["low"].cast("int")], F.lit("/"), F.lpad((first + p["high"]).cast("string"), 4, "0")))
    leap = (within / 4 + 1 + _number(key, "leap day") % (_YEARS // 4 - 1)).cast("long") % (_YEARS // 4) * 4 + first
    month_first = F.when((place >= 0) & (first >= 1) & (first + _YEARS <= 10_000), there).when(
        F.startswith(value, F.lit("02/29/")) & (first == _FIRST_YEAR) & (year % 4 == 0), F.concat(F.lit("02/29/"), leap.cast("string"))
    )
    return F.coalesce(*[moved(form) for form in ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy")], month_first, value)


def _long_address(value: Column, key: str) -> Column:
    """An address of the range that is kept for private networks."""
    digits = F.sha2(F.concat_ws("|", F.lit(key), F.lit("long address"), F.lower(value)), 256)
    return F.concat_ws(":", F.concat(F.lit("fd"), F.substring(digits, 1, 2)), *[F.substring(digits, 3 + 4 * i, 4) for i in range(7)])


def _remainder(text: Column) -> Column:
    """Remainder by 97 of an account number's characters, with letters as 10 to 35."""

    def add(left: Column, char: Column) -> Column:
        number = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), char) - 1
        return (left * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), add)


def _account(value: Column, key: str) -> Column:
    """The country and all letters stay; the check digits are made anew."""
    plain = F.regexp_replace(value, " ", "")
    country, own = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))
    shape = F.substring(value, F.lit(5), F.length(value))
    new = _with_digits(shape, _permuted_digits(_digits(own), key, "account"))

    def whole(rest: Column) -> Column:
        check = 98 - _remainder(F.concat(F.regexp_replace(rest, " ", ""), country, F.lit("00")))
        return F.concat(country, F.lpad(check.cast("string"), 2, "0"), rest)

    valid = (_remainder(F.concat(own, F.substring(plain, 1, 4))) == 1) & (F.length(_digits(own)) >= 2)
    return F.when(valid, _only(new, whole)).otherwise(value)


def _email(value: Column, key: str) -> Column:
    return F.concat(F.lit("user"), F.lpad((_number(key, "email", F.lower(value)) % 10**12).cast("string"), 12, "0"), F.lit("@example.invalid"))


def _secret(value: Column, key: str) -> Column:
    """As many hexadecimal digits, from a digest of the value and, beyond its 64, numbered digests of that digest."""

    def digest(*parts: Column) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), F.lit("secret"), *parts), 256)

    more = F.sequence(F.lit(0), F.floor((F.length(value) - 1) / 64).cast("int"))
    digits = F.transform(
        F.array(digest(F.lower(value))),
        lambda first: F.array_join(F.transform(more, lambda i: F.when(i == 0, first).otherwise(digest(first, i.cast("string")))), ""),
    )
    return F.substring(digits[0], F.lit(1), F.length(value))


#: Pattern and pseudonym of each kind; where several match at a place, the first counts.
KINDS: tuple[tuple[str, Callable[[Column, str], Column]], ...] = (
    (EMAIL, _email),
    (SECRET, _secret),
    (ADDRESS, _address),
    (LONG_ADDRESS, _long_address),
    (ACCOUNT, _account),
    (DATE, _date),
    (CARD, _card),
    (SOCIAL, lambda value, key: _with_digits(value, _permuted_digits(_digits(value), key, "social"))),
    (PHONE, _phone),
)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; all other columns stay.

    ``count_col`` tells how many values were replaced. Under one ``key``, a value has the same
    pseudonym everywhere; without a key, this is an error. Values that fail their validation (check digit, calendar) stay as they are.
    A null text stays null, with count 0. A column that is already named ``count_col`` is replaced.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    pattern = "|".join(kind for kind, _ in KINDS)
    text = F.col(text_col)

    def pseudonym(value: Column) -> Column:
        chosen = value
        for kind, make in reversed(KINDS):
            chosen = F.when(value.rlike(f"^(?:{kind})$"), make(value, key)).otherwise(chosen)
        return chosen

    parts = docs.withColumn("_found", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    some = F.size("_found") > 0
    replaced = parts.withColumn("_new", F.when(some, F.transform("_found", pseudonym)))
    # what lies between the values, each followed by its pseudonym
    between = F.split(text, pattern, -1)
    joined = F.array_join(F.zip_with(between, F.concat("_new", F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return replaced.withColumns({text_col: F.when(some, joined).otherwise(text), count_col: F.when(some, changed).otherwise(0)}).drop("_found", "_new")
