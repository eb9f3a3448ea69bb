"""Replaces personal numbers, dates and addresses in texts with keyed pseudonyms.

Every value is permuted within its own format by a Feistel network keyed with a secret,
so equal values get equal pseudonyms in all documents and different values never meet.
All steps are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Countries by the length of their IBANs.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}


def _spaced_iban(length: int, countries: str) -> str:
    """IBANs in groups of four. Only the country tells where one ends before more capitals."""
    groups, rest = divmod(length - 4, 4)
    return rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z0-9]{{4}}){{{groups}}}" + (f" [A-Z0-9]{{{rest}}}" if rest else "")


#: Formats that are looked for, in order of preference.
PATTERNS = (
    r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+-]*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",  # e-mail addresses
    r"(?<![\w./-])(?:\d{4}-\d\d-\d\d(?=T\d\d:|(?![\w-]))|\d{4}/\d\d/\d\d(?![\w/])|\d{1,2}([./-])\d{1,2}\1\d{4}(?![\w/-]))",  # dates
    r"(?<![\w:])(?=[0-9A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",  # IPv6 addresses
    r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",  # IPv4 addresses
    r"(?<!\w)(?=[0-9a-f]*[a-f])(?=[0-9a-f]*\d)[0-9a-f]{32,}(?!\w)|(?<!\w)(?=[0-9A-F]*[A-F])(?=[0-9A-F]*\d)[0-9A-F]{32,}(?!\w)",  # keys
    rf"(?<!\w)(?=[A-Z]{{2}}\d\d)(?:[A-Z]{{2}}\d\d[A-Z0-9]{{11,30}}|{'|'.join(_spaced_iban(*c) for c in _IBAN_COUNTRIES.items())})(?!\w)",
    r"(?<!\w)(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)",  # telephone numbers
    r"(?<![\w.])(?:\d{3}\.\d{3}\.\d{4}|\d{4}(?:\.\d{4}){3})(?!\w|\.\d)",  # telephone and card numbers with dots
    r"(?<!\w)\+?\d(?:[ -]?\d){8,18}(?!\w)",  # card, account and other numbers of 9 to 19 digits
)
_PATTERN = "|".join(PATTERNS)
#: Notations of dates by their shape, the first that fits.
_DATES = {r"^\d{4}-": "yyyy-MM-dd", r"^\d{4}/": "yyyy/MM/dd"} | {
    rf"^{digits}[{sep}]{digits}[{sep}]": sep.join((*parts, "yyyy")) for digits, parts in ((r"\d\d", ("dd", "MM")), (r"\d\d?", ("d", "M"))) for sep in "./-"
}
#: Letters beyond ASCII that move within their row.
_ALPHABETS = ("àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω")
_ROUNDS = 8
#: Dates keep their era of 250 * 292 days, almost two centuries, counted from 1900.
_DAYS = 250, 292
#: Two moves in five miss the days above 12, so that this many in a row never do.
_MOST_MOVES = 60


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)


def _permuted_text(value: Column, key: str, letters: str = "z", alphabets: tuple[str, ...] = ()) -> Column:
    """Each digit and ASCII letter, up to the one named, of one half moves within its class by an amount that
    the other half decides; the halves take turns. So do letters of ``alphabets``. Other characters stay."""
    half = F.floor(F.length(value) / 2).cast("int")

    def shifted(text: Column, digest: Column) -> Column:
        def one(char: Column, i: Column) -> Column:
            by = F.conv(F.substring(digest, F.pmod(i, F.lit(16)) * 4 + 1, F.lit(4)), 16, 10).cast("int")
            code = F.ascii(char)
            moved = F.lit(None).cast("string")
            for first, last in (("0", "9"), ("a", letters), ("A", letters.upper())):
                base, size = ord(first), ord(last) - ord(first) + 1
                moved = F.when(char.between(first, last), F.char(F.pmod(code - base + by, F.lit(size)) + base)).otherwise(moved)
            for row in alphabets:
                place = F.instr(F.lit(row), char)
                moved = F.when(place > 0, F.substring(F.lit(row), F.pmod(place - 1 + by, F.lit(len(row))) + 1, F.lit(1))).otherwise(moved)
            return F.coalesce(moved, char)

        return F.array_join(F.transform(F.split(text, ""), one), "")

    def swap(state: Column, turn: Column) -> Column:
        digest = _digest(key, turn.cast("string"), state["b"])
        return F.struct(state["b"].alias("a"), shifted(state["a"], digest).alias("b"))

    start = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, swap, lambda s: F.concat(s["a"], s["b"]))


def _permuted_number(value: Column, key: str, high: int, low: int) -> Column:
    """A permutation of 0 ... ``high * low - 1`` whose two parts take turns."""

    def turn(state: Column, i: Column) -> Column:
        def drawn(other: Column, side: str) -> Column:
            return F.conv(F.substring(_digest(key, i.cast("string"), F.lit(side), other.cast("string")), 1, 12), 16, 10).cast("bigint")

        a = F.pmod(state["a"] + drawn(state["b"], "a"), F.lit(high).cast("bigint"))
        return F.struct(a.alias("a"), F.pmod(state["b"] + drawn(a, "b"), F.lit(low).cast("bigint")).alias("b"))

    value = value.cast("bigint")
    start = F.struct(F.floor(value / low).alias("a"), F.pmod(value, F.lit(low).cast("bigint")).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(3)), start, turn, lambda s: s["a"] * low + s["b"])


def _moved_day(day: Column, key: str) -> Column:
    size, origin = _DAYS[0] * _DAYS[1], F.lit("1900-01-01").cast("date")
    days = F.date_diff(day, origin)
    place = F.pmod(days, F.lit(size))
    return F.date_add(origin, (days - place + _permuted_number(place, key, *_DAYS)).cast("int"))


def _date(value: Column, key: str) -> Column:
    """A date in the same notation; null if the value is no date of the calendar. Dates
    with slashes are read month first if they are none with the day first."""
    notation = F.coalesce(*[F.when(value.rlike(shape), notation) for shape, notation in _DATES.items()])
    day_first = F.try_to_timestamp(value, notation).cast("date")
    swapped = F.when(value.rlike(r"^\d\d/\d\d/"), "MM/dd/yyyy").when(value.rlike(r"^\d\d?/\d\d?/"), "M/d/yyyy")
    month_first = F.try_to_timestamp(value, swapped).cast("date")

    def onward(day: Column, turn: Column) -> Column:
        """Moves on until the day is above 12 again, so that no day-first date is met."""
        return F.when((turn > 1) & (F.dayofmonth(day) > 12), day).otherwise(_moved_day(day, key))

    moved = F.aggregate(F.sequence(F.lit(1), F.lit(_MOST_MOVES)), month_first, onward)
    return F.coalesce(F.call_function("date_format", _moved_day(day_first, key), notation), F.call_function("date_format", moved, swapped))


def _address(value: Column, key: str) -> Column:
    """An IPv4 address; null if a part is above 255."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("bigint"))
    number = F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, part: total * 256 + part)
    moved = _permuted_number(number, key, 1 << 16, 1 << 16)
    text = F.concat_ws(".", *[F.pmod(F.shiftright(moved, shift), F.lit(256)).cast("string") for shift in (24, 16, 8, 0)])
    return F.when(F.forall(parts, lambda p: p <= 255), text)


def _luhn_digit(payload: Column) -> Column:
    """The check digit that completes ``payload``, which may hold spaces and dashes."""
    digits = F.reverse(F.split(F.regexp_replace(payload, "[^0-9]", ""), ""))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda t, d: t + F.when(d > 9, d - 9).otherwise(d))
    return F.pmod(-total, F.lit(10)).cast("string")


def _number(value: Column, key: str) -> Column:
    """Digits for digits. A number that passes the Luhn check gets one that does."""
    last = F.substring(value, -1, 1)
    payload = F.substring(value, F.lit(1), F.length(value) - 1)
    moved = _permuted_text(payload, key + "|card")
    return F.when(_luhn_digit(payload) == last, F.concat(moved, _luhn_digit(moved))).otherwise(_permuted_text(value, key))


def _iban_check(country: Column, account: Column) -> Column:
    """The two check digits of an IBAN, by the remainder modulo 97."""
    chars = F.split(F.concat(F.regexp_replace(account, " ", ""), country, F.lit("00")), "")

    def add(total: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 65, total * 10 + code - 48).otherwise(total * 100 + code - 55) % 97

    return F.lpad((98 - F.aggregate(chars, F.lit(0), add)).cast("string"), 2, "0")


def _iban(value: Column, key: str) -> Column:
    """An IBAN of the same country that passes the check. Of those that fail it, ones in
    groups with nine digits or more are taken for mistyped; others give null."""
    country, account = F.substring(value, 1, 2), F.substring(value, F.lit(5), F.length(value))
    moved = _permuted_text(account, key + "|iban")
    valid = F.concat(country, _iban_check(country, moved), moved)
    return F.when(_iban_check(country, account) == F.substring(value, 3, 2), valid).when(
        value.rlike(r" (?:[A-Z ]*\d){9}"), _permuted_text(value, key)
    )


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value in any of the formats; null if it is not valid in its
    format, such as a 31st of February."""
    at = F.instr(value, "@")
    email = F.concat(_permuted_text(F.substring(value, F.lit(1), at - 1), key, alphabets=(*_ALPHABETS, *map(str.upper, _ALPHABETS))), F.substring(value, at, F.length(value)))
    return (
        F.when(at > 0, email)
        .when(value.rlike(r"^\d{4}([-/])\d\d\1\d\d$|^\d\d?([./-])\d\d?\2\d{4}$"), _date(value, key))
        .when(value.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), _address(value, key))
        .when(value.rlike(r"^[0-9 .-]+$"), _number(value, key))
        .when(value.rlike("^[0-9a-fA-F]{32,}$|^[0-9a-fA-F]+:[0-9a-fA-F:]+$"), _permuted_text(value, key, "f"))
        .when(value.rlike(r"^[A-Z]{2}\d\d"), _iban(value, key))
        .otherwise(_permuted_text(value, key))
    )


def pseudonymized(text: Column, key: str) -> Column:
    """A struct of ``text`` with all values replaced, and their number ``n_values``. What
    only looks like a value stays and does not count."""
    values = F.regexp_extract_all(text, F.lit(_PATTERN), F.lit(0))
    between = F.split(text, _PATTERN, -1)
    names = F.transform(values, lambda value: F.struct(value.alias("old"), pseudonym(value, key).alias("new")))

    def woven(names: Column) -> Column:
        parts = F.zip_with(between, names, lambda a, b: F.array(a, F.coalesce(b["new"], b["old"], F.lit(""))))
        replaced = F.filter(names, lambda name: name["new"].isNotNull())
        return F.struct(F.array_join(F.flatten(parts), "").alias("text"), F.size(replaced).alias("n_values"))

    # One element, so that the names are made once for both fields.
    found = F.when(text.rlike("[0-9@]"), F.transform(F.array(names), woven)[0])
    return F.coalesce(found, F.struct(text.alias("text"), F.lit(0).alias("n_values")))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal values in ``text_col`` replaced; all else is unchanged.

    ``key`` is a secret: with it pseudonyms can be traced back, without it not. Null
    and empty texts stay as they are.
    """
    return docs.withColumn(text_col, pseudonymized(F.col(text_col), key)["text"])
