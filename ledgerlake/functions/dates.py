"""Date text without a declared format.

Extract files carry dates as text in one of eight layouts, named by the order of
year (Y, four digits), month (M) and day (D, one or two digits each) and their
separator. A time ``hh:mm:ss`` with up to six fraction digits may follow, and
surrounding spaces are ignored. A text parses in a layout only if it matches it and
names a real calendar date and time; years are not limited, so ``2999-12-31`` is a
date and ``31.02.2018`` is not.

A text is matched once: :func:`date_parts` checks the shape with one regular
expression and splits out the three numbers, their separators and the time. Each
layout then decides with plain arithmetic (lengths, month lengths, leap years), so
trying all eight layouts on a column stays cheap inside generated code. Only the
conversion of a chosen layout builds the timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The candidate layouts, in priority order (ties between layouts go to the earlier).
DATE_FORMATS: tuple[str, ...] = (
    "Y-M-D", "Y/M/D", "M.D.Y", "M-D-Y", "M/D/Y", "D.M.Y", "D-M-Y", "D/M/Y",
)

_SHAPE = r"^ *[0-9]+[-/.][0-9]+[-/.][0-9]+( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)? *(?!(?s:.))"
_ORDERS = ("YMD", "MDY", "DMY")
PART_FIELDS = ("seps", "n1", "n2", "n3", "hh", "mi", "sec") + tuple(f"ok_{o}" for o in _ORDERS)


def _check_format(fmt: str) -> tuple[str, str]:
    if fmt not in DATE_FORMATS:
        raise ValueError(f"unknown date format {fmt!r}; expected one of {DATE_FORMATS}")
    return fmt[0] + fmt[2] + fmt[4], fmt[1]


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month.isin(1, 3, 5, 7, 8, 10, 12), 31)
        .when(month.isin(4, 6, 9, 11), 30)
        .when(leap, 29)
        .otherwise(28)
    )


def _sql_days_in_month(y: str, m: str) -> str:
    leap = f"(({y} % 4 = 0 AND {y} % 100 != 0) OR {y} % 400 = 0)"
    return f"(CASE WHEN {m} IN (1,3,5,7,8,10,12) THEN 31 WHEN {m} IN (4,6,9,11) THEN 30 WHEN {leap} THEN 29 ELSE 28 END)"


def date_part_stages(source: str, p: str) -> list[dict[str, str]]:
    """The pieces of the date text in column ``source``, as SQL expressions in
    successive projections.

    Each stage refers only to columns of the stages before it, so every piece is
    computed once per value (a single expression tree would repeat the match and
    split in every piece). The last stage yields ``<p><field>`` for the fields of
    ``PART_FIELDS``: the two separators, the three numbers, the time, and for each
    order of year, month and day whether the text names a real date and time in
    that order.
    """
    shape = _SHAPE.replace("\\", "\\\\")
    first = {"text": f"CASE WHEN `{source}` RLIKE '{shape}' THEN trim(`{source}`) END"}
    second = {
        "pieces": f"split({p}text, '[-/. :]')",
        "seps": f"translate(substring_index({p}text, ' ', 1), '0123456789', '')",
        "valid": f"{p}text IS NOT NULL",
    }
    third = {f"n{i + 1}": f"try_cast(get({p}pieces, {i}) AS INT)" for i in range(3)}
    third.update({f"l{i + 1}": f"length(get({p}pieces, {i}))" for i in range(3)})
    third.update(
        {
            "has_time": f"size({p}pieces) > 3",
            "h": f"try_cast(get({p}pieces, 3) AS INT)",
            "m": f"try_cast(get({p}pieces, 4) AS INT)",
            "s": f"try_cast(concat_ws('.', get({p}pieces, 5), coalesce(get({p}pieces, 6), '0')) AS DECIMAL(8,6))",
            "seps": f"{p}seps",
            "valid": f"{p}valid",
        }
    )
    third["s_ok"] = f"(NOT size({p}pieces) > 3 OR try_cast(get({p}pieces, 5) AS INT) < 60)"
    fourth = {
        "seps": f"{p}seps",
        "n1": f"{p}n1",
        "n2": f"{p}n2",
        "n3": f"{p}n3",
        "hh": f"CASE WHEN {p}has_time THEN {p}h ELSE 0 END",
        "mi": f"CASE WHEN {p}has_time THEN {p}m ELSE 0 END",
        "sec": f"CASE WHEN {p}has_time THEN {p}s ELSE CAST(0 AS DECIMAL(8,6)) END",
    }
    for order in _ORDERS:
        pos = {letter: i + 1 for i, letter in enumerate(order)}
        y, m, d = (f"{p}n{pos[k]}" for k in "YMD")
        ly, lm, ld = (f"{p}l{pos[k]}" for k in "YMD")
        stamp = f"try_make_timestamp_ntz({y}, {m}, {d}, {fourth['hh']}, {fourth['mi']}, {fourth['sec']})"
        ok = (
            f"{p}valid AND {ly} = 4 AND {lm} <= 2 AND {ld} <= 2 AND {p}s_ok AND {stamp} IS NOT NULL"
        )
        fourth[f"ok_{order}"] = f"coalesce({ok}, false)"
    return [first, second, third, fourth]


def with_date_parts(df, columns: Sequence[str], keep: Sequence[str] = ()):
    """``df`` projected to the date pieces of ``columns`` (``d{i}_<field>`` for the
    i-th column), a non-null flag ``v{i}`` per column, and the columns in ``keep``."""
    stages = [date_part_stages(c, f"d{i}_") for i, c in enumerate(columns)]
    carried = [f"`{k}`" for k in keep]
    out = df
    for level in range(4):
        exprs = list(carried)
        for i, c in enumerate(columns):
            exprs.append(f"`{c}` IS NOT NULL AS v{i}" if level == 0 else f"v{i}")
            exprs.extend(f"{e} AS d{i}_{name}" for name, e in stages[i][level].items())
        out = out.selectExpr(*exprs)
    return out


def _format_pattern(fmt: str) -> str:
    order, sep = _check_format(fmt)
    digits = {"Y": "[0-9]{4}", "M": "[0-9]{1,2}", "D": "[0-9]{1,2}"}
    body = ("\\" + sep).join(digits[k] for k in order)
    return "^ *" + body + "( [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?)? *(?!(?s:.))"


def convert_sql(source: str, fmt: str) -> str:
    """SQL that converts column ``source`` in layout ``fmt`` to a timestamp without time zone,
    null where it does not parse.

    It is one expression that matches the text once and cuts it without further patterns, so it
    stays cheap where Spark repeats it, as in a filter on the converted column."""
    order, sep = _check_format(fmt)
    pattern = _format_pattern(fmt).replace("\\", "\\\\")
    text = f"trim(`{source}`)"
    day, time = f"substring_index({text}, ' ', 1)", f"substring_index({text}, ' ', -1)"

    def cut(whole: str, by: str) -> list[str]:
        return [f"substring_index({whole}, '{by}', 1)", f"substring_index(substring_index({whole}, '{by}', 2), '{by}', -1)", f"substring_index({whole}, '{by}', -1)"]

    numbers = dict(zip(order, cut(day, sep)))
    date = ", ".join(f"try_cast({numbers[k]} AS INT)" for k in "YMD")
    hour, minute, second = cut(time, ":")
    hh, mi, sec = f"try_cast({hour} AS INT)", f"try_cast({minute} AS INT)", f"try_cast({second} AS DECIMAL(8,6))"
    return (
        f"CASE WHEN NOT `{source}` RLIKE '{pattern}' THEN NULL "
        f"WHEN instr({text}, ' ') = 0 THEN try_make_timestamp_ntz({date}, 0, 0, CAST(0 AS DECIMAL(8,6))) "
        f"WHEN {hh} < 24 AND {mi} < 60 AND {sec} < 60 THEN try_make_timestamp_ntz({date}, {hh}, {mi}, {sec}) END"
    )


def parts_of(i: int) -> dict[str, Column]:
    """The piece columns of the i-th column of :func:`with_date_parts`."""
    return {name: F.col(f"d{i}_{name}") for name in PART_FIELDS}


def fits_format_sql(i: int, fmt: str) -> str:
    """SQL of :func:`fits_format` over the pieces of the i-th column."""
    order, sep = _check_format(fmt)
    return f"(d{i}_ok_{order} AND d{i}_seps = '{sep}{sep}')"


def date_parts(col: Column) -> dict[str, Column]:
    """The pieces of one date text as plain expressions, for a single column used
    inside a larger expression; tables use :func:`with_date_parts`."""
    text = F.when(col.rlike(_SHAPE), F.trim(col))
    pieces = F.split(text, "[-/. :]")
    numbers = [F.get(pieces, i).try_cast("int") for i in range(3)]
    lengths = [F.length(F.get(pieces, i)) for i in range(3)]
    has_time = F.size(pieces) > 3
    hh, mi = F.get(pieces, 3).try_cast("int"), F.get(pieces, 4).try_cast("int")
    sec = F.concat_ws(".", F.get(pieces, 5), F.coalesce(F.get(pieces, 6), F.lit("0"))).try_cast("decimal(8,6)")
    time_ok = ~has_time | ((hh < 24) & (mi < 60) & (sec < 60))
    parts = {
        "seps": F.translate(F.substring_index(text, " ", 1), "0123456789", ""),
        "n1": numbers[0],
        "n2": numbers[1],
        "n3": numbers[2],
        "hh": F.when(has_time, hh).otherwise(F.lit(0)),
        "mi": F.when(has_time, mi).otherwise(F.lit(0)),
        "sec": F.when(has_time, sec).otherwise(F.lit(0).cast("decimal(8,6)")),
    }
    for order in _ORDERS:
        pos = {letter: i for i, letter in enumerate(order)}
        y, m, d = (numbers[pos[k]] for k in "YMD")
        ly, lm, ld = (lengths[pos[k]] for k in "YMD")
        shape = (ly == 4) & lm.between(1, 2) & ld.between(1, 2)
        calendar = m.between(1, 12) & (d >= 1) & (d <= _days_in_month(y, m))
        parts[f"ok_{order}"] = F.coalesce(text.isNotNull() & shape & calendar & time_ok, F.lit(False))
    return parts


def fits_format(parts: dict[str, Column], fmt: str) -> Column:
    """True where the text of ``parts`` parses in layout ``fmt``."""
    order, sep = _check_format(fmt)
    return parts[f"ok_{order}"] & (parts["seps"] == sep + sep)


def timestamp_in_format(parts: dict[str, Column], fmt: str) -> Column:
    """The timestamp (without time zone) the text names in layout ``fmt``, or null."""
    order, _ = _check_format(fmt)
    pos = {letter: i for i, letter in enumerate(order)}
    y, m, d = (parts[f"n{pos[k] + 1}"] for k in "YMD")
    value = F.call_function("try_make_timestamp_ntz", y, m, d, parts["hh"], parts["mi"], parts["sec"])
    return F.when(fits_format(parts, fmt), value)


def parse_date_format(col: Column, fmt: str) -> Column:
    """Parse ``col`` in the single layout ``fmt``; null where it does not parse."""
    return timestamp_in_format(date_parts(col), fmt)


def parse_dates_lenient(col: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse each text in the first layout that accepts it; null if none does."""
    parts = date_parts(col)
    return F.coalesce(*[timestamp_in_format(parts, f) for f in formats])


def best_format(parsed_counts: dict[str, int], formats: Sequence[str] = DATE_FORMATS) -> str | None:
    """The layout with the most parsed values, ties to the earlier; None if none parse."""
    best, best_n = None, 0
    for fmt in formats:
        n = parsed_counts.get(fmt, 0) or 0
        if n > best_n:
            best, best_n = fmt, n
    return best
