"""Column functions: markers, dates, export text, type rules."""

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions.dates import DATE_FORMATS, parse_date_format, parse_dates_lenient
from ledgerlake.functions.nulls import NULL_TOKENS, normalize_null_tokens
from ledgerlake.functions.text import decimal_text, timestamp_text


def brute_parse(text: str, fmt: str):
    """An independent reading of one layout with Python's datetime."""
    order, sep = fmt[0] + fmt[2] + fmt[4], fmt[1]
    part = {"Y": r"(\d{4})", "M": r"(\d{1,2})", "D": r"(\d{1,2})"}
    m = re.fullmatch(r" *" + re.escape(sep).join(part[k] for k in order) + r"(?: (\d\d):(\d\d):(\d\d)(?:\.(\d{1,6}))?)? *", text)
    if not m:
        return None
    vals = dict(zip(order, (int(g) for g in m.groups()[:3])))
    hh, mi, ss, frac = m.groups()[3:]
    try:
        return dt.datetime(
            vals["Y"], vals["M"], vals["D"], int(hh or 0), int(mi or 0), int(ss or 0), int((frac or "0").ljust(6, "0"))
        )
    except ValueError:
        return None


def test_null_tokens_exact(spark):
    values = list(NULL_TOKENS) + [" NA", "Null", "x"]
    df = spark.createDataFrame([(v, 1) for v in values], "s string, n bigint")
    out = normalize_null_tokens(df).collect()
    assert [r.s for r in out] == [None] * len(NULL_TOKENS) + [" NA", "Null", "x"]
    assert all(r.n == 1 for r in out)
    kept = normalize_null_tokens(df, tokens=[""]).where(F.col("s") == "NA").count()
    assert kept == 1


def test_lenient_examples(spark):
    texts = ["31.12.2017", "31.02.2018", "RUB", "2999-12-31", "09-01-2018", " 2018-01-31 10:00:01.123456 ", "1.2.2018"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict((r.t, r.p) for r in df.select("t", parse_dates_lenient(F.col("t")).alias("p")).collect())
    assert got["31.12.2017"] == dt.datetime(2017, 12, 31)
    assert got["31.02.2018"] is None
    assert got["RUB"] is None
    assert got["2999-12-31"] == dt.datetime(2999, 12, 31)
    assert got["09-01-2018"] == dt.datetime(2018, 9, 1)
    assert got[" 2018-01-31 10:00:01.123456 "] == dt.datetime(2018, 1, 31, 10, 0, 1, 123456)
    assert got["1.2.2018"] == dt.datetime(2018, 1, 2)


DATE_TEXT = st.builds(
    lambda a, s1, b, s2, c, t: f"{a}{s1}{b}{s2}{c}{t}",
    st.sampled_from(["2018", "1", "12", "31", "29", "0230", "2000", "1900"]),
    st.sampled_from(["-", "/", ".", ":"]),
    st.sampled_from(["1", "02", "12", "13", "29", "31", "2016"]),
    st.sampled_from(["-", "/", "."]),
    st.sampled_from(["2018", "1", "29", "2000", "1900", "31"]),
    st.sampled_from(["", " 10:00:01", " 23:59:59.5", " 24:00:00", " 12:60:00"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(DATE_TEXT, min_size=20, max_size=40))
def test_layouts_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    cols = [parse_date_format(F.col("t"), f).alias(f) for f in DATE_FORMATS]
    for row in df.select("t", *cols).collect():
        for f in DATE_FORMATS:
            assert row[f] == brute_parse(row.t, f), (row.t, f)


def test_decimal_text(spark):
    values = ["0", "4521870093.25", "-5", "13333284116.676", "-0.5", "100", "0.00000001"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(F.col("v").cast("decimal(23,8)").alias("d"))
    got = [r.t for r in df.select(decimal_text(F.col("d")).alias("t")).collect()]
    assert got == ["0.0", "4521870093.25", "-5.0", "13333284116.676", "-0.5", "100.0", "0.00000001"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.decimals(min_value=Decimal("-1e14"), max_value=Decimal("1e14"), places=8, allow_nan=False), min_size=1, max_size=20))
def test_decimal_text_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d decimal(23,8)")
    for r in df.select("d", decimal_text(F.col("d")).alias("t")).collect():
        assert Decimal(r.t) == r.d
        assert "e" not in r.t.lower() and "." in r.t


def test_timestamp_text_keeps_micros(spark):
    df = spark.sql("SELECT timestamp_ntz'2018-01-31 10:00:01.123456' AS a, timestamp_ntz'2018-01-31 10:00:01' AS b")
    r = df.select(timestamp_text(F.col("a")).alias("a"), timestamp_text(F.col("b")).alias("b")).first()
    assert (r.a, r.b) == ("2018-01-31 10:00:01.123456", "2018-01-31 10:00:01.000000")
