"""Date rules of loads, and the table that a deal stream may write to."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.codepages import encodable_in, high_table
from ledgerlake.operators.dates import apply_date_formats
from ledgerlake.operators.schema import conform
from ledgerlake.operators.sinks import export_csv
from ledgerlake.plans.extracts import bind_text, scan_files
from ledgerlake.plans.loads import LoadError, count_date_texts, lost_values, prepare_typed
from ledgerlake.schemas import schema_of
from ledgerlake.sources.records import COMMA_CP1251
from ledgerlake.streaming.deal_files import create_stream_target


@pytest.mark.parametrize("text", ["2018", "2018-02", "2018-02-01 ", "2018-02-30"])
def test_undated_loads_refuse_partial_dates(spark, text):
    rows = spark.createDataFrame([("2018-01-31",), (text,)], "day string")
    with pytest.raises(LoadError, match="day"):
        prepare_typed(rows, schema_of("day date"), [])


def test_stream_refuses_a_table_over_another_folder(spark, layers, tmp_dir):
    table = layers.table("rd", "deal_info")
    create_stream_target(spark, table, f"{tmp_dir}/deals")
    create_stream_target(spark, table, f"{tmp_dir}/deals/")
    with pytest.raises(ValueError, match="not the stream's folder"):
        create_stream_target(spark, table, f"{tmp_dir}/elsewhere")


def test_a_filter_on_a_converted_date_stays_cheap(spark):
    texts = ["1.2.2018", " 01.02.2018 03:04:05.5 ", "31.02.2018", "01.02.2018 24:00:00", "1-2-2018", None]
    dated = apply_date_formats(spark.createDataFrame([(t,) for t in texts], "day string"), {"day": "D.M.Y"}).where("day IS NOT NULL")
    plan = dated._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("RLIKE") <= 2 and "split(" not in plan
    assert sorted(r.day for r in dated.collect()) == [datetime.datetime(2018, 2, 1), datetime.datetime(2018, 2, 1, 3, 4, 5, 500000)]


def test_lost_values_come_from_the_counted_date_texts(spark):
    rows = spark.createDataFrame([("2018-01-31", "1"), ("2018-02-30", "2"), ("2018-02-30", "3"), (None, "4")], "day string, n string")
    counted = count_date_texts(rows, schema_of("day date, n bigint"), ["day"])
    assert sorted((r.day or "", r.texts, r.c0) for r in counted.collect()) == [("", 1, 0), ("2018-01-31", 1, 0), ("2018-02-30", 2, 0)]
    assert [tuple(r) for r in lost_values(counted, {"day": "Y-M-D"}).collect()] == [("day", "2018-02-30", 2)]


def test_characters_of_a_code_page_are_checked_without_listing_them(spark):
    page = high_table("cp1251")[1]
    rows = spark.createDataFrame([(t,) for t in (page, "a\n\x7f", "", "☃", "я\x98", "é")], "value string")
    checked = rows.select(encodable_in(F.col("value"), "cp1251").alias("ok"))
    assert [r.ok for r in checked.collect()] == [True, True, True, False, False, False]
    assert "{0410}" not in checked._jdf.queryExecution().optimizedPlan().toString()


def test_packed_extracts_load_as_plain_ones(spark, tmp_dir):
    rows = [("1", 'Вклад "Онлайн"'), ("2", "два\nряда"), ("3", None)]
    export_csv(spark.createDataFrame(rows, "a string, b string").repartition(2), f"{tmp_dir}/packed", encoding="cp1251", compression="gzip")
    records = scan_files(spark, f"{tmp_dir}/packed/*.csv.gz", COMMA_CP1251).checked_records()
    assert sorted(map(tuple, bind_text(records, ["a", "b"]).collect())) == rows


def test_whole_numbers_are_cast_without_decimals(spark):
    texts = ["007", "999999999999999999", "9223372036854775807", "-3", "2.5", "9223372036854775808", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "n string")
    cast = conform(rows, schema_of("n bigint"), strict=False)
    assert [r.n for r in cast.collect()] == [7, 999999999999999999, 9223372036854775807, -3, 3, None, None, None]
    assert "RLIKE" in cast._jdf.queryExecution().optimizedPlan().toString()
    assert [r.n for r in conform(rows, schema_of("n int"), strict=False).collect()] == [7, None, None, -3, 3, None, None, None]


def test_plain_amounts_are_checked_by_their_form(spark):
    exact = ["1.5", "-0.10", "123456789012345.12345678", "7", ".5", "5.", "1e2", "+3"]
    refused = ["1234567890123456", "1.123456789", "1,5", "x", "1.5.1"]
    texts = spark.createDataFrame([(t,) for t in exact + refused + [None]], "amount string")
    target = schema_of("amount decimal(23,8)")
    assert [r.amount for r in conform(texts, target, strict=False).collect()] == [Decimal(t) for t in exact] + [None] * (len(refused) + 1)
    counted = count_date_texts(texts, target, [])
    assert counted.first()["c0"] == len(refused)
    assert "RLIKE" in counted._jdf.queryExecution().optimizedPlan().toString()
