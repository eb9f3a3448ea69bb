"""Conform, date normalisation, sinks and the run log."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerlake.operators.dates import normalize_date_columns
from ledgerlake.operators.runlog import FAILED, RunLog, logged_run, runs, unfinished_runs
from ledgerlake.operators.schema import conform, select_columns_by_type
from ledgerlake.operators.sinks import append_rows, create_or_append, export_csv, full_refresh, truncate_table
from ledgerlake.plans.extracts import SPECS, scan_files
from ledgerlake.plans.loads import LoadError, refresh_table
from ledgerlake.schemas import schema_of


def test_conform_by_name(spark):
    df = spark.createDataFrame([("643.0", "x", "2.5")], "b string, a string, c string")
    out = conform(df, schema_of("a string, b int, c int, d string")).first()
    assert tuple(out) == ("x", 643, 3, None)
    with pytest.raises(ValueError):
        conform(df, schema_of("a string, b int"))
    with pytest.raises(Exception):
        conform(spark.createDataFrame([("abc",)], "b string"), schema_of("b int")).collect()


def test_select_columns_by_type(spark):
    df = spark.createDataFrame([(1, "x", "y")], "n bigint, a string, b string")
    assert select_columns_by_type(df, "string").columns == ["a", "b"]


def test_date_detection_modes(spark):
    df = spark.createDataFrame([("09-01-2018", "01.02.2018", "RUB"), ("15-01-2018", None, "USD")], "a string, b string, c string")
    out = normalize_date_columns(df).collect()
    assert [r.a for r in out] == [dt.datetime(2018, 9, 1), dt.datetime(2018, 1, 15)] or [r.a for r in out] == [
        dt.datetime(2018, 1, 9), dt.datetime(2018, 1, 15)
    ]
    assert out[0].b == dt.datetime(2018, 1, 2)
    assert [r.c for r in out] == ["RUB", "USD"]
    coerced = normalize_date_columns(df, mode="coerce_all").collect()
    assert [r.c for r in coerced] == [None, None]
    reversed_rows = normalize_date_columns(df.orderBy(F.col("a").desc())).orderBy("a").collect()
    assert [r.a for r in reversed_rows] == sorted(r.a for r in out)


def test_append_twice_doubles(spark, layers):
    t = layers.table("rd", "p")
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k bigint, v string")
    assert create_or_append(df, t) is True
    assert create_or_append(df.select("v", "k"), t) is False
    assert spark.table(t).count() == 4
    truncate_table(spark, t)
    assert spark.table(t).count() == 0 and spark.table(t).columns == ["k", "v"]
    append_rows(df, t)
    assert spark.table(t).count() == 2


def _write(path, text: str, encoding="utf-8"):
    with open(path, "wb") as f:
        f.write(text.encode(encoding))


def test_refresh_laws(spark, layers, tmp_dir):
    spec = SPECS["md_exchange_rate_d"]
    table = layers.table("ds", spec.name)
    spark.createDataFrame([], spec.schema).write.format("parquet").saveAsTable(table)
    good = f"{tmp_dir}/rates.csv"
    _write(good, "data_actual_date;data_actual_end_date;currency_rk;reduced_cource;code_iso_num\n"
           "2018-01-09;2018-01-09;1;56.2914;036\n2018-01-10;;1;NA;036\n")
    assert refresh_table(spark, scan_files(spark, good, spec.dialect), spec, table) == 2
    first = sorted(map(tuple, spark.table(table).collect()), key=str)
    refresh_table(spark, scan_files(spark, good, spec.dialect), spec, table)
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == first
    bad = f"{tmp_dir}/bad.csv"
    _write(bad, "data_actual_date;data_actual_end_date;currency_rk;reduced_cource;code_iso_num\n2018-01-09;;x;1;036\n")
    with pytest.raises(LoadError):
        refresh_table(spark, scan_files(spark, bad, spec.dialect), spec, table)
    with pytest.raises(Exception):
        refresh_table(spark, scan_files(spark, f"{tmp_dir}/missing.csv", spec.dialect), spec, table)
    long_row = f"{tmp_dir}/long.csv"
    _write(long_row, "data_actual_date;data_actual_end_date;currency_rk;reduced_cource;code_iso_num\n1;2;3;4;5;6\n")
    with pytest.raises(Exception):
        refresh_table(spark, scan_files(spark, long_row, spec.dialect), spec, table)
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == first
    header_only = f"{tmp_dir}/empty.csv"
    _write(header_only, "data_actual_date;data_actual_end_date;currency_rk;reduced_cource;code_iso_num")
    assert refresh_table(spark, scan_files(spark, header_only, spec.dialect), spec, table) == 0
    assert spark.table(table).count() == 0


def test_export_text_rules(spark, tmp_dir):
    df = spark.sql(
        "SELECT CAST(13333284116.676 AS DECIMAL(23,8)) AS a, CAST(0 AS DECIMAL(23,8)) AS b, "
        "CAST(NULL AS DECIMAL(23,8)) AS c, ' a ' AS d, 'q\"x' AS e, timestamp_ntz'2018-01-31 10:00:01.123456' AS f"
    )
    export_csv(df, tmp_dir, single_file_name="out.csv")
    with open(f"{tmp_dir}/out.csv", "rb") as f:
        content = f.read().decode()
    assert content == 'a,b,c,d,e,f\n13333284116.676,0.0,, a ,"q""x",2018-01-31 10:00:01.123456\n'


def test_cp1251_export_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([(1, "Вклад «Сезонный», ё")], "id bigint, `имя` string")
    export_csv(df, tmp_dir, encoding="cp1251", single_file_name="p.csv")
    with open(f"{tmp_dir}/p.csv", "rb") as f:
        assert f.read().decode("cp1251") == 'id,имя\n1,"Вклад «Сезонный», ё"\n'


def test_run_log(spark, layers):
    log = RunLog(spark, layers.table("logs", "events"))
    a = log.start("load_data", "started", ts=dt.datetime(2018, 1, 1, 0, 0, 0))
    log.end(a, "load_data", "success", "done", 10, ts=dt.datetime(2018, 1, 1, 0, 0, 5))
    log.end(a, "load_data", "success", "done again", 11, ts=dt.datetime(2018, 1, 1, 0, 0, 9))
    log.start("load_data", "started", run_id="open", ts=dt.datetime(2018, 1, 2))
    with pytest.raises(RuntimeError):
        with logged_run(log, "export_data", "s", "e"):
            raise RuntimeError("write failed")
    by_id = {r.run_id: r for r in runs(log.events()).collect()}
    assert by_id[a].end_message == "done again" and by_id[a].row_count == 11
    assert by_id["open"].end_time is None
    assert [r.status for r in by_id.values() if r.job == "export_data"] == [FAILED]
    assert [r.run_id for r in unfinished_runs(log.events()).collect()] == ["open"]


@pytest.mark.parametrize("step", ["stage", "switch"])
def test_stopped_refresh_keeps_all_old_rows(spark, layers, monkeypatch, step):
    table = layers.table("rd", "product")
    old, new = spark.range(5).select(F.col("id").alias("a")), spark.range(100, 103).select(F.col("id").alias("a"))
    create_or_append(old, table)
    with monkeypatch.context() as broken:
        if step == "stage":
            new_rows = new.select(F.when(F.col("a") > 101, F.raise_error(F.lit("bad value")).cast("bigint")).otherwise(F.col("a")).alias("a"))
        else:
            new_rows = new
            broken.setattr("ledgerlake.operators.sinks.sql_text", lambda text: "' is no place")
        with pytest.raises(Exception):
            full_refresh(new_rows, table)
    assert sorted(r["a"] for r in spark.table(table).collect()) == [0, 1, 2, 3, 4]
    for _ in range(2):
        assert full_refresh(new, table) == 3
    append_rows(old.limit(1), table)
    assert sorted(r["a"] for r in spark.table(table).collect()) == [0, 100, 101, 102]
    assert full_refresh(spark.table(table).where("a > 100"), table) == 2


def test_file_with_another_separator_changes_nothing(spark, layers, tmp_dir):
    with open(f"{tmp_dir}/currency.csv", "w") as out:
        out.write("currency_rk,currency_code\n1,643\n")
    spec, table = SPECS["md_currency_d"], layers.table("ds", "md_currency_d")
    create_or_append(spark.createDataFrame([(7,)], "currency_rk bigint").transform(lambda df: conform(df, spec.schema)), table)
    with pytest.raises(Exception, match="unknown or repeated column in the header"):
        refresh_table(spark, scan_files(spark, f"{tmp_dir}/currency.csv", spec.dialect), spec, table)
    assert [r["currency_rk"] for r in spark.table(table).collect()] == [7]


@pytest.mark.parametrize("kind,bad", [("date", "2018"), ("date", "2018-02-01 junk"), ("decimal(23,8)", "1.123456789"), ("decimal(23,8)", "x")])
def test_conform_refuses_values_that_it_would_change(spark, kind, bad):
    with pytest.raises(Exception, match="cannot be cast"):
        conform(spark.createDataFrame([(bad,)], "a string"), schema_of(f"a {kind}")).collect()


def test_conform_keeps_whole_values(spark):
    rows = spark.createDataFrame([("2018-02-01", "-1.123456780"), (None, None)], "a string, b string")
    got = [tuple(map(str, row)) for row in conform(rows, schema_of("a date, b decimal(23,8)")).collect()]
    assert got == [("2018-02-01", "-1.12345678"), ("None", "None")]
