"""The whole report run, a second run over the same extracts, and a run with a missing extract."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerlake.operators.runlog import RunLog, runs
from ledgerlake.operators.sinks import export_csv
from ledgerlake.plans.extracts import STAGING_SPECS
from ledgerlake.plans.f101_report import REPORT_JOB, run_f101_report

DAY = dt.date(2018, 1, 31)
ROWS = {
    "ft_balance_f": [(DAY, 1, 7, Decimal(12))],
    "ft_posting_f": [(DAY, 2, 1, Decimal(5), Decimal(5))],
    "md_account_d": [(rk, f"4081{rk}810", "А", 7, "643", dt.date(2018, 1, 1), None) for rk in (1, 2)],
}


def test_report_keeps_mart_and_file_when_a_load_fails(spark, layers, tmp_dir):
    extracts, out = f"{tmp_dir}/in", f"{tmp_dir}/out"
    for spec in STAGING_SPECS:
        rows = spark.createDataFrame(ROWS.get(spec.name, []), spec.schema)
        rows.limit(0).write.saveAsTable(layers.table(spec.layer, spec.name))
        export_csv(rows, extracts, sep=spec.dialect.sep, encoding=spec.dialect.encoding, single_file_name=spec.file_name)
    log, mart = RunLog(spark, layers.table("logs", "run_events")), layers.table("dm", "dm_f101_round_f")

    def left():
        spark.catalog.refreshTable(mart)
        with open(f"{out}/dm_f101_round_f.csv", encoding="utf-8") as file:
            return sorted(map(str, spark.table(mart).collect())), sorted(file)

    run_f101_report(spark, extracts, out, layers, log)
    first = left()
    assert [len(part) for part in first] == [3, 4]  # January, and the opening balance of February
    run_f101_report(spark, extracts, out, layers, log)
    assert left() == first

    os.rename(f"{extracts}/ft_posting_f.csv", f"{extracts}/late.txt")
    with pytest.raises(RuntimeError, match="ft_posting_f"):
        run_f101_report(spark, extracts, out, layers, log)
    assert left() == first
    assert [name for name in os.listdir(out) if not name.startswith(".")] == ["dm_f101_round_f.csv"]
    states = runs(log.events()).where(f"job = '{REPORT_JOB}'").orderBy("start_time").collect()
    assert [row["status"] for row in states] == ["success", "success", "failed"]
