"""The form 101 report in one run, from the day's extract files to the exported sheet."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerlake.catalog import Layers, move_file, staged
from ledgerlake.operators.runlog import RunLog, logged_run
from ledgerlake.operators.sinks import create_or_refresh
from ledgerlake.plans.f101 import F101_FILE, export_f101
from ledgerlake.plans.f101_sheet import compute_sheet
from ledgerlake.plans.staging import load_staging_layer

REPORT_JOB = "report_f101"
REPORT_STARTED, REPORT_FINISHED, REPORT_FAILED = "Form 101 report started", "Form 101 report finished", "Form 101 report failed"
_INPUTS = ("ft_balance_f", "ft_posting_f", "md_account_d", "md_exchange_rate_d", "md_ledger_account_s")


def run_f101_report(spark: SparkSession, extracts_dir: str, out_dir: str, layers: Layers, log: RunLog) -> str:
    """Load the six staging tables from ``extracts_dir``, compute the sheet, replace the mart
    ``dm.dm_f101_round_f`` with it and export it to ``out_dir``; returns the file's path.

    If a load fails, the others finish, the run is logged as failed and raises, and mart and file
    keep their earlier rows. The new file is written under another name first and takes its place
    after the mart has switched, so a failed step leaves no half-written mart or file.
    """
    with logged_run(log, REPORT_JOB, REPORT_STARTED, REPORT_FINISHED, REPORT_FAILED) as run:
        failed = [f"{load.table_name}: {load.error}" for load in load_staging_layer(spark, extracts_dir, layers, log) if load.error]
        if failed:
            raise RuntimeError("the form 101 sheet was not computed, as loads failed: " + "; ".join(failed))
        sheet = staged(compute_sheet(*[spark.table(layers.table("ds", name)) for name in _INPUTS]), "f101-sheet")
        written, run.rows = export_f101(sheet, out_dir, log, file_name=f"{F101_FILE}.{run.run_id}")
        create_or_refresh(sheet, layers.table("dm", "dm_f101_round_f"))
        path = f"{out_dir.rstrip('/')}/{F101_FILE}"
        move_file(spark, written, path)
    return path
