"""The daily staging load: six independent full refreshes of the ``ds`` layer under
one run record."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.catalog import Layers
from ledgerlake.operators.runlog import FAILED, SUCCESS, RunLog
from ledgerlake.operators.sinks import create_or_refresh
from ledgerlake.plans.extracts import STAGING_SPECS, LoadSpec, require_clean, scan_files
from ledgerlake.plans.loads import refresh_from_records

LOAD_JOB = "load_data"
LOAD_STARTED = "ETL process started"
LOAD_FINISHED = "ETL process finished"
LOAD_FAILED = "ETL process failed"


@dataclass
class TableLoad:
    table_name: str
    rows_written: int | None
    error: str | None = None
    lost: DataFrame | None = None


def refresh_extract(
    spark: SparkSession, files_dir: str, spec: LoadSpec, layers: Layers, keep_lost: bool = False
) -> tuple[int, DataFrame | None]:
    """Replace the spec's table with ``<files_dir>/<name>.csv``. Returns the rows written and, with
    ``keep_lost``, the values that became null because they are no dates."""
    path = f"{files_dir.rstrip('/')}/{spec.file_name}"
    records = require_clean(scan_files(spark, path, spec.dialect))
    return refresh_from_records(records, spec, layers.table(spec.layer, spec.name), keep_lost=keep_lost)


def load_staging_layer(
    spark: SparkSession,
    files_dir: str,
    layers: Layers,
    log: RunLog,
    specs: tuple[LoadSpec, ...] = STAGING_SPECS,
    parallelism: int = 6,
    lost_table: str | None = None,
) -> list[TableLoad]:
    """Open one run, refresh every staging table from its extract, close the run.

    The refreshes are independent Spark jobs submitted from driver threads, so
    small tables do not wait for large ones; one failing neither stops nor undoes the
    others. The run ends ``success`` with the total rows written, or ``failed`` if
    any table failed. Only the calling thread writes to the run log.

    ``lost_table`` names a table that receives the values which the loads could only turn into
    null: table_name, column_name, value, row_count. It holds those of the latest run.
    """
    run_id = log.start(LOAD_JOB, LOAD_STARTED)

    def one(spec: LoadSpec) -> TableLoad:
        name = f"{spec.layer}.{spec.name}"
        try:
            rows, lost = refresh_extract(spark, files_dir, spec, layers, keep_lost=lost_table is not None)
            return TableLoad(name, rows, lost=lost)
        except Exception as exc:  # each table's failure is reported, not raised
            return TableLoad(name, None, f"{type(exc).__name__}: {exc}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one, specs))
    if lost_table is not None:
        lost = [r.lost.select(F.lit(r.table_name).alias("table_name"), "*") for r in results if r.lost is not None]
        nothing = spark.createDataFrame([], "table_name string, column_name string, value string, row_count bigint")
        create_or_refresh(reduce(DataFrame.unionByName, lost, nothing), lost_table)
    if all(r.error is None for r in results):
        log.end(run_id, LOAD_JOB, SUCCESS, LOAD_FINISHED, sum(r.rows_written for r in results))
    else:
        log.end(run_id, LOAD_JOB, FAILED, LOAD_FAILED)
    return results


def loads_frame(spark: SparkSession, results: list[TableLoad]) -> DataFrame:
    """The per-table outcome as a frame: table_name, rows_written."""
    return spark.createDataFrame(
        [(r.table_name, r.rows_written) for r in results], "table_name string, rows_written bigint"
    )
