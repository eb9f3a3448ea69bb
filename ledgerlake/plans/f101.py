"""Form 101: the turnover sheet per ledger account and month.

Jobs here export the mart to one CSV file and import it back into
``dm.dm_f101_round_f_v2`` (both logged), replay daily hand-over files, check the
round trip and the total columns, and compute the sheet itself from the staging
layer.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.nulls import normalize_null_tokens
from ledgerlake.operators.runlog import FAILED, SUCCESS, RunLog, logged_run
from ledgerlake.operators.schema import conform, misfits
from ledgerlake.operators.sinks import export_csv, stage_replacements
from ledgerlake.plans.extracts import F101_V2_SPEC, header_fields, scan_files
from ledgerlake.plans.loads import refresh_table
from ledgerlake.schemas import DM_F101_ROUND_F, F101_MEASURES
from ledgerlake.sources.records import COMMA_UTF8, is_foreign_header, is_malformed, scan_records

F101_FILE = "dm_f101_round_f.csv"
EXPORT_JOB, IMPORT_JOB = "export_data", "import_data"
EXPORT_STARTED, EXPORT_FINISHED, EXPORT_FAILED = "Data export started", "Data export finished successfully", "Data export failed"
IMPORT_STARTED, IMPORT_FINISHED, IMPORT_FAILED = "Data import started", "Data import finished successfully", "Data import failed"
RUB_CODES = ("810", "643")  # currency codes of the rouble (old and current)
AMOUNT_TYPE = "decimal(23,8)"
TOLERANCE = "0.00001"  # allowed difference between a total and the sum of its parts


def export_f101(mart: DataFrame, out_dir: str, log: RunLog, file_name: str = F101_FILE) -> tuple[str, int]:
    """Write the whole mart to ``<out_dir>/<file_name>``, logged as ``export_data``.

    The start event is written before the mart is read. A failed write raises and
    is logged ``failed``. Returns the file's path and the rows written.
    """
    with logged_run(log, EXPORT_JOB, EXPORT_STARTED, EXPORT_FINISHED, EXPORT_FAILED) as run:
        run.rows = export_csv(mart, out_dir, single_file_name=file_name)
    return f"{out_dir.rstrip('/')}/{file_name}", run.rows


def read_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """An exported CSV's data records as text, bound to ``columns`` by header name."""
    return scan_files(spark, path, COMMA_UTF8).wide(columns)


def import_f101(spark: SparkSession, csv_path: str, table: str, log: RunLog) -> int:
    """Replace ``table`` with the records of an exported form 101 file, logged as
    ``import_data``; fields bind by header name and amounts cast exactly."""
    with logged_run(log, IMPORT_JOB, IMPORT_STARTED, IMPORT_FINISHED, IMPORT_FAILED) as run:
        run.rows = refresh_table(spark, scan_files(spark, csv_path, F101_V2_SPEC.dialect), F101_V2_SPEC, table)
    return run.rows


@dataclass
class DailyImport:
    file_name: str
    rows: int | None
    error: str | None


def import_f101_daily(spark: SparkSession, lines: DataFrame, table: str, log: RunLog) -> list[DailyImport]:
    """One logged import per hand-over file of ``lines`` (``file_name, line_no,
    line``), in file name order; a failed file keeps the previous rows.

    All files are parsed, judged and written together; then the table switches to each file's
    rows in turn. So the runs start at one time, and their ends are logged after the last:
    if the job is stopped, all of them stay open."""
    names = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    if not names:
        return []
    ids, started = [log.new_id() for _ in names], log.clock()
    starts = [(run_id, IMPORT_JOB, started, IMPORT_STARTED) for run_id in ids]
    log.record_starts(spark.createDataFrame(starts, "run_id string, job string, ts timestamp_ntz, message string"))
    try:
        rows, errors, publish = _stage_daily(spark, lines, names, table)
    except Exception as exc:  # nothing was published: every run is logged failed
        rows, errors, publish = {}, dict.fromkeys(names, f"{type(exc).__name__}: {exc}"), None
    outcomes, ends = [], []
    for k, name in enumerate(names):
        if name not in errors:
            try:
                publish(k)
            except Exception as exc:  # the table kept the previous rows
                errors[name] = f"{type(exc).__name__}: {exc}"
        good = name not in errors
        outcomes.append(DailyImport(name, rows[name] if good else None, errors.get(name)))
        message, status = (IMPORT_FINISHED, SUCCESS) if good else (IMPORT_FAILED, FAILED)
        ends.append((ids[k], IMPORT_JOB, log.clock(), message, status, outcomes[-1].rows))
    kinds = "run_id string, job string, ts timestamp_ntz, message string, status string, row_count bigint"
    log.record_ends(spark.createDataFrame(ends, kinds))
    return outcomes


def _stage_daily(
    spark: SparkSession, lines: DataFrame, names: list[str], table: str
) -> tuple[dict[str, int], dict[str, str], Callable[[int], None]]:
    """The row count of each file, why files fail, and what makes ``table`` hold the file at a
    place in ``names``."""
    target = spark.table(table).schema
    scan = scan_records(lines, F101_V2_SPEC.dialect)
    foreign = is_foreign_header(target.names)
    text = normalize_null_tokens(
        scan.records.select("file_name", is_malformed().alias("malformed"), foreign.alias("foreign"), *header_fields(target.names)),
        F101_V2_SPEC.null_tokens,
        target.names,
    )
    judged = text.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("malformed").alias("malformed"),
        F.max("foreign").alias("foreign"),
        *[F.max(misfits(text, field)).alias(f"misfit{k}") for k, field in enumerate(target.fields)],
    )
    rows, errors = dict.fromkeys(names, 0), {}
    for found in judged.collect():
        name, rows[found["file_name"]] = found["file_name"], found["rows"]
        misfit = [field.name for k, field in enumerate(target.fields) if found[f"misfit{k}"]]
        if found["malformed"]:
            errors[name] = "malformed records"
        elif found["foreign"]:
            errors[name] = "unknown or repeated column in the header"
        elif misfit:
            errors[name] = f"values that do not fit columns {misfit}"
    numbers = spark.createDataFrame([(n, k) for k, n in enumerate(names) if n not in errors], "file_name string, number int")
    good = text.join(F.broadcast(numbers), "file_name")
    typed = conform(good.select(*target.names, "number"), T.StructType([*target.fields, T.StructField("number", T.IntegerType())]), strict=False)
    return rows, errors, stage_replacements(typed, table, "number")


def reconcile(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Per from_date: source_rows, copy_rows and matched_rows, where rows pair one to
    one on all columns (null equal to null, amounts by value)."""
    columns = [f.name for f in DM_F101_ROUND_F.fields]
    src = source.select(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("n_src"))
    cpy = copy.select(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("n_cpy"))
    cond = [src[c].eqNullSafe(cpy[c]) for c in columns]
    paired = src.join(cpy, cond, "full_outer").select(
        F.coalesce(src["from_date"], cpy["from_date"]).alias("from_date"),
        F.coalesce(F.col("n_src"), F.lit(0)).alias("n_src"),
        F.coalesce(F.col("n_cpy"), F.lit(0)).alias("n_cpy"),
    )
    return paired.groupBy("from_date").agg(
        F.sum("n_src").cast("bigint").alias("source_rows"),
        F.sum("n_cpy").cast("bigint").alias("copy_rows"),
        F.sum(F.least("n_src", "n_cpy")).cast("bigint").alias("matched_rows"),
    )


def check_totals(mart: DataFrame) -> DataFrame:
    """Per from_date and measure: rows, total_present, mismatched,
    total_null_parts_zero (see the module's checks)."""
    per_measure = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(f"{m}_rub").alias("rub"),
                    F.col(f"{m}_val").alias("val"),
                    F.col(f"{m}_total").alias("total"),
                )
                for m in F101_MEASURES
            ]
        )
    )
    m = mart.select("from_date", per_measure.alias("m")).select("from_date", "m.*")
    present = F.col("total").isNotNull()
    off = F.abs(F.col("total") - (F.col("rub") + F.col("val"))) > F.lit(TOLERANCE).cast(AMOUNT_TYPE)
    mismatched = present & (F.col("rub").isNull() | F.col("val").isNull() | off)
    null_parts_zero = ~present & (F.col("rub") == 0) & (F.col("val") == 0)
    return m.groupBy("from_date", "measure").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(present).alias("total_present"),
        F.count_if(mismatched).alias("mismatched"),
        F.count_if(F.coalesce(null_parts_zero, F.lit(False))).alias("total_null_parts_zero"),
    )
