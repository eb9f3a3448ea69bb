"""The two load shapes every job uses: safe full refresh and append.

Refresh. One aggregate over the parsed records profiles the declared
date columns, counts values that would not cast to the target's types, and fails on
any malformed record. Records are parsed again when they are written, which costs less
than a copy of the whole extract. Only then are the typed rows staged as Parquet, and the
target is overwritten from the staged copy; a load that fails at any step before
that leaves the target's rows as they were.

Append. Rows are typed to the target (or, for a missing target, to the types their
text implies) and appended in one write job, which commits all of its rows or none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.catalog import staged
from ledgerlake.functions.dates import DATE_FORMATS, best_format, fits_format_sql, with_date_parts
from ledgerlake.functions.nulls import normalize_null_tokens
from ledgerlake.operators.dates import apply_date_formats
from ledgerlake.operators.infer import apply_types, infer_column_types
from ledgerlake.operators.schema import cast_strict, conform, plain_number
from ledgerlake.operators.sinks import create_or_append, replace_rows, table_exists
from ledgerlake.plans.extracts import LoadSpec, bind_text, require_clean
from ledgerlake.sources.records import ExtractScan


class LoadError(RuntimeError):
    """A load that was refused before it changed its target."""


def prepare_typed(
    text: DataFrame,
    target: T.StructType,
    date_columns: Sequence[str],
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Profile dates and check casts in one aggregate; return the typed plan.

    Raises :class:`LoadError` naming the columns with values that do not cast.
    """
    chosen = choose_date_formats(text, target, date_columns, formats)
    return conform(apply_date_formats(text, chosen), target, strict=False)


def choose_date_formats(
    text: DataFrame, target: T.StructType, date_columns: Sequence[str], formats: Sequence[str] = DATE_FORMATS
) -> dict[str, str | None]:
    """The layout that each date column takes; raises :class:`LoadError` as ``prepare_typed``."""
    return _best_layouts(count_date_texts(text, target, date_columns), text, target, date_columns, formats)


def _dates_and_checked(text: DataFrame, target: T.StructType, date_columns: Sequence[str]) -> tuple[list[str], list[T.StructField]]:
    present = set(text.columns)
    dates = [c for c in date_columns if c in present]
    return dates, [f for f in target.fields if f.name in present and f.name not in dates and not isinstance(f.dataType, T.StringType)]


def count_date_texts(text: DataFrame, target: T.StructType, date_columns: Sequence[str]) -> DataFrame:
    """Each combination of date texts with the number of its rows (``texts``) and, for the k-th
    other column that is cast, of its values that do not cast (``c{k}``). Extracts repeat few
    dates, so whatever depends on date texts is cheap to work out from these rows."""
    dates, checked = _dates_and_checked(text, target, date_columns)
    failed = []
    for k, f in enumerate(checked):
        col = F.col(f"`{f.name}`")
        fails = col.isNotNull() & cast_strict(col, T.StringType(), f.dataType, f.name, strict=False).isNull()
        if plain_number(f.dataType):
            fails = ~col.rlike(plain_number(f.dataType)) & fails
        failed.append(F.count_if(fails).alias(f"c{k}"))
    return text.groupBy(*[F.col(f"`{c}`") for c in dates]).agg(F.count(F.lit(1)).alias("texts"), *failed)


def _best_layouts(
    counted: DataFrame, text: DataFrame, target: T.StructType, date_columns: Sequence[str], formats: Sequence[str]
) -> dict[str, str | None]:
    dates, checked = _dates_and_checked(text, target, date_columns)
    if not dates and not checked:
        return {}
    counts = ["texts", *[f"c{k}" for k in range(len(checked))]]
    fits = [
        F.expr(f"sum(CASE WHEN {fits_format_sql(i, fmt)} THEN texts ELSE 0 END)").alias(f"d{i}_{j}")
        for i in range(len(dates))
        for j, fmt in enumerate(formats)
    ]
    row = with_date_parts(counted, dates, keep=counts).agg(*fits, *[F.sum(c).alias(c) for c in counts]).first()
    failing = [f.name for k, f in enumerate(checked) if row[f"c{k}"]]
    if failing:
        raise LoadError(f"values that cannot be cast in columns {failing}")
    return {c: best_format({fmt: row[f"d{i}_{j}"] for j, fmt in enumerate(formats)}, formats) for i, c in enumerate(dates)}


def lost_values(counted: DataFrame, chosen: dict[str, str | None]) -> DataFrame:
    """``(column_name, value, row_count)``: the date texts of ``count_date_texts`` that become
    null in the layouts ``chosen``, exactly as they stand in the extract."""
    if not chosen:
        return counted.sparkSession.createDataFrame([], "column_name string, value string, row_count bigint")
    names = list(chosen)
    kept = counted.select(*names, "texts", *[F.col(name).alias(f"text{i}") for i, name in enumerate(names)])
    pairs = [
        F.struct(F.lit(name).alias("column_name"), F.when(F.col(name).isNull(), F.col(f"text{i}")).alias("value")) for i, name in enumerate(names)
    ]
    lost = apply_date_formats(kept, chosen).select("texts", F.explode(F.array(*pairs)).alias("lost")).select("texts", "lost.*")
    return lost.where("value IS NOT NULL").groupBy("column_name", "value").agg(F.sum("texts").alias("row_count"))


def refresh_table(
    spark: SparkSession,
    scan: ExtractScan,
    spec: LoadSpec,
    table: str,
    formats: Sequence[str] = DATE_FORMATS,
    skip_failed: bool = False,
) -> int:
    """Replace ``table`` with the records of ``scan``; returns the rows written.

    A malformed file, or one with a foreign header, fails the load, or with ``skip_failed``
    is left out (the caller reports ``scan.failures``)."""
    columns = spark.table(table).columns
    records = scan.for_columns(columns).good_records() if skip_failed else require_clean(scan)
    return refresh_from_records(records, spec, table, formats)[0]


def refresh_from_records(
    records: DataFrame, spec: LoadSpec, table: str, formats: Sequence[str] = DATE_FORMATS, keep_lost: bool = False
) -> tuple[int, DataFrame | None]:
    """Replace ``table`` with ``records``. Returns the rows written and, with ``keep_lost``, the
    values that became null because they are no dates (see ``lost_values``)."""
    target = records.sparkSession.table(table).schema
    columns = [f.name for f in target.fields]
    text = normalize_null_tokens(bind_text(records, columns), spec.null_tokens)
    dates = [c for c in spec.date_columns if c in columns]
    counted = count_date_texts(text, target, dates)
    if keep_lost:
        counted = staged(counted, "date-texts")
    chosen = _best_layouts(counted, text, target, dates, formats)
    lost = lost_values(counted, chosen) if keep_lost else None
    return replace_rows(conform(apply_date_formats(text, chosen), target, strict=False), table), lost


def append_records(
    spark: SparkSession,
    records: DataFrame,
    spec: LoadSpec,
    table: str,
) -> tuple[int, bool]:
    """Append bound text records to ``table``; create it from the inferred types of
    these records if missing. Returns (rows appended, created)."""
    text = normalize_null_tokens(records, spec.null_tokens)
    if table_exists(spark, table):
        typed = conform(text, spark.table(table).schema)
    else:
        typed = apply_types(text, infer_column_types(text, null_tokens=()))
    counter = Observation("appended")
    created = create_or_append(typed.observe(counter, F.count(F.lit(1)).alias("rows")), table)
    return int(counter.get["rows"]), created
