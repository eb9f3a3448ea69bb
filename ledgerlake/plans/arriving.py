"""Column types and date formats of extracts, kept current file by file.

Each file leaves counts of what its values could be. Types follow from the sums of these
counts, so a new file is typed without reading the earlier ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import DATE_FORMATS, fits_format_sql, with_date_parts
from ledgerlake.functions.nulls import null_token_to_null
from ledgerlake.functions.types import decided_type, type_evidence
from ledgerlake.operators.sinks import create_or_append, table_exists
from ledgerlake.plans.raw import dialect_groups, extract_of, scan_extracts
from ledgerlake.sources.records import ExtractScan

_KEY = ("file_name", "column_name")
_DATES = {f"date{i}": fmt for i, fmt in enumerate(DATE_FORMATS)}


def _evidence(scan: ExtractScan) -> DataFrame:
    """One row of counts per good file and column name of its header, also without records."""
    value = null_token_to_null(F.col("value")).alias("value")
    values = scan.fields().select("file_name", F.col("field_name").alias("column_name"), value)
    good = scan.files.join(scan.failures, "file_name", "left_anti")
    headers = good.select("file_name", F.explode("header").alias("column_name"), F.lit(None).cast("string").alias("value"))
    parts = with_date_parts(values.unionByName(headers), ["value"], keep=(*_KEY, "value"))
    counts = {**type_evidence(F.col("value")), **{name: F.expr(f"count_if({fits_format_sql(0, fmt)})") for name, fmt in _DATES.items()}}
    return parts.groupBy(*_KEY).agg(*[count.alias(name) for name, count in counts.items()])


def add_files(lines: DataFrame, table: str) -> None:
    """Store in ``table`` what the files in ``lines (file_name, line_no, line)`` contribute.
    Files that fail are left out, and files that ``table`` already knows are not read again."""
    if table_exists(lines.sparkSession, table):
        known = lines.sparkSession.table(table).select("file_name").distinct()
        lines = lines.join(known, "file_name", "left_anti")
    found = [_evidence(scan_extracts(lines, names, dialect)) for dialect, names in dialect_groups().items()]
    create_or_append(reduce(DataFrame.unionByName, found), table)


def types_by_file(evidence: DataFrame) -> DataFrame:
    """``(file_name, column_name, non_null, inferred_type, date_format)``: for each column of each
    file, what all files of its kind up to this one, by name, say together. ``evidence`` holds the
    rows stored by :func:`add_files`."""
    so_far = Window.partitionBy(extract_of(F.col("file_name")), "column_name").orderBy("file_name")
    sums = evidence.select(*_KEY, *[F.sum(c).over(so_far).alias(c) for c in evidence.columns if c not in _KEY])
    most = F.greatest(*_DATES)
    date_format = F.when(most > 0, F.coalesce(*[F.when(F.col(name) == most, fmt) for name, fmt in _DATES.items()]))
    return sums.select(*_KEY, "non_null", decided_type(F.col).alias("inferred_type"), date_format.alias("date_format"))
