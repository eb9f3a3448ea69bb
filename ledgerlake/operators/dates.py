"""Date normalisation of whole tables.

Each text column takes the one layout that parses the most of its non-null values
(ties to the earlier layout of ``DATE_FORMATS``). The counts come from one
aggregate over the table, so only a single row of counts reaches the driver and the
result does not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import DATE_FORMATS, best_format, convert_sql, fits_format_sql, with_date_parts
from ledgerlake.operators.schema import columns_of_type


@dataclass(frozen=True)
class ColumnDates:
    """What the profile says about one text column."""

    column: str
    non_null: int
    parsed: dict[str, int]

    @property
    def date_format(self) -> str | None:
        return best_format(self.parsed)

    @property
    def convertible(self) -> bool:
        fmt = self.date_format
        return self.non_null > 0 and fmt is not None and self.parsed[fmt] == self.non_null


def _profile_aggs(columns: Sequence[str], formats: Sequence[str]) -> list[str]:
    aggs = []
    for i, _ in enumerate(columns):
        aggs.append(f"count_if(v{i}) AS n{i}")
        for j, fmt in enumerate(formats):
            aggs.append(f"count_if({fits_format_sql(i, fmt)}) AS p{i}_{j}")
    return aggs


def profile_row(df: DataFrame, columns: Sequence[str], formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """The one-row aggregate of value counts (``n{i}``) and parsed counts (``p{i}_{j}``)."""
    return with_date_parts(df, columns).groupBy().agg(*[F.expr(a) for a in _profile_aggs(columns, formats)])


def profile_frame(df: DataFrame, columns: Sequence[str] | None = None, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """One row per column and layout: column_name, date_format, parsed, non_null."""
    columns = list(columns) if columns is not None else columns_of_type(df, "string")
    if not columns:
        schema = "column_name string, date_format string, parsed bigint, non_null bigint"
        return df.sparkSession.createDataFrame([], schema)
    row = profile_row(df, columns, formats)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(fmt).alias("date_format"),
            F.col(f"p{i}_{j}").alias("parsed"),
            F.col(f"n{i}").alias("non_null"),
        )
        for i, c in enumerate(columns)
        for j, fmt in enumerate(formats)
    ]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def profile_dates(df: DataFrame, columns: Sequence[str] | None = None, formats: Sequence[str] = DATE_FORMATS) -> dict[str, ColumnDates]:
    """Run the profile aggregate and return it per column (one row to the driver)."""
    columns = list(columns) if columns is not None else columns_of_type(df, "string")
    if not columns:
        return {}
    row = profile_row(df, columns, formats).first()
    return {
        c: ColumnDates(c, row[f"n{i}"], {fmt: row[f"p{i}_{j}"] for j, fmt in enumerate(formats)})
        for i, c in enumerate(columns)
    }


def apply_date_formats(df: DataFrame, chosen: dict[str, str | None]) -> DataFrame:
    """Replace each column of ``chosen`` by its parse in the chosen layout
    (timestamps without time zone; all null when the layout is None)."""
    if not chosen:
        return df
    converted = {c: convert_sql(c, fmt) if fmt else "CAST(NULL AS TIMESTAMP_NTZ)" for c, fmt in chosen.items()}
    return df.selectExpr(*[f"{converted[c]} AS `{c}`" if c in chosen else f"`{c}`" for c in df.columns])


def normalize_date_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    mode: str = "detect",
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Convert date text columns to timestamps.

    ``mode="detect"`` converts a column only if it has a value and every non-null
    value parses in its layout; ``mode="coerce_all"`` converts every candidate
    column, nulling what does not parse; ``mode="declared"`` converts the given
    columns and nulls their unparseable values. Candidates are ``columns`` or all
    string columns.
    """
    if mode not in ("detect", "coerce_all", "declared"):
        raise ValueError(f"unknown mode {mode!r}")
    profile = profile_dates(df, columns, formats)
    if mode == "detect":
        chosen = {c: p.date_format for c, p in profile.items() if p.convertible}
    else:
        chosen = {c: p.date_format for c, p in profile.items()}
    return apply_date_formats(df, chosen)
