"""Extract specs and the typed read every load shares.

A load reads an extract (files, or their lines already in a table), parses its
records, binds fields to the target columns by header name, clears missing-value
markers, normalises the declared date columns to each column's best layout, and
casts to the target types. The five loaders of the original jobs differ only in
these spec values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas
from ledgerlake.functions.nulls import NULL_TOKENS
from ledgerlake.sources.lines import read_text
from ledgerlake.sources.records import COMMA_CP1251, COMMA_UTF8, SEMICOLON_CP1252, SEMICOLON_UTF8, Dialect, ExtractScan, FileScan, is_foreign_header


@dataclass(frozen=True)
class LoadSpec:
    """How one extract is read and typed, and which table it loads."""

    name: str
    dialect: Dialect
    schema: T.StructType
    layer: str
    date_columns: tuple[str, ...] = ()
    null_tokens: tuple[str, ...] = field(default=NULL_TOKENS)

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _dates_of(schema: T.StructType) -> tuple[str, ...]:
    return tuple(f.name for f in schema.fields if isinstance(f.dataType, (T.DateType, T.TimestampNTZType, T.TimestampType)))


STAGING_SPECS: tuple[LoadSpec, ...] = (
    LoadSpec("ft_balance_f", SEMICOLON_UTF8, schemas.FT_BALANCE_F, "ds", _dates_of(schemas.FT_BALANCE_F)),
    LoadSpec("ft_posting_f", SEMICOLON_UTF8, schemas.FT_POSTING_F, "ds", _dates_of(schemas.FT_POSTING_F)),
    LoadSpec("md_account_d", SEMICOLON_UTF8, schemas.MD_ACCOUNT_D, "ds", _dates_of(schemas.MD_ACCOUNT_D)),
    LoadSpec("md_currency_d", SEMICOLON_CP1252, schemas.MD_CURRENCY_D, "ds", _dates_of(schemas.MD_CURRENCY_D)),
    LoadSpec("md_exchange_rate_d", SEMICOLON_UTF8, schemas.MD_EXCHANGE_RATE_D, "ds", _dates_of(schemas.MD_EXCHANGE_RATE_D)),
    LoadSpec("md_ledger_account_s", SEMICOLON_UTF8, schemas.MD_LEDGER_ACCOUNT_S, "ds", _dates_of(schemas.MD_LEDGER_ACCOUNT_S)),
)
# The rd layer and the form 101 import have no date step: ISO text is cast directly.
# Both keep text as it stands: a product may be called NA, and only empty fields are null.
PRODUCT_SPEC = LoadSpec("product", COMMA_CP1251, schemas.PRODUCT, "rd", null_tokens=("",))
DEAL_INFO_SPEC = LoadSpec("deal_info", COMMA_CP1251, schemas.DEAL_INFO, "rd")
F101_V2_SPEC = LoadSpec("dm_f101_round_f_v2", COMMA_UTF8, schemas.DM_F101_ROUND_F, "dm", null_tokens=("",))

SPECS = {s.name: s for s in (*STAGING_SPECS, PRODUCT_SPEC, DEAL_INFO_SPEC, F101_V2_SPEC)}


def scan_files(spark: SparkSession, paths: str | Sequence[str], dialect: Dialect) -> ExtractScan:
    """Parse extract files (paths, globs or folders)."""
    return FileScan(read_text(spark, paths), dialect)


def require_clean(scan: ExtractScan) -> DataFrame:
    """Records of a scan, failing at write time if any record is malformed."""
    return scan.checked_records()


def bind_text(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Record fields bound to ``columns`` by each file's header names. A column that a file
    lacks is null. A header with an unknown, empty or repeated name fails the load: the
    file has another separator or belongs to another table."""
    message = F.concat(F.lit("unknown or repeated column in the header: "), F.array_join("header", "|", ""))
    checked = records.where(F.when(is_foreign_header(columns), F.raise_error(message).cast("boolean")).otherwise(True))
    return checked.select(*header_fields(columns))


def header_fields(columns: Sequence[str]) -> list[Column]:
    """The record fields named ``columns`` in their file's header."""
    return [F.get(F.col("fields"), F.array_position(F.col("header"), F.lit(c)).cast("int") - 1).alias(c) for c in columns]
