"""Column definitions of the warehouse tables the jobs load.

These are the target tables' own definitions: loads bind extract fields to them by
name and cast to these types. ``date_columns`` of a spec are the columns whose text
goes through date normalisation before the cast.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def type_of(name: str) -> T.DataType:
    """A flat Spark type from its SQL name (``decimal(p,s)`` included)."""
    name = name.strip().lower()
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE[name]


def schema_of(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type, ..."``."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        col, typ = part.strip().split(None, 1)
        fields.append(T.StructField(col, type_of(typ)))
    return T.StructType(fields)


_schema = schema_of


AMOUNT = "decimal(23,8)"

FT_BALANCE_F = _schema(f"on_date date, account_rk bigint, currency_rk bigint, balance_out {AMOUNT}")
FT_POSTING_F = _schema(
    f"oper_date date, credit_account_rk bigint, debit_account_rk bigint, credit_amount {AMOUNT}, debit_amount {AMOUNT}"
)
MD_ACCOUNT_D = _schema(
    "account_rk bigint, account_number string, char_type string, currency_rk bigint, currency_code string, "
    "data_actual_date date, data_actual_end_date date"
)
MD_CURRENCY_D = _schema(
    "currency_rk bigint, data_actual_date date, data_actual_end_date date, currency_code string, "
    "code_iso_char string, currency_name string"
)
MD_EXCHANGE_RATE_D = _schema(
    f"data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource {AMOUNT}, code_iso_num string"
)
MD_LEDGER_ACCOUNT_S = _schema(
    "ledger_account bigint, chapter string, chapter_name string, section_number bigint, section_name string, "
    "subsection_name string, ledger1_account bigint, ledger1_account_name string, ledger_account_name string, "
    "characteristic string, start_date date, end_date date"
)
PRODUCT = _schema("product_rk bigint, product_name string, effective_from_date date, effective_to_date date")

# Deals are appended with the types inference gives their extract (dates stay text).
DEAL_INFO = _schema(
    "deal_rk bigint, deal_num string, deal_name string, deal_sum double, client_rk bigint, account_rk bigint, "
    "agreement_rk bigint, deal_start_date string, department_rk bigint, product_rk bigint, deal_type_cd string, "
    "effective_from_date string, effective_to_date string"
)

F101_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
F101_PARTS = ("rub", "val", "total")
F101_AMOUNT_COLUMNS = tuple(
    name for m in F101_MEASURES for p in F101_PARTS for name in (f"{m}_{p}", f"r_{m}_{p}")
)
DM_F101_ROUND_F = T.StructType(
    [
        T.StructField("from_date", T.DateType()),
        T.StructField("to_date", T.DateType()),
        T.StructField("chapter", T.StringType()),
        T.StructField("ledger_account", T.StringType()),
        T.StructField("characteristic", T.StringType()),
        *[T.StructField(c, T.DecimalType(23, 8)) for c in F101_AMOUNT_COLUMNS],
    ]
)
