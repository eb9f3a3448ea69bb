"""Jobs and reports that run directly on a folder of source tables.

Each function takes ``(spark, source_dir)``, where ``source_dir`` holds the
warehouse's tables as Parquet (``<name>.parquet``): the extracts with their field
text, ``extract_lines`` with raw extract files line by line, the form 101 mart and
the run log events. Each returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.catalog import materialize
from ledgerlake.functions.dates import DATE_FORMATS, parse_dates_lenient
from ledgerlake.functions.nulls import normalize_null_tokens
from ledgerlake.functions.text import decimal_text, timestamp_text
from ledgerlake.operators import runlog
from ledgerlake.operators.dates import normalize_date_columns, profile_frame
from ledgerlake.operators.infer import inferred_types_frame
from ledgerlake.operators.overlaps import overlapping_runs
from ledgerlake.operators.references import check_reference
from ledgerlake.operators.schema import conform, select_columns_by_type
from ledgerlake.plans import deals, f101, raw
from ledgerlake.plans.balance_checks import balance_gaps
from ledgerlake.plans.extracts import SPECS, STAGING_SPECS, LoadSpec
from ledgerlake.plans.f101_sheet import compute_sheet
from ledgerlake.plans.loads import prepare_typed
from ledgerlake.plans.turnovers import account_turnovers
from ledgerlake.schemas import F101_AMOUNT_COLUMNS, schema_of
from ledgerlake.sources.records import COMMA_CP1251, COMMA_UTF8, SEMICOLON_CP1252, SEMICOLON_UTF8

# The text extracts that are typed and loaded, in load order.
EXTRACT_TABLES = (
    "ft_posting_f", "ft_balance_f", "md_account_d", "md_currency_d",
    "md_exchange_rate_d", "md_ledger_account_s", "product", "deal_info",
)


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table of ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Every row and column of a catalog table, or of a Parquet table at a path."""
    if "/" in table or table.endswith(".parquet"):
        return spark.read.parquet(table)
    return spark.table(table)


def f101_mart_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole form 101 mart, all 29 columns, repeated rows kept."""
    return scan_table(spark, f"{source_dir.rstrip('/')}/dm_f101_round_f.parquet")


def f101_totals_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total columns against their rouble and currency parts, per month and measure."""
    return f101.check_totals(source_table(spark, source_dir, "dm_f101_round_f"))


def f101_amount_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct amount of the mart with the text the export writes for it."""
    mart = source_table(spark, source_dir, "dm_f101_round_f")
    values = mart.select(F.explode(F.array(*[F.col(c) for c in F101_AMOUNT_COLUMNS])).alias("value"))
    distinct = values.where(F.col("value").isNotNull()).distinct()
    return distinct.select("value", decimal_text(F.col("value")).alias("text"))


def run_timestamp_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct run event time with the text the export writes for it."""
    ts = source_table(spark, source_dir, "run_events").select("ts").distinct()
    return ts.select("ts", timestamp_text(F.col("ts")).alias("text"))


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "run_events")


def etl_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging load runs in the load log layout."""
    return runlog.load_log_view(_events(spark, source_dir))


def export_import_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form 101 export and import runs in the export-import log layout."""
    return runlog.export_import_log_view(_events(spark, source_dir))


def open_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs that started and never recorded an end."""
    return runlog.unfinished_runs(_events(spark, source_dir))


def job_run_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs, outcomes, rows written and mean duration per job."""
    return runlog.run_stats_by_job(_events(spark, source_dir))


def runs_open_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of one job that were open at the same time, and with how many others."""
    return overlapping_runs(_events(spark, source_dir))


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "extract_lines")


def semicolon_utf8_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text fields of the ';' UTF-8 extract files (postings and accounts)."""
    return raw.scan_extracts(_lines(spark, source_dir), ["ft_posting_f", "md_account_d"], SEMICOLON_UTF8).fields()


def comma_utf8_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text fields of the ',' UTF-8 extract files (form 101 hand-overs)."""
    return raw.scan_extracts(_lines(spark, source_dir), ["dm_f101_round_f_v2"], COMMA_UTF8).fields()


def cp1252_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text fields of the ';' Windows-1252 extract files (currencies)."""
    return raw.scan_extracts(_lines(spark, source_dir), ["md_currency_d"], SEMICOLON_CP1252).fields()


def cp1251_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text fields of the ',' Windows-1251 extract files (deals and products)."""
    return raw.scan_extracts(_lines(spark, source_dir), ["deal_info", "product"], COMMA_CP1251).fields()


def malformed_extract_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed records of every raw extract file, with the reason."""
    return raw.malformed_records(_lines(spark, source_dir))


def failed_extract_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw extract files that scans and loads leave out, with the reason."""
    return raw.failed_files(_lines(spark, source_dir))


def deals_without_null_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deal extract with its missing-value markers turned into nulls."""
    return normalize_null_tokens(source_table(spark, source_dir, "deal_info"))


def extract_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The inferred type of every text column of the eight extracts."""
    frames = [
        inferred_types_frame(source_table(spark, source_dir, t)).select(
            F.lit(t).alias("table_name"), "column_name", "inferred_type"
        )
        for t in EXTRACT_TABLES
    ]
    return _union(frames)


def deal_text_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deal extract's text columns only: the date-normalisation candidates."""
    return select_columns_by_type(source_table(spark, source_dir, "deal_info"), "string")


def date_texts_parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct date text of balances, postings and deals, parsed leniently."""
    texts = (
        source_table(spark, source_dir, "ft_balance_f").select(F.col("on_date").alias("value"))
        .unionByName(source_table(spark, source_dir, "ft_posting_f").select(F.col("oper_date").alias("value")))
        .unionByName(source_table(spark, source_dir, "deal_info").select(F.col("deal_start_date").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return texts.select("value", parse_dates_lenient(F.col("value")).alias("parsed"))


def deals_dates_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deal extract with its pure date columns converted to timestamps."""
    return normalize_date_columns(source_table(spark, source_dir, "deal_info"), mode="detect")


def accounts_dates_coerced(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every text column of the accounts extract coerced to timestamps."""
    return normalize_date_columns(source_table(spark, source_dir, "md_account_d"), mode="coerce_all")


ACCOUNT_TARGET = schema_of(
    "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
    "char_type string, currency_rk bigint, currency_code string, branch_code string"
)


def accounts_conformed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The accounts extract bound by name to an account table with a branch code."""
    return conform(source_table(spark, source_dir, "md_account_d"), ACCOUNT_TARGET)


def extract_date_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per text column of each extract and date layout, the values it parses."""
    frames = [
        profile_frame(source_table(spark, source_dir, t), formats=DATE_FORMATS)
        .where(F.col("parsed") > 0)
        .select(F.lit(t).alias("table_name"), "column_name", "date_format", "parsed", "non_null")
        for t in EXTRACT_TABLES
    ]
    return _union(frames)


def extract_date_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per text column that holds some date: its best layout and whether every
    value fits it."""
    profile = extract_date_profile(spark, source_dir)
    rank = F.array_position(F.array(*[F.lit(f) for f in DATE_FORMATS]), F.col("date_format"))
    best = profile.groupBy("table_name", "column_name").agg(
        F.max_by(
            F.struct("date_format", "parsed", "non_null"),
            F.struct(F.col("parsed"), -rank),
        ).alias("b")
    )
    return best.select(
        "table_name",
        "column_name",
        "b.date_format",
        "b.parsed",
        "b.non_null",
        (F.col("b.parsed") == F.col("b.non_null")).alias("convertible"),
    )


def typed_source(spark: SparkSession, source_dir: str, spec: LoadSpec) -> DataFrame:
    """A source extract typed as its load would type it, without writing."""
    text = source_table(spark, source_dir, spec.name)
    cleared = normalize_null_tokens(text, spec.null_tokens)
    return prepare_typed(cleared, spec.schema, spec.date_columns)


def f101_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The form 101 sheet computed from balances, postings, accounts, rates and the
    ledger chart, typed as the staging load types them."""
    # Each input feeds several branches (turnovers, opening and closing balances),
    # so it is typed once and materialised rather than re-parsed per branch.
    typed = {
        s.name: materialize(typed_source(spark, source_dir, s)) for s in STAGING_SPECS if s.name != "md_currency_d"
    }
    return compute_sheet(
        typed["ft_balance_f"], typed["ft_posting_f"], typed["md_account_d"], typed["md_exchange_rate_d"],
        typed["md_ledger_account_s"],
    )


def account_turnovers_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's daily debit and credit turnover, in its own currency and in roubles."""
    names = ("ft_posting_f", "md_account_d", "md_exchange_rate_d")
    return account_turnovers(*[typed_source(spark, source_dir, SPECS[name]) for name in names])


def account_balance_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each recorded account balance is off from the one before it and the postings since."""
    names = ("ft_balance_f", "ft_posting_f", "md_account_d")
    return balance_gaps(*[typed_source(spark, source_dir, SPECS[name]) for name in names])


def deal_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The appended deals without repeats, each version closed when the next begins."""
    return deals.deal_history(source_table(spark, source_dir, "deal_info"))


def monthly_deal_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deals in force at each month's end, per product: their number and total sum."""
    return deals.deal_portfolio(source_table(spark, source_dir, "deal_info"), source_table(spark, source_dir, "product"))


def warehouse_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many keys of each table find no parent row, one row per reference. Run before
    reports, which lose or misplace what has no parent."""
    found = [
        check_reference(source_table(spark, source_dir, child), child, column, source_table(spark, source_dir, parent), parent_column)
        for child, column, parent, parent_column in (
            ("ft_posting_f", "credit_account_rk", "md_account_d", "account_rk"),
            ("ft_posting_f", "debit_account_rk", "md_account_d", "account_rk"),
            ("ft_balance_f", "account_rk", "md_account_d", "account_rk"),
            ("deal_info", "account_rk", "md_account_d", "account_rk"),
            ("ft_balance_f", "currency_rk", "md_currency_d", "currency_rk"),
            ("md_account_d", "currency_rk", "md_currency_d", "currency_rk"),
            ("md_exchange_rate_d", "currency_rk", "md_currency_d", "currency_rk"),
            ("deal_info", "product_rk", "product", "product_rk"),
        )
    ]
    numbers, chart = source_table(spark, source_dir, "md_account_d"), source_table(spark, source_dir, "md_ledger_account_s")
    ledger_code = F.substring("account_number", 1, 5)
    found.append(check_reference(numbers, "md_account_d", "account_number", chart, "ledger_account", ledger_code))
    return _union(found)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


