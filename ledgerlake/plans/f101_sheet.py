"""Computing the form 101 turnover sheet from the staging layer.

For every month and ledger account (the first five digits of an account number):

* ``balance_in``: closing balances of the day before the month starts,
* ``turn_deb`` / ``turn_cre``: the month's debit and credit postings,
* ``balance_out``: closing balances of the month's last day,

each split into ``_rub`` (rouble accounts), ``_val`` (other currencies, converted at
the latest rate) and ``_total``. Account attributes come from the
account version in force on the day; days before an account's first version take that
version, and rows of accounts without any version are reported as roubles under the
ledger account ``00000``, so no amount is lost. Chapter and characteristic come from the
ledger chart version in force at the month start. The ``r_`` columns stay null.

Plan shape for large inputs: either side of a posting takes its account's ledger account
and currency where it is read, as long as the accounts are few enough to be sent to all
tasks. Only sums per ledger account, currency and day are then shuffled and converted, not
one row per account and day. Exchange rates are expanded to one row per currency and day of
the data and joined by equality. Spark picks the joins from measured sizes.
Conflicting rows for the same key are resolved deterministically: exact copies count
once; a rate holds until the next begins, and the larger of two that begin on one day
wins; of two balances of one account and day the larger wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.f101 import RUB_CODES
from ledgerlake.plans.turnovers import AMOUNT_TYPE, FIRST_DAY, in_force, posting_sides, rates_by_day, versions
from ledgerlake.schemas import DM_F101_ROUND_F

#: Ledger account of rows whose account is not in the account table.
UNKNOWN_ACCOUNT = "00000"


def _rub_val(amount: Column, rub: Column, rate: Column) -> tuple[Column, Column]:
    zero = F.lit(0).cast(AMOUNT_TYPE)
    rub_part = F.when(rub, amount).otherwise(zero)
    exact = amount.cast("decimal(24,8)") * rate.cast("decimal(13,6)")  # 38 digits hold the product
    val_part = F.when(rub, zero).otherwise(exact)
    return rub_part, val_part


def _with_account(daily: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach ledger account, rouble flag and currency to ``(account_rk, day, ...)``."""
    acc = accounts.select(
        F.col("account_rk").alias("acc_rk"),
        F.substring("account_number", 1, 5).alias("ledger"),
        F.col("currency_code").isin(list(RUB_CODES)).alias("rub"),
        "currency_rk",
        "data_actual_date",
    ).dropDuplicates(["acc_rk", "data_actual_date"])
    acc = versions(acc, "acc_rk", "data_actual_date", FIRST_DAY)
    joined = daily.join(acc, (F.col("account_rk") == F.col("acc_rk")) & in_force(F.col("day")), "left")
    return joined.select(
        *daily.columns,
        F.coalesce("ledger", F.lit(UNKNOWN_ACCOUNT)).alias("ledger_account"),
        F.coalesce("rub", F.lit(True)).alias("rub"),
        "currency_rk",
    )


def _with_rate(daily: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach the day's rate; ``rates`` holds one row per currency and day."""
    return daily.join(rates, (daily["currency_rk"] == rates["rate_currency_rk"]) & (daily["day"] == rates["rate_day"]), "left")


def compute_sheet(
    balances: DataFrame,
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """The form 101 sheet from typed staging tables (see the module docstring)."""
    balances = balances.where(F.col("on_date").isNotNull())
    days = postings.select(F.col("oper_date").alias("day")).union(balances.select("on_date"))
    rate_dim = rates_by_day(rates, days)
    moved = _with_account(posting_sides(postings), accounts).groupBy("ledger_account", "rub", "currency_rk", "day")
    t = _with_rate(moved.agg(F.sum("deb").alias("deb"), F.sum("cre").alias("cre")), rate_dim)
    deb_rub, deb_val = _rub_val(F.col("deb"), F.col("rub"), F.col("rate"))
    cre_rub, cre_val = _rub_val(F.col("cre"), F.col("rub"), F.col("rate"))
    turns = t.groupBy("ledger_account", F.trunc("day", "month").alias("from_date")).agg(
        F.sum(deb_rub).alias("turn_deb_rub"),
        F.sum(deb_val).alias("turn_deb_val"),
        F.sum(cre_rub).alias("turn_cre_rub"),
        F.sum(cre_val).alias("turn_cre_val"),
    )

    daily_bal = (
        balances
        .groupBy("account_rk", F.col("on_date").alias("day"))
        .agg(F.max("balance_out").alias("bal"))
    )
    b = _with_rate(_with_account(daily_bal, accounts), rate_dim)
    bal_rub, bal_val = _rub_val(F.col("bal"), F.col("rub"), F.col("rate"))
    by_day = b.groupBy("ledger_account", "day").agg(F.sum(bal_rub).alias("rub"), F.sum(bal_val).alias("val"))
    opening = by_day.where(F.dayofmonth(F.date_add("day", 1)) == 1).select(
        "ledger_account",
        F.date_add("day", 1).alias("from_date"),
        F.col("rub").alias("balance_in_rub"),
        F.col("val").alias("balance_in_val"),
    )
    closing = by_day.where(F.col("day") == F.last_day("day")).select(
        "ledger_account",
        F.trunc("day", "month").alias("from_date"),
        F.col("rub").alias("balance_out_rub"),
        F.col("val").alias("balance_out_val"),
    )
    sheet = turns.join(opening, ["ledger_account", "from_date"], "full_outer").join(
        closing, ["ledger_account", "from_date"], "full_outer"
    )

    chart = versions(
        ledger.select(
            F.col("ledger_account").cast("string").alias("chart_account"), "chapter", "characteristic", "start_date", "end_date"
        ).dropDuplicates(["chart_account", "start_date"]),
        "chart_account",
        "start_date",
    )
    open_then = F.col("end_date").isNull() | (F.col("from_date") <= F.col("end_date"))
    sheet = sheet.join(
        chart, (F.col("ledger_account") == F.col("chart_account")) & in_force(F.col("from_date")) & open_then, "left"
    )

    out = {"from_date": F.col("from_date"), "to_date": F.last_day("from_date")}
    for m in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
        rub = F.coalesce(F.col(f"{m}_rub"), F.lit(0)).cast(AMOUNT_TYPE)
        val = F.coalesce(F.col(f"{m}_val"), F.lit(0)).cast(AMOUNT_TYPE)
        out[f"{m}_rub"], out[f"{m}_val"], out[f"{m}_total"] = rub, val, (rub + val).cast(AMOUNT_TYPE)
    cols = []
    for f in DM_F101_ROUND_F.fields:
        if f.name in out:
            cols.append(out[f.name].cast(f.dataType).alias(f.name))
        elif f.name.startswith("r_"):
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return sheet.select(*cols)
