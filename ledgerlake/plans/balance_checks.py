"""Checks recorded account balances against the postings between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.plans.turnovers import AMOUNT_TYPE, FIRST_DAY, in_force, posting_sides, versions

#: Kinds of accounts: debits add to active ones (also written with a Latin A), credits to passive ones.
ACTIVE, PASSIVE = ("А", "A"), ("П",)


def balance_gaps(balances: DataFrame, postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each recorded balance that has an earlier one, and how far it is off from that balance
    rolled forward with the postings since: account_rk, on_date, balance_out, previous_date,
    previous_balance, debit_amount, credit_amount, difference.

    Of several balances of one day the larger counts. The account version that began last up to
    the day tells whether the account is active or passive; without either, the difference is null.
    Balances and postings are reduced together to one row per account and day, so that a busy
    account costs a row a day, and running sums replace a join by date range.
    """
    recorded = balances.where("on_date IS NOT NULL AND balance_out IS NOT NULL AND account_rk IS NOT NULL")
    none = F.lit(None).cast(AMOUNT_TYPE)
    days = recorded.select("account_rk", F.col("on_date").alias("day"), "balance_out", none.alias("deb"), none.alias("cre")).unionByName(
        posting_sides(postings).select("account_rk", "day", none.alias("balance_out"), "deb", "cre")
    )
    days = days.groupBy("account_rk", "day").agg(F.max("balance_out").alias("balance_out"), F.sum("deb").alias("deb"), F.sum("cre").alias("cre"))
    by_day = Window.partitionBy("account_rk").orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = days.select(
        "account_rk", "day", "balance_out", *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in ("deb", "cre")]
    ).where("balance_out IS NOT NULL")
    rolled = summed.select(
        "account_rk", F.col("day").alias("on_date"), "balance_out",
        F.lag("day").over(by_day).alias("previous_date"),
        F.lag("balance_out").over(by_day).alias("previous_balance"),
        (F.col("deb") - F.lag("deb").over(by_day)).cast(AMOUNT_TYPE).alias("debit_amount"),
        (F.col("cre") - F.lag("cre").over(by_day)).cast(AMOUNT_TYPE).alias("credit_amount"),
    ).where("previous_date IS NOT NULL")

    kinds = accounts.where("data_actual_date IS NOT NULL").select(F.col("account_rk").alias("version_rk"), "char_type", "data_actual_date")
    kinds = versions(kinds.dropDuplicates(["version_rk", "data_actual_date"]), "version_rk", "data_actual_date", FIRST_DAY)
    found = rolled.join(kinds, (F.col("account_rk") == F.col("version_rk")) & in_force(F.col("on_date")), "left")
    grown, moved = F.col("balance_out") - F.col("previous_balance"), F.col("debit_amount") - F.col("credit_amount")
    difference = F.when(F.col("char_type").isin(*ACTIVE), grown - moved).when(F.col("char_type").isin(*PASSIVE), grown + moved)
    return found.select(*rolled.columns, difference.cast(AMOUNT_TYPE).alias("difference"))
