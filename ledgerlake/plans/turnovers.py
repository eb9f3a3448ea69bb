"""Daily turnovers of accounts, with the account versions and rates in force on a day.

Postings are summed per account and day before any join, so a busy account costs one
row a day. Rates become one row per currency and day of the data, which is a table of
calendar size, and are joined by equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(23,8)"
#: Start of the first version of a key, where it also holds for all days before.
FIRST_DAY = "0001-01-01"


def versions(df: DataFrame, key: str, start: str, first_day: str | None = None) -> DataFrame:
    """``df``, one row per key and start, with ``since`` and ``until``: a version holds
    from its start to the day before the next begins. With ``first_day``, the first
    version of each key also holds for all earlier days."""
    order = Window.partitionBy(key).orderBy(start)
    since = F.col(start)
    if first_day:
        since = F.when(F.lag(start).over(order).isNull(), F.least(F.col(start), F.lit(first_day).cast("date"))).otherwise(since)
    return df.select("*", since.alias("since"), F.date_sub(F.lead(start).over(order), 1).alias("until"))


def in_force(day: Column) -> Column:
    """Whether a row of :func:`versions` holds on ``day``."""
    return (F.col("since") <= day) & (F.col("until").isNull() | (day <= F.col("until")))


def rates_by_day(rates: DataFrame, days: DataFrame) -> DataFrame:
    """``(rate_currency_rk, rate_day, rate)`` for every day between the first and the last
    ``day`` of ``days``. A rate holds until the next begins; the first one also holds
    before. Of rates that begin on one day the larger counts."""
    first_day, last_day = days.agg(F.min("day"), F.max("day")).first()
    by_start = (
        rates.where(F.col("reduced_cource").isNotNull() & F.col("data_actual_date").isNotNull())
        .groupBy("currency_rk", "data_actual_date")
        .agg(F.max("reduced_cource").alias("rate"))
    )
    held = versions(by_start, "currency_rk", "data_actual_date", str(first_day) if first_day else None)
    last = F.lit(last_day).cast("date")
    end = F.least(F.coalesce(F.col("until"), last), last)
    return held.where(F.col("since") <= end).select(
        F.col("currency_rk").alias("rate_currency_rk"), F.explode(F.sequence("since", end)).alias("rate_day"), "rate"
    )


def posting_sides(postings: DataFrame) -> DataFrame:
    """``(account_rk, day, deb, cre)``: a row for either side of each dated posting, with the
    amount of the other side null."""
    none = F.lit(None).cast(AMOUNT_TYPE)
    sides = F.explode(
        F.array(
            F.struct(F.col("debit_account_rk").alias("account_rk"), F.col("debit_amount").alias("deb"), none.alias("cre")),
            F.struct(F.col("credit_account_rk").alias("account_rk"), none.alias("deb"), F.col("credit_amount").alias("cre")),
        )
    )
    dated = postings.where(F.col("oper_date").isNotNull())
    return dated.select(F.col("oper_date").alias("day"), sides.alias("s")).select("s.account_rk", "day", "s.deb", "s.cre")


def daily_turnovers(postings: DataFrame) -> DataFrame:
    """``(account_rk, day, deb, cre)``: the debit and credit sums of every account and day
    with a dated posting; null where a side has no amount."""
    return posting_sides(postings).groupBy("account_rk", "day").agg(F.sum("deb").alias("deb"), F.sum("cre").alias("cre"))


def account_turnovers(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Each account's debit and credit turnover per day, in its own currency and in roubles.

    The account version that began last up to the day gives the currency, or the earliest
    version on days before it. Rouble accounts have rate 1. Accounts without a version,
    and currencies without a rate, keep their rows with null rouble amounts.
    """
    daily = daily_turnovers(postings)
    account = accounts.where(F.col("data_actual_date").isNotNull()).select(
        "account_rk", "currency_rk", (F.col("currency_code") == "643").alias("rouble"), "data_actual_date"
    )
    account = versions(account.dropDuplicates(["account_rk", "data_actual_date"]), "account_rk", "data_actual_date", FIRST_DAY)
    account = account.withColumnRenamed("account_rk", "version_rk")
    rate_days = rates_by_day(rates, postings.select(F.col("oper_date").alias("day")))
    found = daily.join(account, (F.col("account_rk") == F.col("version_rk")) & in_force(F.col("day")), "left").join(
        rate_days, ~F.col("rouble") & (F.col("currency_rk") == F.col("rate_currency_rk")) & (F.col("day") == F.col("rate_day")), "left"
    )
    # 23 + 14 digits and a carry are what a decimal holds: the product is exact.
    rate = F.when(F.col("rouble"), F.lit(1)).otherwise(F.col("rate")).cast("decimal(14,8)")

    def in_roubles(amount: str) -> Column:
        return F.round(F.col(amount).cast(AMOUNT_TYPE) * rate, 8).cast(AMOUNT_TYPE)

    return found.select(
        F.col("day").alias("oper_date"),
        "account_rk",
        "currency_rk",
        F.col("deb").cast(AMOUNT_TYPE).alias("debit_amount"),
        F.col("cre").cast(AMOUNT_TYPE).alias("credit_amount"),
        in_roubles("deb").alias("debit_amount_rub"),
        in_roubles("cre").alias("credit_amount_rub"),
    )
