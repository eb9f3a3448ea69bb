"""The version history of deals, and the portfolio report that is drawn from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.nulls import normalize_null_tokens
from ledgerlake.operators.schema import cast_strict
from ledgerlake.plans.turnovers import AMOUNT_TYPE, FIRST_DAY, in_force, versions

_NEVER = "9999-12-31"


def _with_dates(df: DataFrame) -> DataFrame:
    """The effective dates, ISO text in extracts, as dates."""
    return df.withColumns(
        {c: cast_strict(F.col(c).cast("string"), T.StringType(), T.DateType(), c, strict=False) for c in ("effective_from_date", "effective_to_date")}
    )


def deal_history(deals: DataFrame) -> DataFrame:
    """Appended deals as a clean history: equal rows count once, and a version ends on the
    day before its deal's next one begins. The last version keeps its own end. Rows that
    begin together but differ all stay. Appending rows again changes nothing."""
    begins = F.unix_date("effective_from_date")
    later = Window.partitionBy("deal_rk").orderBy(begins.desc()).rangeBetween(Window.unboundedPreceding, -1)
    closed = F.date_sub(F.min("effective_from_date").over(later), 1)
    return _with_dates(deals.distinct()).withColumn("effective_to_date", F.coalesce(closed, "effective_to_date"))


def deal_portfolio(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Per month end and product: how many deals are in force, and their total sum.

    Reported are the ends of months in which any version begins. Of versions of a deal
    that are in force together the one with the largest sum counts, then the one with
    the lowest product. Deals are counted per product and span of months first; only
    these counts are spread over the months.
    """
    history = deal_history(deals)
    month_ends = _with_dates(deals).where("effective_from_date is not null").select(F.last_day("effective_from_date").alias("report_date"))
    last_report = F.lit(month_ends.agg(F.max("report_date")).first()[0]).cast("date")

    begin, end = F.col("effective_from_date"), F.coalesce("effective_to_date", F.lit(_NEVER).cast("date"))
    amounts = normalize_null_tokens(history).withColumn("amount", F.col("deal_sum").try_cast(AMOUNT_TYPE))
    # Versions of a deal overlap only if they begin together. A less preferred one counts
    # from the day after all preferred ones have ended.
    preferred = (
        Window.partitionBy("deal_rk", "effective_from_date")
        .orderBy(F.desc_nulls_last("amount"), "product_rk", end.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    freed = F.max(end).over(preferred)
    first = F.last_day(F.when(freed.isNull(), begin).when(freed < _NEVER, F.greatest(begin, F.date_add(freed, 1))))
    until = F.least(end, last_report)
    last = F.when(until == F.last_day(until), until).otherwise(F.date_sub(F.trunc(until, "month"), 1))
    spans = (
        amounts.select("product_rk", "amount", first.alias("first"), last.alias("last"))
        .where("first <= last")
        .groupBy("product_rk", "first", "last")
        .agg(F.count("*").alias("deals"), F.sum("amount").alias("deal_sum"))
    )
    months = F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month")))
    report = (
        spans.select("product_rk", "deals", "deal_sum", months.alias("month"))
        .groupBy("product_rk", F.last_day("month").alias("report_date"))
        .agg(F.sum("deals").alias("deals"), F.sum("deal_sum").cast(AMOUNT_TYPE).alias("deal_sum"))
        .join(month_ends.distinct(), "report_date")
    )
    named = _with_dates(products).where("effective_from_date is not null").dropDuplicates(["product_rk", "effective_from_date"])
    named = versions(
        named.select(F.col("product_rk").alias("named_rk"), "product_name", "effective_from_date"),
        "named_rk", "effective_from_date", FIRST_DAY,
    )
    return report.join(named, (F.col("product_rk") == F.col("named_rk")) & in_force(F.col("report_date")), "left").select(
        "report_date", "product_rk", "product_name", "deals", "deal_sum"
    )
