"""Balances rolled forward with postings, compared with sums over every posting."""

import datetime as dt
import re
from decimal import Decimal

from ledgerlake.plans.balance_checks import balance_gaps
from ledgerlake.schemas import FT_BALANCE_F, FT_POSTING_F, MD_ACCOUNT_D


def day(n):
    return dt.date(2018, 1, n) if n else None


BALANCES = [
    # The larger of two balances of a day counts; balances without a day or an amount do not.
    (day(1), 1, 0, Decimal(100)), (day(1), 1, 0, Decimal(90)), (day(5), 1, 0, Decimal(130)), (day(9), 1, 0, None), (day(10), 1, 0, Decimal(125)),
    (None, 1, 0, Decimal(7)), (day(2), 2, 0, Decimal(50)), (day(10), 2, 0, Decimal(30)),
    (day(2), 3, 0, Decimal(1)), (day(3), 3, 0, Decimal(2)), (day(4), 4, 0, Decimal(4)),
]
POSTINGS = [
    (day(1), 2, 1, Decimal(500), Decimal(500)), (day(3), 2, 1, Decimal(10), Decimal(10)), (day(3), 2, 1, Decimal(10), Decimal(10)),
    (day(5), 2, 1, Decimal(10), Decimal(10)), (day(7), 1, 2, None, Decimal(50)), (None, 1, 2, Decimal(1), Decimal(1)), (day(10), 1, 9, Decimal(5), Decimal(5)),
]
ACCOUNTS = [(1, "a", "А", 0, "643", day(3), None), (2, "b", "А", 0, "643", day(1), None), (2, "b", "П", 0, "643", day(10), None), (3, "c", "x", 0, "643", day(1), None)]


def test_gaps_equal_sums_over_every_posting(spark):
    found = balance_gaps(spark.createDataFrame(BALANCES, FT_BALANCE_F), spark.createDataFrame(POSTINGS, FT_POSTING_F), spark.createDataFrame(ACCOUNTS, MD_ACCOUNT_D))
    assert {tuple(r) for r in found.collect()} == {
        (1, day(5), Decimal(130), day(1), Decimal(100), Decimal(30), Decimal(0), Decimal(0)),
        (1, day(10), Decimal(125), day(5), Decimal(130), Decimal(0), Decimal(5), Decimal(0)),
        (2, day(10), Decimal(30), day(2), Decimal(50), Decimal(50), Decimal(30), Decimal(0)),
        (3, day(3), Decimal(2), day(2), Decimal(1), Decimal(0), Decimal(0), None),
    }


def test_no_rows_give_no_gaps(spark):
    empty = [spark.createDataFrame([], schema) for schema in (FT_BALANCE_F, FT_POSTING_F, MD_ACCOUNT_D)]
    assert balance_gaps(*empty).collect() == []


def test_balances_and_postings_are_grouped_once(spark):
    tables = [spark.createDataFrame(rows, schema) for rows, schema in ((BALANCES, FT_BALANCE_F), (POSTINGS, FT_POSTING_F), (ACCOUNTS, MD_ACCOUNT_D))]
    plan = balance_gaps(*tables)._jdf.queryExecution().analyzed().toString()
    assert len(re.findall(r"Aggregate \[account_rk#\d+L?, day#\d+\]", plan)) == 1
