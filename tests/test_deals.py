"""Versions of deals that begin together, and days on which several are in force."""

import datetime as dt
from decimal import Decimal

from ledgerlake.plans.deals import deal_history, deal_portfolio

SCHEMA = "deal_rk bigint, deal_sum string, product_rk bigint, effective_from_date string, effective_to_date string"
DEALS = [
    (1, "10.00", 7, "2018-01-10", "2999-12-31"),
    (1, "10.00", 7, "2018-01-10", "2999-12-31"),
    (1, "20.00", 7, "2018-03-05", None),
    # Two last versions that begin together: the larger sum counts while it is in force.
    (2, "50.00", 8, "2018-01-01", "2018-02-28"),
    (2, "5.00", 7, "2018-01-01", "2018-03-31"),
    (2, "NA", 9, "2018-01-01", None),
]


def test_versions_end_when_the_next_begins(spark):
    rows = deal_history(spark.createDataFrame(DEALS, SCHEMA)).where("deal_rk = 1").orderBy("effective_from_date").collect()
    assert [(r["deal_sum"], r["effective_to_date"]) for r in rows] == [("10.00", dt.date(2018, 3, 4)), ("20.00", None)]


def test_appending_again_changes_no_history(spark):
    once, twice = (deal_history(spark.createDataFrame(rows, SCHEMA)).collect() for rows in (DEALS, DEALS[::-1] * 2))
    assert sorted(map(str, once)) == sorted(map(str, twice))


def test_one_version_of_a_deal_counts_a_day(spark):
    later = (3, None, 9, "2018-04-30", "2018-05-01")
    products = [(7, "b ", "2018-03-01", None), (7, "a", "2017-01-01", None), (8, "c", "2018-12-01", None)]
    report = deal_portfolio(
        spark.createDataFrame([*DEALS, later], SCHEMA),
        spark.createDataFrame(products, "product_rk bigint, product_name string, effective_from_date string, effective_to_date string"),
    )
    jan, mar, apr = dt.date(2018, 1, 31), dt.date(2018, 3, 31), dt.date(2018, 4, 30)
    assert {tuple(r) for r in report.collect()} == {
        (jan, 7, "a", 1, Decimal(10)),
        (jan, 8, "c", 1, Decimal(50)),
        (mar, 7, "b ", 2, Decimal(25)),
        (apr, 7, "b ", 1, Decimal(20)),
        (apr, 9, None, 2, None),
    }
