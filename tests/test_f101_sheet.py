"""The computed form 101 sheet holds every dated amount."""

import datetime as dt
import re
from decimal import Decimal

from ledgerlake import schemas
from ledgerlake.plans.f101_sheet import UNKNOWN_ACCOUNT, compute_sheet


def test_no_amount_is_lost(spark):
    day = dt.date
    postings = spark.createDataFrame(
        [
            (day(2018, 1, 5), 1, 2, Decimal("10.00"), Decimal("10.00")),  # before account 2's first version
            (day(2018, 1, 20), 1, 2, Decimal("5.00"), Decimal("5.00")),
            (day(2018, 1, 21), 3, 9, Decimal("2.00"), Decimal("2.00")),  # 9 is in no table
            (None, 1, 2, Decimal("99.00"), Decimal("99.00")),
        ],
        "oper_date date, credit_account_rk bigint, debit_account_rk bigint, credit_amount decimal(23,8), debit_amount decimal(23,8)",
    )
    balances = spark.createDataFrame([(day(2018, 1, 31), 3, Decimal("1.5"))], "on_date date, account_rk bigint, balance_out decimal(23,8)")
    accounts = spark.createDataFrame(
        [
            (1, "40817810", "643", 10, day(2010, 1, 1), day(2050, 12, 31)),
            (2, "30102810", "643", 10, day(2018, 1, 10), None),
            (3, "40820840", "840", 20, day(2001, 1, 1), None),
        ],
        "account_rk bigint, account_number string, currency_code string, currency_rk bigint, data_actual_date date, data_actual_end_date date",
    )
    rates = spark.createDataFrame(  # the only rate began more than ten years before
        [(20, day(2005, 1, 1), None, Decimal("30.1234"))],
        "currency_rk bigint, data_actual_date date, data_actual_end_date date, reduced_cource decimal(23,8)",
    )
    chart = spark.createDataFrame(
        [(40817, "A", "x", day(2000, 1, 1), day(2018, 1, 1)), (40817, "B", "x", day(2018, 1, 1), None)],
        "ledger_account bigint, chapter string, characteristic string, start_date date, end_date date",
    )
    rows = compute_sheet(balances, postings, accounts, rates, chart).collect()
    sheet = {r["ledger_account"]: r for r in rows if r["from_date"] == day(2018, 1, 1)}
    assert [r["balance_in_val"] for r in rows if r["from_date"] == day(2018, 2, 1)] == [Decimal("45.1851")]
    assert sorted(sheet) == [UNKNOWN_ACCOUNT, "30102", "40817", "40820"]
    assert sheet["30102"]["turn_deb_rub"] == 15 and sheet["40817"]["turn_cre_rub"] == 15
    assert sheet[UNKNOWN_ACCOUNT]["turn_deb_rub"] == 2
    assert sheet["40820"]["turn_cre_val"] == Decimal("60.2468")
    assert sheet["40820"]["balance_out_val"] == Decimal("45.1851")
    assert sheet["40817"]["chapter"] == "B"


def test_postings_are_summed_by_ledger_account(spark):
    tables = (schemas.FT_BALANCE_F, schemas.FT_POSTING_F, schemas.MD_ACCOUNT_D, schemas.MD_EXCHANGE_RATE_D, schemas.MD_LEDGER_ACCOUNT_S)
    sheet = compute_sheet(*[spark.createDataFrame([], table) for table in tables])
    plan = sheet._jdf.queryExecution().analyzed().toString()
    sums = re.findall(r"Aggregate \[([^\]]*)\], \[[^\n]*sum\(deb#", plan)
    assert sums and all("ledger_account" in keys and "account_rk" not in keys for keys in sums)
