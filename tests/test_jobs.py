"""The source-folder jobs against their reference SQL, brute-force parses and plans."""

import csv
import glob
import io
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from conftest import data_dir
from ledgerlake import jobs, jobs_sql

PAIRS = {
    "f101_mart_scan": "SCAN_TABLE_SQL",
    "f101_totals_check": "F101_TOTALS_SQL",
    "f101_amount_texts": "AMOUNT_TEXT_SQL",
    "run_timestamp_texts": "TIMESTAMP_TEXT_SQL",
    "etl_log": "ETL_LOG_SQL",
    "export_import_log": "EXPORT_IMPORT_LOG_SQL",
    "open_runs": "UNFINISHED_RUNS_SQL",
    "job_run_stats": "RUN_STATS_SQL",
    "deals_without_null_tokens": "DEALS_WITHOUT_MARKERS_SQL",
    "deal_text_columns": "DEAL_TEXT_COLUMNS_SQL",
    "accounts_conformed": "ACCOUNTS_CONFORMED_SQL",
    "date_texts_parsed": "DATE_TEXTS_PARSED_SQL",
    "extract_date_profile": "EXTRACT_DATE_PROFILE_SQL",
    "extract_date_columns": "EXTRACT_DATE_COLUMNS_SQL",
    "extract_column_types": "EXTRACT_TYPES_SQL",
    "deals_dates_normalized": "DEALS_DATES_NORMALIZED_SQL",
    "account_turnovers_by_day": "ACCOUNT_TURNOVERS_SQL",
    "deal_version_history": "DEAL_HISTORY_SQL",
    "monthly_deal_portfolio": "DEAL_PORTFOLIO_SQL",
    "warehouse_references": "WAREHOUSE_REFERENCES_SQL",
    "accounts_dates_coerced": "ACCOUNTS_DATES_COERCED_SQL",
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def duck(sf_dir, sql):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("job", sorted(PAIRS))
def test_job_matches_reference_sql(spark, job):
    sf = data_dir("sf0.001")
    df = getattr(jobs, job)(spark, sf)
    cols, expected = duck(sf, getattr(jobs_sql, PAIRS[job]))
    assert df.columns == cols
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    assert got == Counter(tuple(norm(v) for v in r) for r in expected)


def brute_fields(sf_dir, extracts, sep, encoding):
    """Parse extract_lines files with Python's csv module."""
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{sf_dir}/extract_lines.parquet') ORDER BY file_name, line_no"
    ).fetchall()
    files = {}
    for name, _, line in rows:
        files.setdefault(name, []).append(bytes(line))
    out = set()
    for name, lines in files.items():
        if not any(name.startswith(e + "_") and name[len(e) + 1 : len(e) + 2].isdigit() for e in extracts):
            continue
        try:
            text = b"\n".join(lines).decode(encoding)
        except UnicodeDecodeError:
            continue
        text = text.lstrip("﻿")
        records = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=sep) if r != []]
        header, body = records[0], records[1:]
        if any(len(r) > len(header) for r in body):
            continue
        for i, r in enumerate(body, 1):
            for j, h in enumerate(header):
                v = r[j] if j < len(r) else None
                out.add((name, i, j + 1, h, v if v != "" else None))
    return out


@pytest.mark.parametrize(
    "job,extracts,sep,encoding",
    [
        ("semicolon_utf8_fields", ["ft_posting_f", "md_account_d"], ";", "utf-8"),
        ("comma_utf8_fields", ["dm_f101_round_f_v2"], ",", "utf-8"),
        ("cp1252_fields", ["md_currency_d"], ";", "cp1252"),
        ("cp1251_fields", ["deal_info", "product"], ",", "cp1251"),
    ],
)
def test_extract_scans_match_python_csv(spark, job, extracts, sep, encoding):
    sf = os.environ["TEST_DATA_DIR"] + "/odd"
    got = {tuple(r) for r in getattr(jobs, job)(spark, sf).collect()}
    assert got == brute_fields(sf, extracts, sep, encoding)


def test_plans_stay_in_the_jvm(spark):
    sf = data_dir("sf0.001")
    for job in ("cp1251_fields", "date_texts_parsed", "f101_sheet"):
        plan = getattr(jobs, job)(spark, sf)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
