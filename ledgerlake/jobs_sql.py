"""Reference SQL for the jobs of ``ledgerlake.jobs``, in DuckDB's dialect.

Each constant states, over the source tables registered as views under their own
names, what the job of the same purpose returns. Tests run both and compare the
rows as multisets. The helpers build the repeated parts (missing-value markers,
date layouts, number shapes) from the same rules the library documents, written
independently in SQL.
"""

from __future__ import annotations

from ledgerlake.functions.dates import DATE_FORMATS
from ledgerlake.functions.nulls import NULL_TOKENS
from ledgerlake.plans.extracts import SPECS
from ledgerlake.schemas import F101_AMOUNT_COLUMNS, F101_MEASURES

# Text columns of the raw extract tables, in table order.
EXTRACT_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "ft_posting_f": ("oper_date", "credit_amount", "debit_amount"),
    "ft_balance_f": ("on_date", "balance_out"),
    "md_account_d": ("account_number", "char_type", "currency_code", "data_actual_date", "data_actual_end_date"),
    "md_currency_d": ("data_actual_date", "data_actual_end_date", "currency_code", "code_iso_char", "currency_name"),
    "md_exchange_rate_d": ("data_actual_date", "data_actual_end_date", "reduced_cource", "code_iso_num"),
    "md_ledger_account_s": (
        "chapter", "chapter_name", "section_name", "subsection_name", "ledger1_account_name",
        "ledger_account_name", "characteristic", "start_date", "end_date",
    ),
    "product": ("product_name", "effective_from_date", "effective_to_date"),
    "deal_info": (
        "deal_num", "deal_name", "deal_sum", "deal_start_date", "deal_type_cd", "effective_from_date",
        "effective_to_date",
    ),
}


def sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def no_marker(col: str) -> str:
    """``col`` with the missing-value markers as NULL."""
    tokens = ", ".join(sql_text(t) for t in NULL_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


def parse_in(col: str, fmt: str) -> str:
    """TIMESTAMP of ``col`` in one layout, NULL where it does not parse."""
    order, sep = fmt[0] + fmt[2] + fmt[4], fmt[1]
    digits = {"Y": "([0-9]{4})", "M": "([0-9]{1,2})", "D": "([0-9]{1,2})"}
    esc = "\\" + sep if sep in "./" else sep
    pattern = "^ *" + esc.join(digits[k] for k in order) + "( ([0-9]{2}):([0-9]{2}):([0-9]{2}(\\.[0-9]{1,6})?))? *$"

    def g(i: int) -> str:
        return f"regexp_extract({col}, {sql_text(pattern)}, {i})"

    pos = {k: order.index(k) + 1 for k in "YMD"}
    stamp = (
        f"{g(pos['Y'])} || '-' || lpad({g(pos['M'])}, 2, '0') || '-' || lpad({g(pos['D'])}, 2, '0') || ' ' || "
        f"CASE WHEN {g(4)} = '' THEN '00:00:00' ELSE {g(5)} || ':' || {g(6)} || ':' || {g(7)} END"
    )
    return f"CASE WHEN regexp_full_match({col}, {sql_text(pattern)}) THEN try_cast({stamp} AS TIMESTAMP) END"


def parse_first(col: str) -> str:
    return "coalesce(" + ", ".join(parse_in(col, f) for f in DATE_FORMATS) + ")"


def best_format_case(counts: str, col_key: str) -> str:
    """A scalar subquery picking the best layout of one column from ``counts``
    (table_name, column_name, date_format, parsed)."""
    rank = "CASE date_format " + " ".join(f"WHEN {sql_text(f)} THEN {i}" for i, f in enumerate(DATE_FORMATS)) + " END"
    return (
        f"(SELECT date_format FROM {counts} WHERE column_name = {sql_text(col_key)} AND parsed > 0 "
        f"ORDER BY parsed DESC, {rank} LIMIT 1)"
    )


def parse_with(col: str, chosen: str) -> str:
    """Parse ``col`` in the layout named by the SQL expression ``chosen``."""
    return "CASE " + " ".join(f"WHEN {chosen} = {sql_text(f)} THEN {parse_in(col, f)}" for f in DATE_FORMATS) + " END"


def format_counts(table: str, columns, source: str | None = None, clear_markers: bool = False) -> str:
    """Rows (table_name, column_name, date_format, parsed, non_null) for every column
    and layout."""
    parts = []
    for c in columns:
        v = no_marker(c) if clear_markers else c
        for f in DATE_FORMATS:
            parts.append(
                f"SELECT {sql_text(table)} AS table_name, {sql_text(c)} AS column_name, {sql_text(f)} AS date_format, "
                f"count({parse_in(v, f)}) AS parsed, count({v}) AS non_null FROM {source or table}"
            )
    return "\nUNION ALL\n".join(parts)


def decimal_text(col: str) -> str:
    t = f"rtrim(CAST({col} AS VARCHAR), '0')"
    return f"CASE WHEN {col} IS NULL THEN NULL WHEN {t} LIKE '%.' THEN {t} || '0' ELSE {t} END"


def timestamp_text(col: str) -> str:
    return f"strftime({col}, '%Y-%m-%d %H:%M:%S.%f')"


RUNS_CTE = """
WITH r AS (
  SELECT run_id,
    count(*) FILTER (WHERE phase = 'start') AS n_start,
    arg_min({'job': job, 'message': message}, ts) FILTER (WHERE phase = 'start') AS s,
    min(ts) FILTER (WHERE phase = 'start') AS start_time,
    max(ts) FILTER (WHERE phase = 'end') AS end_time,
    arg_max({'status': status, 'row_count': row_count, 'message': message}, ts) FILTER (WHERE phase = 'end') AS e
  FROM run_events GROUP BY run_id
), runs AS (
  SELECT run_id, s.job AS job, start_time, end_time, e.status AS status, e.row_count AS row_count,
         e.message AS end_message, s.message AS start_message
  FROM r WHERE n_start > 0
)
"""

SCAN_TABLE_SQL = "SELECT * FROM dm_f101_round_f"

F101_TOTALS_SQL = (
    "WITH m AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT from_date, '{m}' AS measure, {m}_rub AS rub, {m}_val AS val, {m}_total AS total FROM dm_f101_round_f"
        for m in F101_MEASURES
    )
    + """
)
SELECT from_date, measure, count(*) AS rows, count(total) AS total_present,
  count(*) FILTER (WHERE total IS NOT NULL AND (rub IS NULL OR val IS NULL OR abs(total - (rub + val)) > 0.00001)) AS mismatched,
  count(*) FILTER (WHERE total IS NULL AND rub = 0 AND val = 0) AS total_null_parts_zero
FROM m GROUP BY from_date, measure"""
)

AMOUNT_TEXT_SQL = f"""
WITH v AS (
  SELECT DISTINCT value FROM (SELECT unnest([{', '.join(F101_AMOUNT_COLUMNS)}]) AS value FROM dm_f101_round_f)
  WHERE value IS NOT NULL
)
SELECT value, {decimal_text('value')} AS text FROM v"""

TIMESTAMP_TEXT_SQL = f"SELECT DISTINCT ts, {timestamp_text('ts')} AS text FROM run_events"

ETL_LOG_SQL = RUNS_CTE + """
SELECT run_id AS log_id, start_time, CASE WHEN status = 'success' THEN end_time END AS end_time,
       start_message AS message
FROM runs WHERE job = 'load_data'"""

EXPORT_IMPORT_LOG_SQL = RUNS_CTE + """
SELECT run_id AS log_id, start_time, CASE WHEN status = 'success' THEN end_time END AS end_time,
       start_message, CASE WHEN status = 'success' THEN end_message END AS end_message
FROM runs WHERE job IN ('export_data', 'import_data')"""

UNFINISHED_RUNS_SQL = RUNS_CTE + "SELECT run_id, job, start_time FROM runs WHERE end_time IS NULL"

RUN_STATS_SQL = RUNS_CTE + """
SELECT job, count(*) AS runs,
  count(*) FILTER (WHERE status = 'success') AS succeeded,
  count(*) FILTER (WHERE status = 'failed') AS failed,
  count(*) FILTER (WHERE end_time IS NULL) AS unfinished,
  coalesce(sum(row_count) FILTER (WHERE status = 'success'), 0) AS rows_written,
  CAST(sum(date_diff('microsecond', start_time, end_time)) FILTER (WHERE status = 'success') AS DOUBLE)
    / count(*) FILTER (WHERE status = 'success') / 1e6 AS mean_seconds
FROM runs GROUP BY job"""

DEALS_WITHOUT_MARKERS_SQL = "SELECT " + ", ".join(
    (f"{no_marker(c)} AS {c}" if c in EXTRACT_TEXT_COLUMNS["deal_info"] else c)
    for c in (
        "deal_rk", "deal_num", "deal_name", "deal_sum", "client_rk", "account_rk", "agreement_rk",
        "deal_start_date", "department_rk", "product_rk", "deal_type_cd", "effective_from_date", "effective_to_date",
    )
) + " FROM deal_info"

DEAL_TEXT_COLUMNS_SQL = "SELECT " + ", ".join(EXTRACT_TEXT_COLUMNS["deal_info"]) + " FROM deal_info"

ACCOUNTS_CONFORMED_SQL = """
SELECT CAST(data_actual_date AS DATE) AS data_actual_date, CAST(data_actual_end_date AS DATE) AS data_actual_end_date,
       account_rk, account_number, char_type, currency_rk, currency_code, CAST(NULL AS VARCHAR) AS branch_code
FROM md_account_d"""

DATE_TEXTS_PARSED_SQL = f"""
WITH v AS (
  SELECT on_date AS value FROM ft_balance_f UNION SELECT oper_date FROM ft_posting_f
  UNION SELECT deal_start_date FROM deal_info
)
SELECT value, {parse_first('value')} AS parsed FROM v WHERE value IS NOT NULL"""

EXTRACT_DATE_PROFILE_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(format_counts(t, cols) for t, cols in EXTRACT_TEXT_COLUMNS.items())
    + "\n) WHERE parsed > 0"
)

_RANK = "CASE date_format " + " ".join(f"WHEN {sql_text(f)} THEN {i}" for i, f in enumerate(DATE_FORMATS)) + " END"

EXTRACT_DATE_COLUMNS_SQL = f"""
WITH p AS ({EXTRACT_DATE_PROFILE_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY parsed DESC, {_RANK}) AS rn FROM p
)
SELECT table_name, column_name, date_format, parsed, non_null, parsed = non_null AS convertible
FROM ranked WHERE rn = 1"""


def _type_case(table: str, col: str) -> str:
    v = no_marker(col)
    integer = f"regexp_full_match({v}, '-?(0|[1-9][0-9]*)')"
    number = f"regexp_full_match({v}, '-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][-+]?[0-9]+)?')"
    fits = f"try_cast({v} AS BIGINT) IS NOT NULL"
    boolean = f"{v} IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')"
    return f"""
SELECT {sql_text(table)} AS table_name, {sql_text(col)} AS column_name,
  CASE WHEN count({v}) = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE {integer} AND {fits}) = count({v}) THEN 'bigint'
       WHEN count(*) FILTER (WHERE {number}) = count({v}) AND count(*) FILTER (WHERE {integer} AND NOT {fits}) = 0 THEN 'double'
       WHEN count(*) FILTER (WHERE {boolean}) = count({v}) THEN 'boolean'
       ELSE 'string' END AS inferred_type
FROM {table}"""


EXTRACT_TYPES_SQL = "\nUNION ALL\n".join(
    _type_case(t, c) for t, cols in EXTRACT_TEXT_COLUMNS.items() for c in cols
)


def _normalized(table: str, columns: tuple[str, ...], converted: tuple[str, ...], all_text: tuple[str, ...]) -> str:
    counts = f"({format_counts(table, all_text)})"
    out = []
    for c in columns:
        out.append(f"{parse_with(c, best_format_case(counts, c))} AS {c}" if c in converted else c)
    return f"SELECT {', '.join(out)} FROM {table}"


DEAL_COLUMNS = (
    "deal_rk", "deal_num", "deal_name", "deal_sum", "client_rk", "account_rk", "agreement_rk", "deal_start_date",
    "department_rk", "product_rk", "deal_type_cd", "effective_from_date", "effective_to_date",
)
ACCOUNT_COLUMNS = (
    "account_rk", "account_number", "char_type", "currency_rk", "currency_code", "data_actual_date",
    "data_actual_end_date",
)

DEALS_DATES_NORMALIZED_SQL = _normalized(
    "deal_info", DEAL_COLUMNS, ("effective_from_date", "effective_to_date"), EXTRACT_TEXT_COLUMNS["deal_info"]
)
ACCOUNTS_DATES_COERCED_SQL = _normalized(
    "md_account_d", ACCOUNT_COLUMNS, EXTRACT_TEXT_COLUMNS["md_account_d"], EXTRACT_TEXT_COLUMNS["md_account_d"]
)


def _sql_type(data_type) -> str:
    name = data_type.simpleString()
    return {"bigint": "BIGINT", "string": "VARCHAR", "date": "DATE", "double": "DOUBLE"}.get(name, name.upper())


def typed_extract_sql(name: str) -> str:
    """The typed rows a refresh of extract ``name`` loads."""
    spec = SPECS[name]
    text = set(EXTRACT_TEXT_COLUMNS[name])
    cleared = ", ".join(f"{no_marker(c)} AS {c}" if c in text else c for c in [f.name for f in spec.schema.fields])
    counts = f"({format_counts(name, spec.date_columns, source='t')})"
    out = []
    for f in spec.schema.fields:
        if f.name in spec.date_columns:
            out.append(f"CAST({parse_with(f.name, best_format_case(counts, f.name))} AS DATE) AS {f.name}")
        elif f.name in text:
            out.append(f"CAST({f.name} AS {_sql_type(f.dataType)}) AS {f.name}")
        else:
            out.append(f.name)
    return f"WITH t AS (SELECT {cleared} FROM {name}) SELECT {', '.join(out)} FROM t"


def _reference_sql(child: str, column: str, parent: str, parent_column: str, key: str | None = None) -> str:
    value = f"CAST({key or column} AS VARCHAR)"
    orphan = f"{value} IS NOT NULL AND {value} NOT IN (SELECT CAST({parent_column} AS VARCHAR) FROM {parent} WHERE {parent_column} IS NOT NULL)"
    return (
        f"SELECT '{child}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS null_rows, count(*) FILTER (WHERE {orphan}) AS orphan_rows, "
        f"count(DISTINCT {value}) FILTER (WHERE {orphan}) AS orphan_keys FROM {child}"
    )


WAREHOUSE_REFERENCES_SQL = "\nUNION ALL\n".join(
    [
        _reference_sql("ft_posting_f", "credit_account_rk", "md_account_d", "account_rk"),
        _reference_sql("ft_posting_f", "debit_account_rk", "md_account_d", "account_rk"),
        _reference_sql("ft_balance_f", "account_rk", "md_account_d", "account_rk"),
        _reference_sql("deal_info", "account_rk", "md_account_d", "account_rk"),
        _reference_sql("ft_balance_f", "currency_rk", "md_currency_d", "currency_rk"),
        _reference_sql("md_account_d", "currency_rk", "md_currency_d", "currency_rk"),
        _reference_sql("md_exchange_rate_d", "currency_rk", "md_currency_d", "currency_rk"),
        _reference_sql("deal_info", "product_rk", "product", "product_rk"),
        _reference_sql("md_account_d", "account_number", "md_ledger_account_s", "ledger_account", "left(account_number, 5)"),
    ]
)

ACCOUNT_TURNOVERS_SQL = f"""
WITH p AS ({typed_extract_sql("ft_posting_f")}), a AS ({typed_extract_sql("md_account_d")}),
r AS (SELECT currency_rk, data_actual_date, max(reduced_cource) AS rate FROM ({typed_extract_sql("md_exchange_rate_d")})
      WHERE reduced_cource IS NOT NULL GROUP BY ALL),
t AS (
  SELECT oper_date, account_rk, sum(d) AS d, sum(c) AS c FROM (
    SELECT oper_date, debit_account_rk AS account_rk, debit_amount AS d, NULL AS c FROM p
    UNION ALL SELECT oper_date, credit_account_rk, NULL, credit_amount FROM p)
  WHERE oper_date IS NOT NULL GROUP BY ALL),
v AS (
  SELECT t.*, coalesce(
    arg_max({{'k': currency_rk, 'code': currency_code}}, data_actual_date) FILTER (WHERE data_actual_date <= oper_date),
    arg_min({{'k': currency_rk, 'code': currency_code}}, data_actual_date)) AS cur
  FROM t LEFT JOIN a USING (account_rk) GROUP BY ALL),
w AS (
  SELECT oper_date, account_rk, d, c, cur.k AS currency_rk, CASE WHEN cur.code = '643' THEN 1 ELSE coalesce(
    arg_max(rate, data_actual_date) FILTER (WHERE data_actual_date <= oper_date), arg_min(rate, data_actual_date)) END AS rate
  FROM v LEFT JOIN r ON cur.k = r.currency_rk AND cur.code <> '643' GROUP BY oper_date, account_rk, d, c, cur)
SELECT oper_date, account_rk, currency_rk, d AS debit_amount, c AS credit_amount,
  CAST(d AS DECIMAL(20,2)) * CAST(rate AS DECIMAL(14,6)) AS debit_amount_rub,
  CAST(c AS DECIMAL(20,2)) * CAST(rate AS DECIMAL(14,6)) AS credit_amount_rub
FROM w"""

BALANCE_GAPS_SQL = f"""
WITH p AS ({typed_extract_sql("ft_posting_f")}), a AS ({typed_extract_sql("md_account_d")}),
b AS (SELECT account_rk, on_date, max(balance_out) AS balance_out FROM ({typed_extract_sql("ft_balance_f")})
      WHERE on_date IS NOT NULL AND balance_out IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(on_date) OVER w AS previous_date, lag(balance_out) OVER w AS previous_balance
      FROM b WINDOW w AS (PARTITION BY account_rk ORDER BY on_date)),
m AS (SELECT debit_account_rk AS account_rk, oper_date, debit_amount AS d, NULL AS c FROM p
      UNION ALL SELECT credit_account_rk, oper_date, NULL, credit_amount FROM p),
s AS (
  SELECT l.*, coalesce(sum(d), 0) AS debit_amount, coalesce(sum(c), 0) AS credit_amount
  FROM l LEFT JOIN m ON l.account_rk = m.account_rk AND oper_date > previous_date AND oper_date <= on_date
  WHERE previous_date IS NOT NULL GROUP BY ALL),
k AS (
  SELECT s.*, coalesce(arg_max(char_type, data_actual_date) FILTER (WHERE data_actual_date <= on_date),
    arg_min(char_type, data_actual_date)) AS kind
  FROM s LEFT JOIN a USING (account_rk) GROUP BY ALL)
SELECT account_rk, on_date, balance_out, previous_date, previous_balance, debit_amount, credit_amount,
  balance_out - previous_balance - CASE WHEN kind IN ('А', 'A') THEN debit_amount - credit_amount
    WHEN kind = 'П' THEN credit_amount - debit_amount END AS difference
FROM k"""

_DEAL_HISTORY = "SELECT " + ", ".join(DEAL_COLUMNS[:-2]) + """, f AS effective_from_date,
  coalesce((SELECT min(CAST(n.effective_from_date AS DATE)) FROM deal_info n
            WHERE n.deal_rk = h.deal_rk AND CAST(n.effective_from_date AS DATE) > h.f) - 1, CAST(effective_to_date AS DATE))::DATE AS effective_to_date
FROM (SELECT DISTINCT *, CAST(effective_from_date AS DATE) AS f FROM deal_info) h"""

DEAL_HISTORY_SQL = _DEAL_HISTORY

DEAL_PORTFOLIO_SQL = f"""
WITH h AS ({_DEAL_HISTORY}),
days AS (SELECT DISTINCT last_day(effective_from_date) AS report_date FROM h),
held AS (
  SELECT report_date, product_rk, CAST({no_marker("deal_sum")} AS DECIMAL(23,8)) AS amount,
    row_number() OVER (PARTITION BY report_date, deal_rk
      ORDER BY CAST({no_marker("deal_sum")} AS DECIMAL(23,8)) DESC NULLS LAST, product_rk) AS place
  FROM days JOIN h ON report_date BETWEEN effective_from_date AND coalesce(effective_to_date, DATE '9999-12-31')),
sums AS (SELECT report_date, product_rk, count(*) AS deals, sum(amount) AS deal_sum FROM held WHERE place = 1 GROUP BY ALL)
SELECT report_date, s.product_rk, coalesce(
    arg_max(product_name, CAST(effective_from_date AS DATE)) FILTER (WHERE CAST(effective_from_date AS DATE) <= report_date),
    arg_min(product_name, CAST(effective_from_date AS DATE))) AS product_name, deals, deal_sum
FROM sums s LEFT JOIN product p ON s.product_rk = p.product_rk GROUP BY report_date, s.product_rk, deals, deal_sum"""
