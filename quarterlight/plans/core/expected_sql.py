"""DuckDB reference queries for the core jobs, over views named after the input tables. Surrogate keys are omitted."""

from collections.abc import Sequence

from quarterlight.functions.expected_sql import (
    bigint_sql,
    double_sql,
    iso_date_sql,
    valid_json_sql,
    text_sql,
)
from quarterlight.market import STATEMENT_TYPES
from quarterlight.plans.core.tables import PROFILE_DATES, PROFILE_DOUBLES
from quarterlight.plans.load.expected_sql import HEADER_VERDICTS, RAW_PRICES

PERIOD_KEY_SQL = "exchange_code, ticker, report_date, period_type"

LOADED_BEFORE_CUTOFF = """
source_file_id IN (SELECT source_file_id FROM source_file WHERE loaded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
"""

DATED_STATEMENTS = """
SELECT * FROM (SELECT *, lower(period) AS period_type FROM raw_statement)
WHERE period_type IN ('annual', 'quarterly', 'ttm') AND report_date IS NOT NULL
"""

CURRENT_STATEMENTS = f"""
SELECT * FROM ({DATED_STATEMENTS})
QUALIFY raw_statement_id = max(raw_statement_id) OVER (PARTITION BY statement_type, {PERIOD_KEY_SQL})
"""

CURRENT_PROFILES = """
SELECT * FROM raw_company_profile QUALIFY raw_profile_id = max(raw_profile_id) OVER (PARTITION BY exchange_code, ticker)
"""

CURRENT_BARS = """
SELECT *, count(*) OVER versions AS version_count FROM raw_price_daily WHERE trade_date IS NOT NULL
WINDOW versions AS (PARTITION BY exchange_code, ticker, trade_date)
QUALIFY raw_price_id = max(raw_price_id) OVER versions
"""

INSTRUMENTS = f"""
SELECT exchange_code, ticker, company_name, cik, cusip, isin
FROM (SELECT exchange_code, ticker FROM raw_company_profile UNION SELECT exchange_code, ticker FROM raw_price_daily
      UNION SELECT exchange_code, ticker FROM raw_statement)
LEFT JOIN ({CURRENT_PROFILES}) USING (exchange_code, ticker)
"""

_TYPED_PROFILE_FIELDS = ", ".join(
    [f"{iso_date_sql(name)} AS {name}" for name in PROFILE_DATES]
    + [f"{double_sql(name)} AS {name}" for name in PROFILE_DOUBLES]
)

COMPANY_PROFILES = f"""
SELECT * RENAME (price AS profile_price) FROM (
    SELECT * EXCLUDE (raw_profile_id, source_file_id, row_no, company_name, cik, cusip, isin, payload)
           REPLACE ({_TYPED_PROFILE_FIELDS}, {bigint_sql("full_time_employees")} AS full_time_employees,
                    CASE WHEN lower({text_sql("is_adr")}) IN ('true', 't', 'yes', 'y', '1') THEN true
                         WHEN lower({text_sql("is_adr")}) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_adr)
    FROM ({CURRENT_PROFILES}))
"""

REPORTING_PERIODS = f"""
SELECT {PERIOD_KEY_SQL}, period_label, fiscal_year,
       if(statement_type IN ('enterprise_value', 'multiples', 'per_share'), NULL, currency) AS currency
FROM ({DATED_STATEMENTS})
QUALIFY row_number() OVER (PARTITION BY {PERIOD_KEY_SQL} ORDER BY raw_statement_id DESC, statement_type) = 1
"""

DAILY_PRICES = f"""
SELECT * EXCLUDE (raw_price_id, source_file_id, row_no, version_count) RENAME (change AS change_amount)
FROM ({CURRENT_BARS})
"""


def measure_values_sql(statements_sql: str) -> str:
    """Return SQL that selects one row per statement and mapped measure, with its value or null."""
    return f"""
    SELECT statement_type, {PERIOD_KEY_SQL}, raw_statement_id, measure, arg_min(value, priority) AS value
    FROM (SELECT *, {double_sql("text")} AS value
          FROM (SELECT * EXCLUDE (payload),
                       json_extract_string({valid_json_sql('payload')}, '/' || payload_key) AS text
                FROM ({statements_sql}) JOIN measure_map USING (statement_type)))
    GROUP BY ALL
    """


def statement_table_sql(statement_type: str, measures: Sequence[str] = ()) -> str:
    """Return SQL that pivots a type's current statements to one column per measure (default: all mapped measures)."""
    values_sql = measure_values_sql(
        f"SELECT * FROM ({CURRENT_STATEMENTS}) WHERE statement_type = '{statement_type}'"
    )
    mapped_measures_sql = f"SELECT DISTINCT measure FROM measure_map WHERE statement_type = '{statement_type}'"
    pivot_measures_sql = ", ".join(map(repr, measures)) or mapped_measures_sql
    return f"PIVOT ({values_sql}) ON measure IN ({pivot_measures_sql}) USING max(value) GROUP BY {PERIOD_KEY_SQL}"


INCOME_STATEMENTS = statement_table_sql("income_statement")
BALANCE_SHEETS = statement_table_sql("balance_sheet")
CASH_FLOWS = statement_table_sql("cash_flow")
ENTERPRISE_VALUES = statement_table_sql("enterprise_value")
MULTIPLES = statement_table_sql("multiples")
PER_SHARE_FIGURES = statement_table_sql("per_share")
CREDIT_RATIOS = statement_table_sql("ratios_credit")
LIQUIDITY_RATIOS = statement_table_sql("ratios_liquidity")
PROFITABILITY_RATIOS = statement_table_sql("ratios_profitability")
WORKING_CAPITAL_RATIOS = statement_table_sql("ratios_working_capital")
YIELD_RATIOS = statement_table_sql("ratios_yield_analysis")

MEASURE_FACTS = f"""
SELECT * EXCLUDE (raw_statement_id) FROM ({measure_values_sql(CURRENT_STATEMENTS)}) WHERE value IS NOT NULL
"""

_VALUE_COUNTS = f"""
SELECT statement_type, {PERIOD_KEY_SQL}, raw_statement_id, count(value)::int AS value_count
FROM ({measure_values_sql(CURRENT_STATEMENTS)}) GROUP BY ALL
"""

CORE_SUMMARY = f"""
WITH core(table_name, exchange_code, ticker, day, n) AS (
    SELECT 'instrument', exchange_code, ticker, NULL::date, 0 FROM ({INSTRUMENTS})
    UNION ALL SELECT 'company_profile', exchange_code, ticker, NULL, 0 FROM ({CURRENT_PROFILES})
    UNION ALL SELECT 'reporting_period', exchange_code, ticker, report_date, 0 FROM ({REPORTING_PERIODS})
    UNION ALL SELECT 'price_daily', exchange_code, ticker, trade_date, 0 FROM ({CURRENT_BARS})
    UNION ALL SELECT statement_type, exchange_code, ticker, report_date, value_count FROM ({_VALUE_COUNTS})
), names AS (
    SELECT unnest(['instrument', 'company_profile', 'reporting_period', 'price_daily'] || {STATEMENT_TYPES})
        AS table_name
)
SELECT table_name, count(ticker) AS row_count,
       count(DISTINCT (exchange_code, ticker)) FILTER (ticker IS NOT NULL) AS instrument_count,
       min(day) AS first_date, max(day) AS last_date,
       CASE WHEN list_contains({STATEMENT_TYPES}, table_name) THEN coalesce(sum(n), 0)::bigint END AS value_count
FROM names LEFT JOIN core USING (table_name) GROUP BY table_name
"""

PRICE_UPSERT = f"""
SELECT exchange_code, ticker, trade_date, raw_price_id, close, adj_close, volume,
       CASE WHEN NOT has_old THEN 'inserted' WHEN {LOADED_BEFORE_CUTOFF} THEN 'kept' ELSE 'updated' END AS action
FROM ({CURRENT_BARS})
JOIN (SELECT exchange_code, ticker, trade_date, bool_or({LOADED_BEFORE_CUTOFF}) AS has_old FROM raw_price_daily GROUP BY ALL)
USING (exchange_code, ticker, trade_date)
"""

STATEMENT_UPSERT = f"""
SELECT c.*, CASE WHEN old_id IS NULL THEN 'inserted' WHEN old_id = raw_statement_id THEN 'kept'
                 ELSE 'updated' END AS action
FROM ({_VALUE_COUNTS}) c LEFT JOIN (
    SELECT statement_type, {PERIOD_KEY_SQL}, max(raw_statement_id) AS old_id
    FROM ({DATED_STATEMENTS}) WHERE {LOADED_BEFORE_CUTOFF} GROUP BY ALL) USING (statement_type, {PERIOD_KEY_SQL})
"""

PRICE_RELOAD_CHANGES = f"""
WITH gone AS (
    SELECT source_file_id FROM source_file JOIN ({HEADER_VERDICTS}) USING (file_path) WHERE verdict = 'ok'
), versions AS (
    SELECT exchange_code, ticker, trade_date, adj_close, string_split(file_path, '/') AS path, row_no::bigint AS place
    FROM ({RAW_PRICES})
    UNION ALL SELECT exchange_code, ticker, trade_date, adj_close, [], raw_price_id
    FROM raw_price_daily ANTI JOIN gone USING (source_file_id)
), reloaded AS (
    SELECT * FROM versions WHERE trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY exchange_code, ticker, trade_date ORDER BY path DESC, place DESC) = 1
)
SELECT exchange_code, ticker, trade_date,
       CASE WHEN raw_price_id IS NULL THEN 'added' WHEN place IS NULL THEN 'removed' ELSE 'repriced' END AS change_type,
       b.adj_close::decimal(38, 10) AS old_adj_close, a.adj_close::decimal(38, 10) AS new_adj_close
FROM ({CURRENT_BARS}) b FULL JOIN reloaded a USING (exchange_code, ticker, trade_date)
WHERE raw_price_id IS NULL OR place IS NULL OR a.adj_close IS DISTINCT FROM b.adj_close
"""

PROFILE_HISTORY = """
WITH marked AS (
    SELECT *, [company_name, sector, industry, ceo] IS DISTINCT FROM lag([company_name, sector, industry, ceo])
              OVER (PARTITION BY exchange_code, ticker ORDER BY raw_profile_id) AS starts
    FROM raw_company_profile LEFT JOIN source_file USING (source_file_id)
), numbered AS (
    SELECT *, (sum(starts::int) OVER (PARTITION BY exchange_code, ticker ORDER BY raw_profile_id))::int AS version_no
    FROM marked
), versions AS (
    SELECT exchange_code, ticker, version_no, min(raw_profile_id) AS raw_profile_id,
           company_name, sector, industry, ceo,
           max(loaded_at) FILTER (starts) AS valid_from, count(*) AS row_count
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (row_count), lead(valid_from) OVER later AS valid_to,
       lead(version_no) OVER later IS NULL AS is_current, row_count
FROM versions WINDOW later AS (PARTITION BY exchange_code, ticker ORDER BY version_no)
"""

ISSUER_GROUPS = f"""
WITH RECURSIVE members AS (
    SELECT [exchange_code, ticker] AS member, cik, cusip, isin FROM ({INSTRUMENTS})
), numbers AS (
    SELECT * FROM (SELECT member, unnest([1, 2, 3]) AS registry, unnest([cik, cusip, isin]) AS number FROM members)
    WHERE regexp_matches(number, '[1-9]')
), reach(member, other) AS (
    SELECT member, member FROM members
    UNION SELECT reach.member, b.member
    FROM reach JOIN numbers a ON a.member = reach.other JOIN numbers b USING (registry, number)
)
SELECT member[1] AS exchange_code, member[2] AS ticker, min(other)[1] AS group_exchange_code,
       min(other)[2] AS group_ticker, count(*) AS group_size
FROM reach GROUP BY member
"""
