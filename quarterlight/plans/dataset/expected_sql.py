"""DuckDB reference queries for the dataset jobs, run against views named after the input tables."""

from quarterlight.plans.core.expected_sql import (
    CURRENT_BARS,
    CURRENT_PROFILES,
    DATED_STATEMENTS,
    LOADED_BEFORE_CUTOFF,
    PERIOD_KEY_SQL,
    REPORTING_PERIODS,
    statement_table_sql,
)
from quarterlight.plans.dataset.features import FEATURE_MEASURES

_CORE = {
    statement_type: statement_table_sql(statement_type, measures)
    for statement_type, measures in FEATURE_MEASURES.items()
}

REVENUE_GROWTH = f"""
SELECT {PERIOD_KEY_SQL}, revenue, revenue / nullif(one_back, 0) - 1 AS revenue_growth_qoq,
       revenue / nullif(four_back, 0) - 1 AS revenue_growth_yoy,
       (coalesce(revenue, one_back) > one_back)::int AS revenue_growing_qoq_flag,
       (coalesce(revenue, four_back) > four_back)::int AS revenue_growing_yoy_flag
FROM (SELECT *, lag(revenue) OVER history AS one_back, lag(revenue, 4) OVER history AS four_back
      FROM ({_CORE["income_statement"]})
      WINDOW history AS (PARTITION BY exchange_code, ticker, period_type ORDER BY report_date))
"""


def _yield_sql(multiple: str) -> str:
    return f"1 / nullif(greatest({multiple}, 0), 0)"


def _within_limit_sql(multiple: str, limit: int) -> str:
    return f"(coalesce({multiple}, -1) BETWEEN 0 AND {limit})::int"


VALUATION = f"""
SELECT *, {_yield_sql("pe_ratio")} AS earnings_yield, {_yield_sql("price_to_sales")} AS sales_yield,
       {_yield_sql("price_to_book")} AS book_yield, {_yield_sql("price_to_free_cash_flow")} AS free_cash_flow_yield,
       {_yield_sql("ev_to_ttm_sales")} AS ev_sales_yield, {_within_limit_sql("pe_ratio", 25)} AS pe_reasonable_flag,
       {_within_limit_sql("price_to_sales", 8)} AS price_to_sales_reasonable_flag,
       {_within_limit_sql("price_to_book", 8)} AS price_to_book_reasonable_flag,
       {_within_limit_sql("ev_to_ttm_sales", 8)} AS ev_to_sales_reasonable_flag,
       {_within_limit_sql("price_to_free_cash_flow", 30)} AS price_to_fcf_reasonable_flag,
       list_avg([pe_reasonable_flag, price_to_sales_reasonable_flag, price_to_book_reasonable_flag,
                 ev_to_sales_reasonable_flag, price_to_fcf_reasonable_flag]) AS not_overvalued_score
FROM ({_CORE["multiples"]})
"""

QUALITY = f"""
SELECT *, ln(nullif(greatest(market_cap, 0), 0)) AS market_cap_log
FROM ({_CORE["ratios_profitability"]})
LEFT JOIN ({_CORE["ratios_liquidity"]}) USING ({PERIOD_KEY_SQL})
LEFT JOIN ({_CORE["ratios_credit"]}) USING ({PERIOD_KEY_SQL})
LEFT JOIN ({_CORE["enterprise_value"]}) USING ({PERIOD_KEY_SQL})
"""

PRICED_DAYS = f"""
SELECT exchange_code, ticker, trade_date, adj_close,
       row_number() OVER (PARTITION BY exchange_code, ticker ORDER BY trade_date) AS day_no
FROM ({CURRENT_BARS}) WHERE adj_close IS NOT NULL
"""

REPORTS = f"""
SELECT DISTINCT exchange_code, ticker, report_date FROM ({DATED_STATEMENTS})
WHERE period_type = 'quarterly' AND year(report_date) >= 2009
"""


def _holdings_sql(lags: list[int], horizons: list[int]) -> str:
    return f"""
    WITH days AS MATERIALIZED ({PRICED_DAYS}), wishes AS (
        SELECT *, unnest({horizons}) AS horizon FROM (SELECT *, unnest({lags}) AS entry_lag_days FROM ({REPORTS}))
    )
    SELECT w.*, b.trade_date AS entry_trade_date, b.adj_close AS entry_adj_close, s.trade_date AS target_trade_date,
           s.adj_close AS target_adj_close, s.adj_close::double / nullif(b.adj_close, 0)::double - 1 AS target_return,
           make_date(year(b.trade_date), quarter(b.trade_date) * 3 - 2, 1) AS entry_quarter
    FROM wishes w
    ASOF JOIN days b ON w.exchange_code = b.exchange_code AND w.ticker = b.ticker
                    AND w.report_date + w.entry_lag_days <= b.trade_date
    LEFT JOIN days s ON s.exchange_code = b.exchange_code AND s.ticker = b.ticker AND s.day_no = b.day_no + w.horizon
    """


FORWARD_RETURNS = (
    f"SELECT * EXCLUDE (entry_lag_days, horizon) FROM ({_holdings_sql([60], [252])})"
)

HORIZON_SWEEP = f"""
SELECT * EXCLUDE (entry_adj_close, target_adj_close, entry_quarter) FROM ({_holdings_sql([30, 60, 90], [21, 63, 126, 252])})
WHERE target_return IS NOT NULL
"""

ROLLOVER_CHAIN = f"""
WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT exchange_code, ticker, report_date, entry_trade_date, target_trade_date, target_return
    FROM ({FORWARD_RETURNS}) WHERE target_return IS NOT NULL
), links AS (
    (SELECT *, 1 AS link_no, 1 + target_return AS growth_factor FROM candidates
     QUALIFY report_date = min(report_date) OVER (PARTITION BY exchange_code, ticker))
    UNION ALL
    (SELECT c.*, link_no + 1, growth_factor * (1 + c.target_return)
     FROM links l JOIN candidates c USING (exchange_code, ticker) WHERE c.entry_trade_date >= l.target_trade_date
     QUALIFY c.report_date = min(c.report_date) OVER (PARTITION BY exchange_code, ticker))
)
SELECT exchange_code, ticker, link_no, * EXCLUDE (exchange_code, ticker, link_no) FROM links
"""

DAILY_VALUATION = f"""
SELECT d.* EXCLUDE (day_no), report_date, (trade_date - report_date)::int AS report_age_days, pe_ratio, earnings_yield,
       not_overvalued_score
FROM ({PRICED_DAYS}) d ASOF LEFT JOIN (SELECT * FROM ({VALUATION}) WHERE period_type = 'quarterly') v
ON d.exchange_code = v.exchange_code AND d.ticker = v.ticker AND d.trade_date >= v.report_date + 60
"""

SCOPE = f"""
SELECT exchange_code, ticker, (row_number() OVER (ORDER BY ticker, exchange_code))::int AS scope_rank,
       count(*) AS base_periods, min(report_date) AS first_report_date, max(report_date) AS last_report_date
FROM ({REPORTS}) WHERE exchange_code IN ('NASDAQ', 'NYSE') GROUP BY exchange_code, ticker QUALIFY scope_rank <= 10000
"""

_OUTCOMES = f"""
SELECT *, CASE WHEN exchange_code NOT IN ('NASDAQ', 'NYSE') OR year(report_date) < 2010 THEN 'out_of_scope'
               WHEN entry_trade_date IS NULL THEN 'no_entry_price' WHEN target_return IS NULL THEN 'no_return'
               WHEN market_cap IS NULL THEN 'no_market_cap' WHEN market_cap < 1e10 THEN 'small_cap'
               WHEN entry_adj_close < 1 THEN 'low_price' ELSE 'eligible' END AS outcome
FROM ({REPORTING_PERIODS})
LEFT JOIN ({REVENUE_GROWTH}) USING ({PERIOD_KEY_SQL})
LEFT JOIN ({VALUATION}) USING ({PERIOD_KEY_SQL})
LEFT JOIN ({QUALITY}) USING ({PERIOD_KEY_SQL})
LEFT JOIN ({FORWARD_RETURNS}) USING (exchange_code, ticker, report_date)
WHERE period_type = 'quarterly'
"""

DATASET = f"""
SELECT exchange_code, ticker, sector, industry, o.* EXCLUDE (exchange_code, ticker, revenue, outcome)
FROM ({_OUTCOMES}) o LEFT JOIN ({CURRENT_PROFILES}) USING (exchange_code, ticker) WHERE outcome = 'eligible'
"""

ELIGIBILITY_FUNNEL = f"""
SELECT exchange_code, year(report_date)::int AS report_year, outcome, count(*) AS period_count,
       count(DISTINCT ticker) AS instrument_count
FROM ({_OUTCOMES}) GROUP BY ALL
"""

_OLD_DATASET = DATASET.replace("FROM raw_", "FROM old_")

DATASET_REFRESH = f"""
WITH old_company_profile AS (SELECT * FROM raw_company_profile WHERE {LOADED_BEFORE_CUTOFF}),
     old_price_daily AS (SELECT * FROM raw_price_daily WHERE {LOADED_BEFORE_CUTOFF}),
     old_statement AS (SELECT * FROM raw_statement WHERE {LOADED_BEFORE_CUTOFF})
SELECT exchange_code, ticker, report_date,
       CASE WHEN b.target_return IS NULL THEN 'added' WHEN a.target_return IS NULL THEN 'removed'
            WHEN a.entry_trade_date != b.entry_trade_date OR a.entry_adj_close != b.entry_adj_close
              OR a.target_trade_date != b.target_trade_date OR a.target_adj_close != b.target_adj_close THEN 'relabeled'
            ELSE 'same_label' END AS action,
       b.target_return AS old_target_return, a.target_return AS new_target_return,
       b.market_cap AS old_market_cap, a.market_cap AS new_market_cap
FROM ({_OLD_DATASET}) b FULL JOIN ({DATASET}) a USING (exchange_code, ticker, report_date)
"""

SCREEN_BACKTEST = f"""
WITH members AS (
    UNPIVOT (SELECT *, 1 AS "all" FROM ({DATASET})) ON COLUMNS('_flag$|^all$') INTO NAME portfolio VALUE flag
), quotes AS (
    SELECT *, adj_close::DOUBLE / lag(adj_close::DOUBLE) OVER days - 1 AS quote_return
    FROM ({PRICED_DAYS}) WHERE adj_close > 0 WINDOW days AS (PARTITION BY exchange_code, ticker ORDER BY trade_date)
), held AS (
    SELECT DISTINCT portfolio, exchange_code, ticker, trade_date, quote_return
    FROM members JOIN quotes USING (exchange_code, ticker)
    WHERE flag = 1 AND trade_date > entry_trade_date AND trade_date <= target_trade_date
), grown AS (
    SELECT portfolio, trade_date, count(*) AS holdings, avg(quote_return) AS daily_return,
           product(1 + avg(quote_return)) OVER (PARTITION BY portfolio ORDER BY trade_date) AS growth_factor
    FROM held GROUP BY portfolio, trade_date
)
SELECT *, growth_factor / greatest(1, max(growth_factor) OVER so_far) AS share_of_peak
FROM grown WINDOW so_far AS (PARTITION BY portfolio ORDER BY trade_date)
"""
