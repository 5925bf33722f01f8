"""Expected results of the audits as DuckDB SQL, over views named after the input tables."""

from quarterlight.functions.expected_sql import double_sql, valid_json_sql
from quarterlight.plans.core.expected_sql import (
    CURRENT_BARS,
    CURRENT_STATEMENTS,
    DATED_STATEMENTS,
    INSTRUMENTS,
    MEASURE_FACTS,
    PERIOD_KEY_SQL,
    measure_values_sql,
)
from quarterlight.plans.dataset.expected_sql import FORWARD_RETURNS, PRICED_DAYS
from quarterlight.plans.dataset.features import FEATURE_MEASURES

_ROW_OUTCOMES = """
SELECT *, CASE WHEN day IS NULL THEN 'no_date'
               WHEN coalesce(period, '') NOT IN ('annual', 'quarterly', 'ttm') THEN 'bad_period'
               WHEN id < max(id) OVER (PARTITION BY target_table, exchange_code, ticker, day, period) THEN 'superseded'
               ELSE 'kept' END AS fate
FROM (SELECT statement_type AS target_table, raw_statement_id AS id, source_file_id, exchange_code, ticker,
             report_date AS day, lower(period) AS period FROM raw_statement
      UNION ALL SELECT 'price_daily', raw_price_id, source_file_id, exchange_code, ticker, trade_date, 'ttm'
      FROM raw_price_daily
      UNION ALL SELECT 'company_profile', raw_profile_id, source_file_id, exchange_code, ticker, DATE 'epoch', 'ttm'
      FROM raw_company_profile)
"""

DROPPED_ROWS = f"""
SELECT target_table, count(*) AS raw_rows, count(*) FILTER (fate = 'no_date') AS no_date_rows,
       count(*) FILTER (fate = 'bad_period') AS bad_period_rows,
       count(*) FILTER (fate = 'superseded') AS superseded_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows, count(*) FILTER (file_path IS NULL) AS orphan_rows
FROM ({_ROW_OUTCOMES}) LEFT JOIN source_file USING (source_file_id) GROUP BY ALL
"""

EXACT_CARDINALITY = f"""
SELECT target_table, count(*) AS raw_rows, count(DISTINCT (exchange_code, ticker)) AS instruments,
       count(*) FILTER (fate = 'kept') AS core_rows
FROM ({_ROW_OUTCOMES}) GROUP BY ALL
"""

RESTATEMENTS = f"""
SELECT *, (latest_value - original_value) / nullif(abs(original_value), 0) AS relative_change FROM (
    SELECT statement_type, {PERIOD_KEY_SQL}, measure, count(*) AS version_count,
           first(value ORDER BY raw_statement_id) AS original_value,
           last(value ORDER BY raw_statement_id) AS latest_value
    FROM ({measure_values_sql(DATED_STATEMENTS)}) GROUP BY ALL)
WHERE original_value IS DISTINCT FROM latest_value
"""

PAYLOAD_KEYS = f"""
WITH objects AS (
    SELECT statement_type, {valid_json_sql('payload')} AS document FROM raw_statement
), entries AS (
    SELECT statement_type, unnest(json_keys(document)) AS payload_key,
           unnest(json_extract_string(document, '$.*')) AS text
    FROM objects WHERE json_type(document) = 'OBJECT'
), found AS (
    SELECT statement_type, payload_key, count(*) AS present, count(text) AS filled,
           count({double_sql("text")}) AS numbers
    FROM entries GROUP BY ALL
)
SELECT statement_type, payload_key, measure, coalesce(present, 0) AS present_rows,
       coalesce(n, 0) - present_rows AS absent_rows, coalesce(present - filled, 0) AS null_rows,
       coalesce(numbers, 0) AS numeric_rows, coalesce(filled - numbers, 0) AS other_rows
FROM found
FULL JOIN (SELECT statement_type, payload_key, min(measure) AS measure FROM measure_map GROUP BY ALL)
USING (statement_type, payload_key)
LEFT JOIN (SELECT statement_type, count(*) AS n FROM raw_statement GROUP BY ALL) USING (statement_type)
"""

PERIOD_CONFLICTS = f"""
SELECT {PERIOD_KEY_SQL}, count(*)::int AS statement_count, count(DISTINCT period_label)::int AS label_count,
       count(DISTINCT fiscal_year)::int AS fiscal_year_count,
       (count(DISTINCT currency) FILTER (statement_type NOT IN ('enterprise_value', 'multiples', 'per_share')))::int
           AS currency_count
FROM ({CURRENT_STATEMENTS}) GROUP BY ALL HAVING label_count > 1 OR fiscal_year_count > 1 OR currency_count > 1
"""

PRICE_GAPS = f"""
WITH days AS MATERIALIZED ({PRICED_DAYS})
SELECT exchange_code, ticker, a.trade_date AS gap_start, b.trade_date AS gap_end,
       (gap_end - gap_start)::int AS gap_days,
       b.adj_close::double / nullif(a.adj_close, 0)::double - 1 AS gap_return
FROM days a JOIN days b USING (exchange_code, ticker) WHERE b.day_no = a.day_no + 1 AND gap_days > 7
"""

SUSPECT_BARS = f"""
WITH judged AS (
    SELECT *, adj_close IS NULL AS unpriced, adj_close <= 0 AS non_positive, low > high AS inverted,
           NOT inverted AND NOT (open BETWEEN low AND high AND close BETWEEN low AND high) AS outside,
           unpriced OR non_positive OR inverted OR outside OR volume < 0 AS suspect
    FROM ({CURRENT_BARS})
)
SELECT exchange_code, ticker, count(*) AS days, count(*) FILTER (suspect) AS suspect_days,
       count(*) FILTER (unpriced) AS unpriced_days, count(*) FILTER (non_positive) AS non_positive_days,
       count(*) FILTER (inverted) AS inverted_days, count(*) FILTER (outside) AS outside_range_days,
       count(*) FILTER (volume < 0) AS negative_volume_days,
       min(trade_date) FILTER (suspect) AS first_suspect_date, max(trade_date) FILTER (suspect) AS last_suspect_date
FROM judged GROUP BY ALL HAVING bool_or(suspect)
"""

LABEL_WINDOWS = f"""
WITH origins AS MATERIALIZED (SELECT exchange_code, ticker, trade_date, source_file_id FROM ({CURRENT_BARS}))
SELECT exchange_code, ticker, report_date, (entry_trade_date - report_date - 60)::int AS entry_delay_days,
       (target_trade_date - entry_trade_date)::int AS holding_days, entry_file != exit_file AS is_spliced, target_return
FROM ({FORWARD_RETURNS})
NATURAL JOIN origins bought(exchange_code, ticker, entry_trade_date, entry_file)
NATURAL JOIN origins sold(exchange_code, ticker, target_trade_date, exit_file)
"""

QUARTER_GAPS = f"""
SELECT *, coalesce(report_date - qoq_base_date, 90) NOT BETWEEN 80 AND 100 AS qoq_misaligned,
       coalesce(report_date - yoy_base_date, 365) NOT BETWEEN 350 AND 380 AS yoy_misaligned
FROM (SELECT exchange_code, ticker, report_date, lag(report_date) OVER history AS qoq_base_date,
             lag(report_date, 4) OVER history AS yoy_base_date
      FROM ({CURRENT_STATEMENTS}) WHERE statement_type = 'income_statement' AND period_type = 'quarterly'
      WINDOW history AS (PARTITION BY exchange_code, ticker ORDER BY report_date))
WHERE qoq_misaligned OR yoy_misaligned
"""

INSTRUMENT_COVERAGE = f"""
WITH priced AS (
    SELECT exchange_code, ticker, count(*) AS days, min(trade_date) AS first_priced_date,
           max(trade_date) AS last_priced_date
    FROM ({PRICED_DAYS}) GROUP BY ALL
), reported AS (
    SELECT exchange_code, ticker, count(*) AS reports, count(*) FILTER (is_complete) AS complete,
           max(report_date) AS last_report_date
    FROM (SELECT exchange_code, ticker, report_date,
                 list_has_all(list(statement_type), {list(FEATURE_MEASURES)}) AS is_complete
          FROM ({DATED_STATEMENTS}) WHERE period_type = 'quarterly' GROUP BY ALL)
    GROUP BY ALL
), profiled AS (SELECT DISTINCT exchange_code, ticker, true AS found FROM raw_company_profile)
SELECT exchange_code, ticker, found IS NOT NULL AS has_profile, coalesce(days, 0) AS priced_days, first_priced_date,
       last_priced_date, coalesce(reports, 0) AS quarterly_reports, coalesce(complete, 0) AS complete_reports,
       last_report_date
FROM ({INSTRUMENTS}) LEFT JOIN profiled USING (exchange_code, ticker) LEFT JOIN priced USING (exchange_code, ticker)
LEFT JOIN reported USING (exchange_code, ticker)
"""

QUARTER_TOTALS = f"""
WITH flows AS (
    SELECT * FROM ({MEASURE_FACTS})
    WHERE statement_type = 'income_statement' AND measure IN ('revenue', 'operating_income', 'net_income')
       OR statement_type = 'cash_flow' AND measure IN ('cash_from_operations', 'free_cash_flow')
)
SELECT y.exchange_code, y.ticker, y.report_date, y.period_type, y.measure, y.value AS reported_value,
       count(q.value)::INT AS quarter_count,
       if(quarter_count = 4, sum(q.value ORDER BY q.report_date), NULL) AS quarter_sum,
       CASE WHEN quarter_count < 4 THEN 'too_few_quarters' WHEN quarter_count > 4 THEN 'too_many_quarters'
            WHEN 100 * abs(quarter_sum - y.value) > abs(y.value) THEN 'mismatch' ELSE 'ok' END AS status
FROM flows y LEFT JOIN flows q
  ON (q.exchange_code, q.ticker, q.measure, q.period_type) = (y.exchange_code, y.ticker, y.measure, 'quarterly')
 AND y.report_date - q.report_date BETWEEN 0 AND 320
WHERE y.period_type != 'quarterly'
GROUP BY y.exchange_code, y.ticker, y.report_date, y.period_type, y.measure, y.value
"""
