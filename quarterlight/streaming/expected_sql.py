"""DuckDB SQL for the expected final results of the streaming jobs, run against views named after the input tables."""

from quarterlight.plans.core.expected_sql import (
    CURRENT_BARS,
    CURRENT_STATEMENTS,
    measure_values_sql,
)
from quarterlight.plans.dataset.expected_sql import FORWARD_RETURNS, REPORTS
from quarterlight.streaming.reports import HEADLINE_MEASURES

LATEST_PRICES = f"""
SELECT exchange_code, ticker, trade_date, raw_price_id, close, adj_close, volume, version_count FROM ({CURRENT_BARS})
"""

LABEL_STATES = f"""
SELECT exchange_code, ticker, report_date,
       CASE WHEN target_trade_date IS NOT NULL THEN 'closed' WHEN entry_trade_date IS NOT NULL THEN 'open'
            ELSE 'waiting' END AS status,
       entry_trade_date, target_trade_date, target_return
FROM ({REPORTS}) LEFT JOIN ({FORWARD_RETURNS}) USING (exchange_code, ticker, report_date)
"""

_HEADLINE_MEASURES_SQL = ", ".join(
    f"max(value) FILTER (statement_type = '{statement_type}' AND measure = '{measure}') AS {measure}"
    for statement_type, measure in HEADLINE_MEASURES.items()
)

ASSEMBLED_REPORTS = f"""
SELECT exchange_code, ticker, report_date, count(DISTINCT statement_type)::int AS statement_count,
       statement_count = 6 AS is_complete, {_HEADLINE_MEASURES_SQL}
FROM ({measure_values_sql(CURRENT_STATEMENTS)})
WHERE period_type = 'quarterly' AND statement_type IN {tuple(HEADLINE_MEASURES)}
GROUP BY exchange_code, ticker, report_date
"""

RESPONSE_HEALTH = """
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, data_type, count(*) AS responses,
       count(*) FILTER (status_code = 200) AS ok_responses, count(*) FILTER (status_code = 429) AS rate_limited,
       count(*) - count(status_code) AS no_answer, count(*) FILTER (status_code NOT IN (200, 429)) AS other_failures,
       coalesce(sum(strlen(body)), 0)::bigint AS body_bytes
FROM (SELECT DISTINCT * FROM api_response) GROUP BY ALL
"""
