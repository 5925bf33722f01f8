"""Expected results of the download jobs as DuckDB SQL, over views named after the input tables."""

from quarterlight.market import STATEMENT_TYPES
from quarterlight.plans.load.expected_sql import HEADER_VERDICTS, ROUTED_FILES

TICKER_UNIVERSE = """
SELECT exchange_code, symbol AS ticker, count(*) AS listing_rows FROM ticker_listing
WHERE symbol IS NOT NULL AND security_type = 'stock'
  AND exchange_name IN ('NASDAQ Global Select', 'NASDAQ Global Market', 'New York Stock Exchange')
GROUP BY ALL
"""

_REQUEST_TYPES = f"""
SELECT 'price_daily' AS target_table, 'stock-prices' AS data_type, NULL AS period
UNION ALL SELECT 'company_profile', 'profile', NULL
UNION ALL SELECT kind, replace(regexp_replace(kind, '^ratios_', 'ratios/'), '_', '-'),
                 unnest(['annual', 'quarterly', 'ttm'])
FROM (SELECT unnest({STATEMENT_TYPES}) AS kind)
"""

REQUEST_PLAN = f"""
SELECT exchange_code, ticker, data_type, period FROM ({TICKER_UNIVERSE}), ({_REQUEST_TYPES})
WHERE NOT EXISTS (SELECT 1 FROM sheet_file WHERE starts_with(file_path, exchange_code || '/data/' || ticker || '/'))
"""

MARKET_DATA = f"""
WITH usable AS (
    SELECT DISTINCT r.*, json_extract(if(json_valid(body), body, NULL), '$[*]') AS records
    FROM api_response r JOIN ({REQUEST_PLAN}) p USING (exchange_code, ticker, data_type)
    WHERE r.period IS NOT DISTINCT FROM p.period AND status_code = 200
)
SELECT exchange_code || '/data/' || ticker || '/' ||
       CASE data_type WHEN 'stock-prices' THEN 'price/' || ticker || '_price'
                      WHEN 'profile' THEN 'company_data/' || ticker || '_profile'
                      ELSE replace(data_type, '-', '_') || '/' || ticker || '_' || period || '_'
                           || regexp_replace(data_type, '[-/]', '_', 'g') END AS file_stem,
       exchange_code, ticker, data_type, period, response_id, len(records) AS record_count,
       list_unique(flatten(list_transform(records, lambda r: json_keys(r))))::int AS field_count
FROM usable WHERE list_distinct(list_transform(records, lambda r: coalesce(json_type(r), 'NULL'))) = ['OBJECT']
QUALIFY response_id = max(response_id) OVER (PARTITION BY exchange_code, ticker, data_type, period)
"""

TRANSCRIPT_PLAN = f"""
WITH grid AS (
    SELECT exchange_code, ticker, y::int AS call_year, q::int AS call_quarter
    FROM ({TICKER_UNIVERSE}), range(1950, 2026) years(y), range(1, 5) quarters(q)
)
SELECT grid.*, count(DISTINCT response_id) AS attempts
FROM grid LEFT JOIN transcript_response USING (exchange_code, ticker, call_year, call_quarter)
GROUP BY ALL HAVING count(*) FILTER (status_code = 200 AND error_text IS NULL) = 0
"""

TRANSCRIPTS = """
WITH newest AS (
    SELECT DISTINCT *, if(json_valid(body), body, NULL) AS document FROM transcript_response
    WHERE call_year BETWEEN 1950 AND 2025 AND call_quarter BETWEEN 1 AND 4
    QUALIFY response_id = max(response_id) OVER (PARTITION BY exchange_code, ticker, call_year, call_quarter)
), judged AS (
    SELECT *, CASE WHEN error_text IS NOT NULL THEN 'client' WHEN status_code IS NULL THEN NULL
                   WHEN status_code != 200 THEN 'status' WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN NULL
                   WHEN list_contains(json_keys(document), 'error') THEN 'vendor' ELSE 'none' END AS fault
    FROM newest
)
SELECT exchange_code, ticker, call_year AS year, 'Q' || call_quarter AS quarter,
       CASE fault WHEN 'none' THEN json_extract_string(document, '/date') END AS call_date,
       CASE fault WHEN 'client' THEN 'Connection Error: ' || error_text
                  WHEN 'status' THEN 'No data (Error ' || status_code || ')'
                  WHEN 'vendor' THEN 'No data found in API'
                  ELSE json_extract_string(document, '/content') END AS content
FROM judged WHERE fault IS NOT NULL
"""

DOWNLOAD_GAPS = f"""
WITH files AS MATERIALIZED (SELECT * FROM ({ROUTED_FILES}) JOIN ({HEADER_VERDICTS}) USING (file_path)), wanted AS (
    SELECT exchange_code, ticker, target_table, period AS period_type
    FROM (SELECT DISTINCT exchange_code, ticker FROM files), ({_REQUEST_TYPES})
)
SELECT w.*, if(count(verdict) = 0, 'missing', 'unreadable') AS reason
FROM wanted w LEFT JOIN files f
ON (w.exchange_code, w.ticker, w.target_table) = (f.exchange_code, f.ticker, f.target_table)
   AND (w.period_type IS NULL OR w.period_type = f.period_type)
GROUP BY ALL HAVING count(*) FILTER (verdict = 'ok') = 0
"""
