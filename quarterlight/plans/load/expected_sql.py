"""Expected results of the load jobs in DuckDB SQL, over views named after the input tables."""

from quarterlight.functions.expected_sql import cell_date_sql, cell_number_sql, text_sql
from quarterlight.sources.schemas import PROFILE_FIELDS

ROUTED_FILES = """
SELECT * FROM (
    SELECT file_path, upper(p[1]) AS exchange_code, upper(p[3]) AS ticker, lower(p[4]) AS file_category,
           CASE WHEN file_category = 'ratios' AND len(p) >= 6 THEN lower(p[5]) END AS file_subcategory,
           list_filter(['annual', 'quarterly', 'ttm'], lambda w: contains(lower(p[-1]), '_' || w || '_'))[1]
               AS period_type,
           CASE WHEN file_category = 'company_data' THEN 'company_profile'
                WHEN file_category = 'price' THEN 'price_daily'
                WHEN file_category IN ('income_statement', 'balance_sheet', 'cash_flow', 'enterprise_value',
                                       'multiples', 'per_share') THEN file_category
                WHEN file_subcategory IN ('credit', 'liquidity', 'profitability', 'working_capital', 'yield_analysis')
                    THEN 'ratios_' || file_subcategory END AS target_table
    FROM (SELECT file_path, string_split(file_path, '/') AS p FROM sheet_file)
    WHERE ends_with(file_path, '.xlsx') AND len(p) >= 5 AND lower(p[2]) = 'data')
WHERE exchange_code IN ('NASDAQ', 'NYSE') AND target_table IS NOT NULL
"""

_RECORDS = r"""
SELECT file_path, row_no::int AS row_no,
       list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                      lambda c: CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END) AS texts
FROM (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS row_no
      FROM (SELECT file_path, regexp_extract_all(content, '((?:"[^"]*"|[^"\n])*)\n', 1) AS lines FROM sheet_file))
"""

HEADER_VERDICTS = f"""
WITH named AS (
    SELECT file_path, content = '' AS is_empty,
           list_transform(coalesce(texts, []), lambda c: trim(regexp_replace(lower(c), '[^a-z0-9]+', '_', 'g'), '_'))
               AS names
    FROM ({ROUTED_FILES}) JOIN sheet_file USING (file_path)
    LEFT JOIN (SELECT * FROM ({_RECORDS}) WHERE row_no = 1) USING (file_path)
), cut AS (
    SELECT *, names[1:coalesce(list_max(list_transform(names, lambda n, i: if(n = '', 0, i))), 0)] AS header_columns
    FROM named
), faults AS (
    SELECT *, list_min(list_transform(header_columns,
        lambda n, i: CASE WHEN n = '' OR list_contains(header_columns[1:i - 1], n) THEN i END))::int AS fault_position
    FROM cut
)
SELECT file_path, header_columns,
       CASE WHEN is_empty THEN 'empty_sheet' WHEN len(header_columns) = 0 THEN 'no_headers'
            WHEN header_columns[fault_position] = '' THEN 'empty_header'
            WHEN fault_position IS NOT NULL THEN 'duplicate_header' ELSE 'ok' END AS verdict,
       fault_position
FROM faults
"""

_ROWS = f"""
SELECT *, map(header_columns, cells) AS fields FROM (
    SELECT f.*, header_columns, row_no, list_transform(header_columns, lambda n, i: nullif(texts[i], '')) AS cells
    FROM ({ROUTED_FILES}) f JOIN ({HEADER_VERDICTS}) USING (file_path) JOIN ({_RECORDS}) USING (file_path)
    WHERE verdict = 'ok' AND row_no > 1)
WHERE {text_sql("array_to_string(cells, '')")} IS NOT NULL
"""

_FILES = f"""
SELECT f.*, header_columns, verdict, coalesce(n, 0) AS row_count,
       row_number() OVER (ORDER BY string_split(file_path, '/')) AS file_index
FROM ({ROUTED_FILES}) f JOIN ({HEADER_VERDICTS}) USING (file_path)
LEFT JOIN (SELECT file_path, count(*) AS n FROM ({_ROWS}) GROUP BY ALL) USING (file_path)
"""

SHEET_ROWS = f"SELECT file_path, row_no, target_table, cells, to_json(fields)::varchar AS payload FROM ({_ROWS})"

FILE_MANIFEST = f"""
SELECT file_path, exchange_code, ticker, string_split(file_path, '/')[-1] AS file_name, sheet_name, header_columns,
       strlen(content) AS file_size_bytes, sha256(content) AS file_checksum, modified_at AS source_modified_at,
       row_count
FROM ({_FILES}) JOIN sheet_file USING (file_path) WHERE verdict = 'ok'
"""

CELL_CONVERSIONS = f"""
SELECT target_table, column_name, count(*) AS cell_count, count({text_sql("cell")}) AS text_count,
       count(number) AS number_count, count({cell_date_sql("cell")}) AS date_count,
       min(number) AS min_number, max(number) AS max_number
FROM (SELECT *, {cell_number_sql("cell")} AS number
      FROM (SELECT target_table, unnest(header_columns) AS column_name, unnest(cells) AS cell FROM ({_ROWS})))
GROUP BY ALL
"""


def _cell_sql(name: str) -> str:
    return f"fields['{name}']"


def _number_columns_sql(*names: str) -> str:
    return ", ".join(
        f'{cell_number_sql(_cell_sql(name))} AS "{name}"' for name in names
    )


def _integer_column_sql(name: str, integer_type: str) -> str:
    return f"try_cast(trunc({cell_number_sql(_cell_sql(name))}) AS {integer_type}) AS {name}"


RAW_PRICES = f"""
SELECT file_path, row_no, exchange_code, ticker, {cell_date_sql(_cell_sql("date"))} AS trade_date,
       {_number_columns_sql("open", "high", "low", "close", "adj_close")},
       {_integer_column_sql("volume", "bigint")}, {_integer_column_sql("unadjusted_volume", "bigint")},
       {_number_columns_sql("change", "change_percent", "vwap")}, {text_sql(_cell_sql("label"))} AS label
FROM ({_ROWS}) WHERE target_table = 'price_daily'
"""

_PROFILE_TEXTS = ", ".join(
    f"{text_sql(_cell_sql('exchange' if name == 'exchange_name' else name))} AS {name}"
    for name in PROFILE_FIELDS[1:]
)

RAW_PROFILES = f"""
SELECT file_path, row_no, exchange_code, coalesce({text_sql(_cell_sql("ticker"))}, ticker) AS ticker, {_PROFILE_TEXTS}
FROM ({_ROWS}) WHERE target_table = 'company_profile'
"""

RAW_STATEMENTS = f"""
SELECT file_path, row_no, target_table AS statement_type, exchange_code,
       coalesce({text_sql(_cell_sql("ticker"))}, ticker) AS ticker, {cell_date_sql(_cell_sql("date"))} AS report_date,
       coalesce({text_sql(_cell_sql("period"))}, period_type) AS period, {text_sql(_cell_sql("period_label"))} AS period_label,
       {_integer_column_sql("fiscal_year", "int")}, {text_sql(_cell_sql("currency"))} AS currency, to_json(fields)::varchar AS payload
FROM ({_ROWS}) WHERE target_table NOT IN ('price_daily', 'company_profile')
"""

TRIAL_RUN = f"""
SELECT file_path, file_index::int AS file_index, target_table, verdict, row_count
FROM ({_FILES}) WHERE file_index <= 100
"""

_RAW_ROWS = """
SELECT 'company_profile' AS target_table, source_file_id FROM raw_company_profile
UNION ALL SELECT 'price_daily', source_file_id FROM raw_price_daily
UNION ALL SELECT statement_type, source_file_id FROM raw_statement
"""

_FILES_WITH_HISTORY = f"""
SELECT *, earlier_rows IS NOT NULL AS known FROM ({_FILES}) LEFT JOIN (
    SELECT file_path, count(target_table) AS earlier_rows
    FROM source_file LEFT JOIN ({_RAW_ROWS}) USING (source_file_id) GROUP BY ALL) USING (file_path)
"""

IMPORT_REPLACING = f"""
SELECT file_path, target_table,
       CASE WHEN verdict != 'ok' THEN 'rejected' WHEN known THEN 'replaced' ELSE 'loaded' END AS outcome,
       if(outcome = 'replaced', earlier_rows, 0) AS rows_removed, row_count AS rows_added
FROM ({_FILES_WITH_HISTORY})
"""

IMPORT_SKIPPING = f"""
SELECT file_path, target_table,
       CASE WHEN known THEN 'skipped' WHEN verdict != 'ok' THEN 'rejected' ELSE 'loaded' END AS outcome,
       if(known, 0, row_count) AS rows_added, coalesce(earlier_rows, row_count) AS rows_stored
FROM ({_FILES_WITH_HISTORY})
"""

IMPORT_APPENDING = f"""
SELECT target_table, coalesce(stored_rows, 0) AS rows_before, coalesce(loaded, 0) AS files_loaded,
       coalesce(repeated, 0) AS files_repeated, coalesce(added, 0) AS rows_added, rows_before + rows_added AS rows_after
FROM (SELECT target_table, count(*) AS stored_rows FROM ({_RAW_ROWS}) GROUP BY ALL)
FULL JOIN (SELECT target_table, count(*) AS loaded, count(earlier_rows) AS repeated, sum(row_count)::bigint AS added
           FROM ({_FILES_WITH_HISTORY}) WHERE verdict = 'ok' GROUP BY ALL) USING (target_table)
"""

IMPORT_STRICTLY = f"""
SELECT file_path, file_index, target_table,
       CASE WHEN file_index = stop THEN 'failed' WHEN file_index > stop THEN 'not_reached' ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', row_count, 0) AS row_count, if(stop IS NULL, 'completed', 'failed') AS batch_status
FROM (SELECT *, min(file_index) FILTER (verdict != 'ok') OVER () AS stop FROM ({_FILES}))
"""

FILES_BY_INSTRUMENT = f"""
SELECT exchange_code, ticker, target_table, count(*) FILTER (verdict = 'ok') AS loaded_files,
       count(*) FILTER (verdict != 'ok') AS rejected_files, sum(row_count)::bigint AS row_count,
       max(modified_at) FILTER (verdict = 'ok') AS last_modified_at
FROM ({_FILES}) JOIN sheet_file USING (file_path) GROUP BY ALL
"""

BATCH_AUDIT = f"""
WITH loads AS (
    SELECT *, source_file_id > min(source_file_id) OVER (PARTITION BY file_path) AS repeated FROM source_file
)
SELECT import_batch_id, status, notes, count(DISTINCT source_file_id) AS file_count,
       count(DISTINCT source_file_id) FILTER (repeated) AS repeated_files,
       count(*) FILTER (target_table = 'company_profile') AS profile_rows,
       count(*) FILTER (target_table = 'price_daily') AS price_rows,
       count(*) FILTER (target_table NOT IN ('company_profile', 'price_daily')) AS statement_rows,
       count(target_table) AS total_rows
FROM import_batch LEFT JOIN loads USING (import_batch_id) LEFT JOIN ({_RAW_ROWS}) USING (source_file_id)
GROUP BY ALL
"""
