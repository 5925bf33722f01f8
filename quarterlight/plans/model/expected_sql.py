"""DuckDB reference queries for model preprocessing and the factor reports, run against the trainer_input view."""

from quarterlight.functions.expected_sql import double_sql
from quarterlight.plans.model.settings import FEATURES, RANK_FEATURES
from quarterlight.sources.schemas import FLAG_FEATURES, RANK_INPUTS

_NUMERIC_COLUMNS_SQL = ", ".join(
    f"{double_sql(name)} AS {name}"
    for name in ["target_return", *FLAG_FEATURES, *RANK_INPUTS]
)

ALL_LINES = f"SELECT line_no, exchange_code, ticker, report_date, entry_quarter, {_NUMERIC_COLUMNS_SQL} FROM trainer_input"

INPUT_LINES = f"SELECT * FROM ({ALL_LINES}) WHERE target_return IS NOT NULL"


def _rank_sql(name: str) -> str:
    max_rank = f"count({name}) OVER (PARTITION BY entry_quarter ORDER BY {name})"
    count = f"count({name}) OVER (PARTITION BY entry_quarter)"
    rank = f"CASE WHEN {name} IS NULL THEN NULL WHEN {count} = 1 THEN 0.5 ELSE ({max_rank} - 1) / ({count} - 1) END"
    return f"round({'1 - ' if name == 'total_debt_to_ebitda' else ''}{rank}, 10) AS {name}_rank"


def _unpivot_sql(query: str, features: list[str]) -> str:
    columns = ", ".join(features)
    return f"SELECT * EXCLUDE ({columns}), unnest({features}) AS feature, unnest([{columns}]) AS value FROM ({query})"


QUARTER_RANKS = f"SELECT line_no, entry_quarter, {', '.join(map(_rank_sql, RANK_INPUTS))} FROM ({INPUT_LINES})"

TAIL_LABELS = f"""
SELECT * EXCLUDE (place, tail), (place > quarter_rows - tail)::int AS target_class FROM (
    SELECT line_no, exchange_code, ticker, report_date, entry_quarter, target_return,
           count(*) OVER (PARTITION BY entry_quarter) AS quarter_rows, greatest(quarter_rows * 15 // 100, 1) AS tail,
           row_number() OVER (PARTITION BY entry_quarter ORDER BY target_return, report_date, line_no) AS place
    FROM ({INPUT_LINES}))
WHERE place <= tail OR place > quarter_rows - tail
"""

_SPLIT = f"""
SELECT line_no, report_date, if(year(report_date) <= 2014, 'train', 'test') AS split, target_class
FROM ({TAIL_LABELS}) WHERE year(report_date) BETWEEN 2010 AND 2020
"""

SPLIT_WEIGHTS = f"""
SELECT *, CASE split WHEN 'train' THEN split_rows / nullif(2 * class_rows, 0) END AS class_weight,
       split_rows >= 500 AS enough_rows
FROM (SELECT split, target_class, count(line_no) AS class_rows,
             (sum(count(line_no)) OVER (PARTITION BY split))::bigint AS split_rows,
             min(report_date) AS first_report_date, max(report_date) AS last_report_date
      FROM (VALUES ('train', 0), ('train', 1), ('test', 0), ('test', 1)) cells(split, target_class)
      LEFT JOIN ({_SPLIT}) USING (split, target_class) GROUP BY split, target_class)
"""

UNIMPUTED_FEATURES = f"""
SELECT line_no, {", ".join(FEATURES)} FROM ({INPUT_LINES}) JOIN ({QUARTER_RANKS}) USING (line_no)
"""

_SPLIT_FEATURE_VALUES = _unpivot_sql(
    f"SELECT * FROM ({_SPLIT}) JOIN ({UNIMPUTED_FEATURES}) USING (line_no)", FEATURES
)

FEATURE_BOUNDS = f"""
WITH train AS (
    SELECT *, coalesce(median(value) OVER (PARTITION BY feature), 0) AS middle
    FROM ({_SPLIT_FEATURE_VALUES}) WHERE split = 'train'
)
SELECT feature, count(line_no) AS train_rows, count(line_no) - count(value) AS missing_rows,
       coalesce(max(middle), 0) AS median, quantile_cont(coalesce(value, middle), 0.01) AS lower_bound,
       quantile_cont(coalesce(value, middle), 0.99) AS upper_bound
FROM (SELECT unnest({FEATURES}) AS feature) LEFT JOIN train USING (feature) GROUP BY feature
"""

_PREPARED_FEATURE_VALUES = f"""
WITH cells AS MATERIALIZED ({_SPLIT_FEATURE_VALUES}), bounds AS MATERIALIZED ({FEATURE_BOUNDS})
SELECT line_no, split, target_class, feature,
       least(greatest(coalesce(value, median), lower_bound), upper_bound) AS value
FROM cells JOIN bounds USING (feature)
"""

PREPARED_MATRIX = f"""
PIVOT ({_PREPARED_FEATURE_VALUES}) ON feature IN {tuple(FEATURES)} USING max(value) GROUP BY line_no, split, target_class
"""

_SCORES = f"SELECT feature, target_class, round(value, 12) AS score FROM ({_PREPARED_FEATURE_VALUES}) WHERE split = 'test'"


def _mean_rank_sql(column: str, partition_by: str) -> str:
    min_rank = f"rank() OVER (PARTITION BY {partition_by} ORDER BY {column})"
    return (
        f"{min_rank} + (count(*) OVER (PARTITION BY {partition_by}, {column}) - 1) / 2"
    )


FACTOR_BASELINES = f"""
WITH counted AS (
    SELECT feature, count(*) FILTER (target_class = 0) AS n, count(*) FILTER (target_class = 1) AS p,
           count(*) FILTER (target_class = 0 AND score < 0.5) AS tn,
           count(*) FILTER (target_class = 1 AND score >= 0.5) AS tp, sum(place * target_class) AS rank_sum
    FROM (SELECT unnest({FEATURES}) AS feature)
    LEFT JOIN (SELECT *, {_mean_rank_sql("score", "feature")} AS place FROM ({_SCORES})) USING (feature) GROUP BY feature
)
SELECT feature, tn AS true_negatives, n - tn AS false_positives, p - tp AS false_negatives, tp AS true_positives,
       (tp + tn) / nullif(p + n, 0) AS accuracy, (tp / nullif(p, 0) + tn / nullif(n, 0)) / 2 AS balanced_accuracy,
       (rank_sum - p * (p + 1) / 2) / nullif(p * n, 0) AS roc_auc
FROM counted
"""

FACTOR_ROC_CURVES = f"""
SELECT DISTINCT feature, dense_rank() OVER falling AS point_no, score AS threshold,
       (sum(target_class) OVER falling)::bigint AS true_positives,
       (sum(1 - target_class) OVER falling)::bigint AS false_positives,
       true_positives / nullif(sum(target_class) OVER (PARTITION BY feature), 0) AS tpr,
       false_positives / nullif(sum(1 - target_class) OVER (PARTITION BY feature), 0) AS fpr
FROM ({_SCORES}) WINDOW falling AS (PARTITION BY feature ORDER BY score DESC)
"""

_RANKS_WITH_RETURNS = f"SELECT r.*, target_return FROM ({QUARTER_RANKS}) r JOIN ({INPUT_LINES}) USING (line_no)"

FACTOR_RETURN_SPREADS = f"""
SELECT feature, entry_quarter, count(*) AS ranked_rows, count(*) FILTER (value >= 0.85) AS top_rows,
       count(*) FILTER (value <= 0.15) AS bottom_rows, avg(target_return) FILTER (value >= 0.85) AS top_return,
       avg(target_return) FILTER (value <= 0.15) AS bottom_return, top_return - bottom_return AS spread
FROM ({_unpivot_sql(_RANKS_WITH_RETURNS, RANK_FEATURES)}) WHERE value IS NOT NULL GROUP BY feature, entry_quarter
"""

FACTOR_RANK_CORRELATIONS = f"""
SELECT feature, entry_quarter, count(value) AS pair_count,
       round(nullif(corr(x, y) FILTER (value IS NOT NULL), 'nan'::double), 12) AS rank_correlation
FROM (SELECT *, {_mean_rank_sql("value", "feature, entry_quarter, value IS NULL")} AS x,
             {_mean_rank_sql("target_return", "feature, entry_quarter, value IS NULL")} AS y
      FROM ({_unpivot_sql(INPUT_LINES, RANK_INPUTS)}))
GROUP BY feature, entry_quarter
"""
