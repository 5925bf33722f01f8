"""Data quality audits of financial statement contents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarterlight.market import INSTRUMENT_KEY, PERIOD_KEY, STATEMENT_KEY
from quarterlight.operators.versions import latest_by_key
from quarterlight.plans.core.measures import MeasureMap
from quarterlight.plans.core.tables import (
    get_current_statements,
    filter_dated_statements,
    build_measure_facts,
    period_currency,
)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Additive measures, whose four quarterly values sum to the annual value.
FLOW_MEASURES = {
    "income_statement": ["revenue", "operating_income", "net_income"],
    "cash_flow": ["cash_from_operations", "free_cash_flow"],
}

# The lookback must include the first quarter (ending about 275 days before year end) but not the prior one (365).
_DAYS_TO_FIRST_QUARTER = 320


def reconcile_quarter_totals(
    raw_statements: DataFrame, measure_map: MeasureMap
) -> DataFrame:
    """Reconcile annual and TTM flow measures against the sum of their four quarters, with a 1% tolerance.

    A range window over each instrument's report dates finds the quarters without a self-join.
    """
    date_window = Window.partitionBy(*INSTRUMENT_KEY, "measure").orderBy(
        F.unix_date("report_date")
    )
    year_window = date_window.rangeBetween(-_DAYS_TO_FIRST_QUARTER, 0)
    quarter_value = F.when(F.col("period_type") == "quarterly", F.col("value"))
    return (
        build_measure_facts(raw_statements, measure_map.only(FLOW_MEASURES))
        .withColumns(
            {
                "quarters": F.count(quarter_value).over(year_window),
                "total": F.sum(quarter_value).over(year_window),
            }
        )
        .filter("period_type != 'quarterly'")
        .selectExpr(
            *PERIOD_KEY,
            "measure",
            "value AS reported_value",
            "int(quarters) AS quarter_count",
            "if(quarters = 4, total, NULL) AS quarter_sum",
            """CASE WHEN quarters < 4 THEN 'too_few_quarters'
                    WHEN quarters > 4 THEN 'too_many_quarters'
                    WHEN 100 * abs(total - value) > abs(value) THEN 'mismatch'
                    ELSE 'ok' END AS status""",
        )
    )


def find_restatements(raw_statements: DataFrame, measure_map: MeasureMap) -> DataFrame:
    """Find measures whose first and latest loaded values differ. Restatements cause look-ahead bias in features.

    Only the first and latest payloads are parsed, and only if their raw strings differ.
    """
    reports = (
        filter_dated_statements(raw_statements)
        .groupBy(STATEMENT_KEY)
        .agg(
            F.count("*").alias("version_count"),
            F.min_by("payload", "raw_statement_id").alias("original"),
            F.max_by("payload", "raw_statement_id").alias("latest"),
        )
        .filter("original != latest")
    )
    for version in ["original", "latest"]:
        parsed = measure_map.with_values(reports.withColumnRenamed(version, "payload"))
        reports = parsed.withColumnRenamed("measure_values", version)
    return (
        reports.selectExpr(
            *STATEMENT_KEY,
            "version_count",
            "posexplode(arrays_zip(original, latest)) AS (place, pair)",
        )
        .filter("NOT (pair.original <=> pair.latest)")
        .withColumn("measure", measure_map.measure_at(F.col("place")))
        .selectExpr(
            *STATEMENT_KEY,
            "measure",
            "version_count",
            "pair.original AS original_value",
            "pair.latest AS latest_value",
            "try_divide(pair.latest - pair.original, abs(pair.original)) AS relative_change",
        )
    )


def find_period_conflicts(raw_statements: DataFrame) -> DataFrame:
    """Find periods whose current statements have conflicting labels, fiscal years or currencies."""
    versions = filter_dated_statements(raw_statements).withColumn(
        "currency", period_currency()
    )
    columns_by_alias = {
        "label_count": "period_label",
        "fiscal_year_count": "fiscal_year",
        "currency_count": "currency",
    }
    # A period has one current statement per type, which bounds the size of each collect_set.
    return (
        latest_by_key(versions, STATEMENT_KEY, [F.desc("raw_statement_id")])
        .groupBy(PERIOD_KEY)
        .agg(
            F.count("*").cast("int").alias("statement_count"),
            *[
                F.size(F.collect_set(column)).alias(alias)
                for alias, column in columns_by_alias.items()
            ],
        )
        .filter(F.greatest(*columns_by_alias) > 1)
    )


def estimate_measure_quantiles(
    raw_statements: DataFrame, measure_map: MeasureMap
) -> DataFrame:
    """Compute each measure's count, min, max and approximate percentiles to detect unit errors and outliers.

    Each statement type's group holds one sketch per measure. Grouping by measure would create too many groups for
    Spark to hold their sketches in memory, causing a fallback to sort-based aggregation.
    """
    max_measure_count = max(
        (
            len(measure_map.measures(statement_type))
            for statement_type in measure_map.statement_types
        ),
        default=1,
    )
    stats_exprs = [
        f"""struct(count({value}) AS value_count, min({value}) AS min_value, max({value}) AS max_value,
                   percentile_approx({value}, array(0.01, 0.5, 0.99), {QUANTILE_ACCURACY}) AS levels)"""
        for value in (
            f"get(measure_values, {index})" for index in range(max_measure_count)
        )
    ]
    return (
        get_current_statements(raw_statements, measure_map)
        .groupBy("statement_type", "period_type")
        .agg(F.expr(f"array({', '.join(stats_exprs)})").alias("profiles"))
        .select(
            "statement_type",
            "period_type",
            F.posexplode("profiles").alias("place", "profile"),
        )
        .filter("profile.value_count > 0")
        .withColumn("measure", measure_map.measure_at(F.col("place")))
        .selectExpr(
            "statement_type",
            "measure",
            "period_type",
            "profile.value_count",
            "profile.min_value",
            "profile.levels[0] AS p01",
            "profile.levels[1] AS p50",
            "profile.levels[2] AS p99",
            "profile.max_value",
        )
    )
