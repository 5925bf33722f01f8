"""Table-level audits of the raw data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.expressions import with_column_no_inline
from quarterlight.functions.json_text import deduplicate_keys, object_fields
from quarterlight.functions.parsing import strict_numeric_text
from quarterlight.market import INSTRUMENT_KEY, PRICES, PROFILE, REPORT_KEY
from quarterlight.operators.joins import union_all
from quarterlight.plans.core.tables import (
    period_type,
    priced_days,
    filter_quarterly_statements,
)
from quarterlight.plans.dataset.features import FEATURE_MEASURES
from quarterlight.plans.load.raw_rows import rows_per_file
from quarterlight.sources.tables import TableProvider

# 2^14 registers give a standard error of 0.8 percent.
SKETCH_SIZE_LOG2 = 14

_CORE_KEY = [*INSTRUMENT_KEY, "day", "period_type"]


def _classify_raw_rows(raw: TableProvider) -> DataFrame:
    """Union raw rows into one schema: target table, core key, ``reason`` if the key is invalid, and the row as JSON."""
    exprs_by_table = {
        "raw_company_profile": [
            f"'{PROFILE}' AS target_table",
            "raw_profile_id AS raw_id",
        ],
        "raw_price_daily": [
            f"'{PRICES}' AS target_table",
            "raw_price_id AS raw_id",
            "trade_date AS day",
            "if(trade_date IS NULL, 'no_date', NULL) AS reason",
        ],
        "raw_statement": [
            "statement_type AS target_table",
            "raw_statement_id AS raw_id",
            "report_date AS day",
            "period_type",
            "CASE WHEN report_date IS NULL THEN 'no_date' WHEN period_type IS NULL THEN 'bad_period' END AS reason",
        ],
    }
    dfs = {
        name: raw[name].selectExpr("*", "to_json(struct(*)) AS raw_row")
        for name in exprs_by_table
    }
    dfs["raw_statement"] = dfs["raw_statement"].withColumn("period_type", period_type())
    common_columns = ["source_file_id", "row_no", *INSTRUMENT_KEY, "raw_row"]
    return union_all(
        dfs[name].selectExpr(*exprs, *common_columns)
        for name, exprs in exprs_by_table.items()
    )


def quarantined_rows(raw: TableProvider) -> DataFrame:
    """Return the full raw rows that have a missing date or unknown period type, with the rejection reason."""
    return (
        _classify_raw_rows(raw).filter("reason IS NOT NULL").drop("day", "period_type")
    )


def dropped_rows(raw: TableProvider) -> DataFrame:
    """Count kept, superseded, dropped and orphaned (no matching source file) rows for each raw table."""
    outcome_counts = (
        _classify_raw_rows(raw)
        .groupBy("target_table", "reason", *_CORE_KEY)
        .agg(F.count("*").alias("versions"))
        .groupBy("target_table")
        .agg(
            F.expr("sum(versions) AS raw_rows"),
            F.expr("sum(if(reason = 'no_date', versions, 0)) AS no_date_rows"),
            F.expr("sum(if(reason = 'bad_period', versions, 0)) AS bad_period_rows"),
            F.expr("sum(if(reason IS NULL, versions - 1, 0)) AS superseded_rows"),
            F.expr("count_if(reason IS NULL) AS kept_rows"),
        )
    )
    orphan_counts = rows_per_file(raw).join(
        raw["source_file"], "source_file_id", "left_anti"
    )
    orphan_counts = orphan_counts.groupBy("target_table").agg(
        F.sum("raw_rows").alias("orphan_rows")
    )
    return outcome_counts.join(orphan_counts, "target_table", "left").fillna(0)


def estimated_cardinality(raw: TableProvider) -> DataFrame:
    """Count each raw table's rows and estimate its instruments and core rows. Only the HLL sketches are shuffled."""

    def approx_distinct_sql(column: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({column}, {SKETCH_SIZE_LOG2}))"

    return (
        _classify_raw_rows(raw)
        .selectExpr(
            "target_table",
            f"xxhash64({', '.join(INSTRUMENT_KEY)}) AS instrument",
            f"if(reason IS NULL, xxhash64({', '.join(_CORE_KEY)}), NULL) AS core_key",
        )
        .groupBy("target_table")
        .agg(
            F.count("*").alias("raw_rows"),
            F.expr(approx_distinct_sql("instrument")).alias("instruments"),
            F.expr(approx_distinct_sql("core_key")).alias("core_rows"),
        )
    )


def profile_payload_keys(
    raw_statements: DataFrame, measure_map: DataFrame
) -> DataFrame:
    """Count present, absent, null, numeric and other values for each statement type and observed or mapped key."""
    key_columns = ["statement_type", "payload_key"]
    parsed = with_column_no_inline(
        raw_statements, "fields", object_fields(F.col("payload"))
    )
    observed_keys = (
        parsed.withColumn("fields", deduplicate_keys(F.col("fields")))
        .select(
            "statement_type", F.explode_outer("fields").alias("payload_key", "value")
        )
        .filter("payload_key IS NOT NULL")
        .groupBy(key_columns)
        .agg(
            F.count("*").alias("present_rows"),
            F.count_if(F.isnull("value")).alias("null_rows"),
            F.count(strict_numeric_text(F.col("value"))).alias("numeric_rows"),
        )
    )
    mapped_keys = measure_map.groupBy(key_columns).agg(
        F.min("measure").alias("measure")
    )
    counts_by_type = raw_statements.groupBy("statement_type").agg(
        F.count("*").alias("type_rows")
    )
    return (
        observed_keys.join(mapped_keys, key_columns, "full")
        .join(counts_by_type, "statement_type", "left")
        .fillna(0)
        .selectExpr(
            *key_columns,
            "measure",
            "present_rows",
            "type_rows - present_rows AS absent_rows",
            "null_rows",
            "numeric_rows",
            "present_rows - null_rows - numeric_rows AS other_rows",
        )
    )


def instrument_coverage(raw: TableProvider) -> DataFrame:
    """Report the availability and date coverage of the dataset's inputs for each instrument."""
    statements = raw["raw_statement"]
    is_complete_sql = " AND ".join(
        f"any(statement_type = '{statement_type}')"
        for statement_type in FEATURE_MEASURES
    )
    combined_inputs = union_all(
        [
            raw["raw_company_profile"].selectExpr(
                *INSTRUMENT_KEY, "true AS is_profile"
            ),
            raw["raw_price_daily"].select(INSTRUMENT_KEY),
            statements.select(INSTRUMENT_KEY),
            priced_days(raw["raw_price_daily"]),
            filter_quarterly_statements(statements)
            .groupBy(REPORT_KEY)
            .agg(F.expr(is_complete_sql).alias("is_complete")),
        ]
    )
    return combined_inputs.groupBy(INSTRUMENT_KEY).agg(
        (F.count("is_profile") > 0).alias("has_profile"),
        F.count("trade_date").alias("priced_days"),
        F.min("trade_date").alias("first_priced_date"),
        F.max("trade_date").alias("last_priced_date"),
        F.count("report_date").alias("quarterly_reports"),
        F.count_if("is_complete").alias("complete_reports"),
        F.max("report_date").alias("last_report_date"),
    )
