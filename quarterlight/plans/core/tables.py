"""Transformations that derive the 15 core tables from the raw tables.

Deduplication keeps the entire row with the highest raw id: its nulls are never filled from older versions. Every
table retains that raw id so that later loads can be merged into it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions import parsing
from quarterlight.functions.expressions import convert_columns, quoted
from quarterlight.market import (
    INSTRUMENT_KEY,
    PERIOD_KEY,
    PERIOD_TYPES,
    PRICES,
    PROFILE,
    STATEMENT_KEY,
    STATEMENT_TYPES,
    TRADING_DAY_KEY,
)
from quarterlight.operators.joins import union_all
from quarterlight.operators.versions import latest_by_key, latest_values_by_key
from quarterlight.plans.core.measures import MeasureMap
from quarterlight.sources.partitions import (
    BY_INSTRUMENT,
    BY_INSTRUMENT_AND_DATE,
    PartitionSpec,
)
from quarterlight.sources.schemas import (
    PRICE_NUMERIC_COLUMNS,
    PROFILE_FIELDS,
    RAW_ID_COLUMNS,
)
from quarterlight.sources.tables import TableProvider

INSTRUMENTS = "instrument"
PERIODS = "reporting_period"
CORE_TABLES = [INSTRUMENTS, PROFILE, PERIODS, PRICES, *STATEMENT_TYPES]

# Profile fields that identify an instrument; the remaining fields go to the core profile table.
IDENTITY_FIELDS = ["company_name", "cik", "cusip", "isin"]

# Non-string profile fields, grouped by target type.
PROFILE_DATES = ["ipo_date", "dividend_date", "ex_dividend_date", "earnings_date"]
PROFILE_DOUBLES = [
    "price",
    "dividend_yield",
    "last_dividend",
    "percentage_held_by_insiders",
    "percentage_held_by_institutions",
    "short_shares_outstanding",
    "short_shares_outstanding_percentage",
]

# Statement types whose currency field does not indicate the period's reporting currency.
TYPES_WITHOUT_CURRENCY = ["enterprise_value", "multiples", "per_share"]


def period_type() -> Column:
    """Return a raw statement's period type in lowercase, or null if it is not recognised."""
    lowercase_period = F.lower("period")
    return F.when(lowercase_period.isin(PERIOD_TYPES), lowercase_period)


def period_currency() -> Column:
    """Return a raw statement's currency, or null if its type does not provide the reporting currency."""
    return F.when(
        ~F.col("statement_type").isin(TYPES_WITHOUT_CURRENCY), F.col("currency")
    )


def filter_dated_statements(raw_statements: DataFrame) -> DataFrame:
    """Keep all statement versions with a report date and a recognised period, and add ``period_type``."""
    return raw_statements.withColumn("period_type", F.lower("period")).filter(
        F.col("report_date").isNotNull() & F.col("period_type").isin(PERIOD_TYPES)
    )


def filter_quarterly_statements(raw_statements: DataFrame) -> DataFrame:
    """Apply ``filter_dated_statements`` and keep only quarterly periods."""
    return filter_dated_statements(raw_statements).filter("period_type = 'quarterly'")


def get_distinct_instruments(raw: TableProvider) -> DataFrame:
    """Return the distinct instrument keys of all raw rows, including rows without a date or a recognised period."""
    return union_all(
        raw[table].select(INSTRUMENT_KEY) for table in RAW_ID_COLUMNS
    ).distinct()


def build_instruments(raw: TableProvider) -> DataFrame:
    """Return every instrument with the identity fields from its latest profile, if it has one."""
    profiles = latest_by_key(
        raw["raw_company_profile"], INSTRUMENT_KEY, [F.desc("raw_profile_id")]
    )
    identifiers = profiles.select(*INSTRUMENT_KEY, *IDENTITY_FIELDS, "raw_profile_id")
    return get_distinct_instruments(raw).join(identifiers, INSTRUMENT_KEY, "left")


def build_company_profiles(raw_profiles: DataFrame) -> DataFrame:
    """Return the latest profile for each instrument, with typed columns. Unparseable values become null."""
    profiles = latest_by_key(raw_profiles, INSTRUMENT_KEY, [F.desc("raw_profile_id")])
    for fields, parser in [
        (PROFILE_DATES, parsing.strict_date),
        (PROFILE_DOUBLES, parsing.strict_double),
    ]:
        profiles = convert_columns(profiles, {field: field for field in fields}, parser)
    return (
        profiles.withColumn(
            "full_time_employees", parsing.strict_bigint(F.col("full_time_employees"))
        )
        .withColumn("is_adr", parsing.strict_boolean(F.col("is_adr")))
        .selectExpr(
            "exchange_code",
            *[f for f in PROFILE_FIELDS if f not in IDENTITY_FIELDS],
            "raw_profile_id",
        )
        .withColumnRenamed("price", "profile_price")
    )


def build_reporting_periods(raw_statements: DataFrame) -> DataFrame:
    """Return one period per instrument, date and period type, using the statement with the highest raw id.

    Each statement type has its own id sequence, so ties are broken by statement type name.
    """
    candidates = filter_dated_statements(raw_statements).select(
        *PERIOD_KEY,
        "period_label",
        "fiscal_year",
        period_currency().alias("currency"),
        "raw_statement_id",
        "statement_type",
    )
    return latest_by_key(candidates, PERIOD_KEY, newest_first(PERIODS))


def get_bar_versions(raw_prices: DataFrame) -> DataFrame:
    """Return all price bar versions that have a trade date, projected to the core table's columns."""
    dated_bars = raw_prices.filter("trade_date IS NOT NULL").select(
        *TRADING_DAY_KEY, *PRICE_NUMERIC_COLUMNS, "label", "raw_price_id"
    )
    return dated_bars.withColumnRenamed("change", "change_amount")


def build_daily_prices(raw_prices: DataFrame) -> DataFrame:
    """Return the latest price bar for each instrument and trading day, without validation or cleaning."""
    return latest_by_key(
        get_bar_versions(raw_prices), TRADING_DAY_KEY, newest_first(PRICES)
    )


def priced_days(raw_prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``adj_close`` and the numeric ``extra_columns`` from the latest bar for each instrument and day.

    Days whose latest bar has a null adjusted close are dropped. Zero is a valid price.
    """
    dated_bars = raw_prices.filter("trade_date IS NOT NULL")
    return latest_values_by_key(
        dated_bars, TRADING_DAY_KEY, "raw_price_id", ["adj_close", *extra_columns]
    ).filter("adj_close IS NOT NULL")


def get_current_statements(
    raw_statements: DataFrame, measure_map: MeasureMap
) -> DataFrame:
    """Return the latest version of each statement whose type is in ``measure_map``, with its ``measure_values``.

    Parsing costs more than shuffling, so payloads are parsed after deduplication.
    """
    versions = filter_dated_statements(raw_statements).select(
        *STATEMENT_KEY, "raw_statement_id", "payload"
    )
    return measure_map.with_values(
        latest_by_key(versions, STATEMENT_KEY, [F.desc("raw_statement_id")])
    )


def build_statement_table(
    current_statements: DataFrame, measure_map: MeasureMap, statement_type: str
) -> DataFrame:
    """Filter the output of ``get_current_statements`` to one type and expand each measure into a double column."""
    measure_names = measure_map.measures(statement_type)
    return current_statements.filter(
        F.col("statement_type") == statement_type
    ).selectExpr(
        *PERIOD_KEY,
        *[
            f"measure_values[{index}] AS {quoted(name)}"
            for index, name in enumerate(measure_names)
        ],
        "raw_statement_id",
    )


def build_measure_facts(
    raw_statements: DataFrame, measure_map: MeasureMap
) -> DataFrame:
    """Return the current statements of all types in long format, with one row per non-null measure."""
    return (
        get_current_statements(raw_statements, measure_map)
        .selectExpr(*STATEMENT_KEY, "posexplode(measure_values) AS (place, value)")
        .filter("value IS NOT NULL")
        .select(
            *STATEMENT_KEY,
            measure_map.measure_at(F.col("place")).alias("measure"),
            "value",
        )
    )


def measures_by_period(raw_statements: DataFrame, measure_map: MeasureMap) -> DataFrame:
    """Pivot selected measures into one row per period, with a ``has_<type>`` flag for each statement type.

    This is equivalent to a full outer join of the core statement tables, but needs only one scan and one shuffle
    of numeric values. It also supports streaming, where the state is one id and one value per measure.
    """
    aggregations = []
    for statement_type in measure_map.statement_types:
        raw_id_for_type = F.when(
            F.col("statement_type") == statement_type, F.col("raw_statement_id")
        )
        aggregations.append(
            F.bool_or(raw_id_for_type.isNotNull()).alias(f"has_{statement_type}")
        )
        for index, name in enumerate(measure_map.measures(statement_type)):
            aggregations.append(
                F.max_by(F.get("measure_values", index), raw_id_for_type).alias(name)
            )
    return (
        measure_map.with_values(filter_dated_statements(raw_statements))
        .groupBy(PERIOD_KEY)
        .agg(*aggregations)
    )


def get_natural_key(table: str) -> list[str]:
    """Return the natural key columns of a core table."""
    return {
        INSTRUMENTS: INSTRUMENT_KEY,
        PROFILE: INSTRUMENT_KEY,
        PRICES: TRADING_DAY_KEY,
    }.get(table, PERIOD_KEY)


def get_table_layout(table: str) -> PartitionSpec:
    """Return a core table's partition spec, which limits an update to the affected instruments and years."""
    return BY_INSTRUMENT_AND_DATE if table == PRICES else BY_INSTRUMENT


def get_version_columns(table: str) -> list[str]:
    """Return the columns that order row versions in a core table: the raw id, then any tie-breakers."""
    return {
        INSTRUMENTS: ["raw_profile_id"],
        PROFILE: ["raw_profile_id"],
        PRICES: ["raw_price_id"],
        PERIODS: ["raw_statement_id", "statement_type"],
    }.get(table, ["raw_statement_id"])


def newest_first(table: str) -> list[Column]:
    """Return the sort order that puts the latest version of each key first."""
    raw_id_column, *tie_breakers = get_version_columns(table)
    return [F.desc_nulls_last(raw_id_column), *map(F.asc, tie_breakers)]
