"""Read the dataset file into typed rows and unpivot its features to long format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlight.errors import InvalidInputError
from quarterlight.functions.expressions import convert_columns, nested_literal
from quarterlight.functions.parsing import strict_double
from quarterlight.market import INSTRUMENT_KEY, REPORT_KEY
from quarterlight.operators.ordering import with_row_numbers
from quarterlight.sources.folder import read_parquet_or_csv, repartition_if_needed
from quarterlight.sources.schemas import FLAG_FEATURES, RANK_INPUTS

LINE_ID_COLUMNS = ["line_no", *REPORT_KEY, "entry_quarter"]

_DATE_COLUMNS = ["report_date", "entry_quarter", "target_trade_date"]
_NUMERIC_COLUMNS = [*FLAG_FEATURES, *RANK_INPUTS]


def cast_lines(raw_df: DataFrame) -> DataFrame:
    """Cast the numeric and date columns, keeping all rows. Unparseable numbers become null."""
    return convert_columns(
        raw_df, {name: f"string({name})" for name in _NUMERIC_COLUMNS}, strict_double
    ).select(
        F.col("line_no").cast("bigint"),
        *INSTRUMENT_KEY,
        *[F.col(name).cast("date") for name in _DATE_COLUMNS],
        strict_double(F.col("target_return").cast("string")).alias("target_return"),
        *_NUMERIC_COLUMNS,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV or Parquet dataset into typed rows, resolving columns by name.

    If ``line_no`` is missing, rows are numbered by exchange, ticker and report date, matching the export order.
    """
    raw_df = repartition_if_needed(read_parquet_or_csv(spark, path, "dataset"), path)
    required_cols = [
        *INSTRUMENT_KEY,
        *_DATE_COLUMNS,
        "target_return",
        *_NUMERIC_COLUMNS,
    ]
    if missing_cols := [name for name in required_cols if name not in raw_df.columns]:
        raise InvalidInputError(
            f"the dataset {path} lacks the columns {', '.join(missing_cols)}"
        )
    if "line_no" not in raw_df.columns:
        raw_df = with_row_numbers(
            raw_df.select(required_cols), [], REPORT_KEY, "line_no"
        )
    return cast_lines(raw_df)


def filter_lines_with_return(lines_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null target return, which training and evaluation require."""
    return lines_df.filter("target_return IS NOT NULL")


def unpivot_features(
    lines_df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and feature, with ``id_cols``, the index ``feature_no`` and ``value``."""
    return lines_df.selectExpr(
        *id_cols, f"posexplode(array({', '.join(features)})) AS (feature_no, value)"
    )


def feature_name(features: Sequence[str]) -> Column:
    """Return a column that maps ``feature_no`` to its feature name."""
    return nested_literal(list(features), "array<string>")[F.col("feature_no")].alias(
        "feature"
    )
