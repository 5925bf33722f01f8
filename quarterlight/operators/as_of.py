"""As-of joins: match each left row to the latest time series row as of its date, or to rows at forward offsets.

Both sides are unioned into one timeline per key and matched with a single window, which costs one sort and avoids
a pairwise join. The series must have one row per key and date, so the date range bounds each key's timeline
regardless of how many versions the raw data contained.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_of_join_forward(
    left: DataFrame,
    left_date: Column,
    series: DataFrame,
    series_date: Column,
    key: Sequence[str],
    offsets: Mapping[str, int],
) -> DataFrame:
    """Add one struct column per entry in ``offsets``, holding the series row at that offset. Offset 0 is the first
    series row on or after the left row's date; offsets past the end of the series yield null.
    """
    match_exprs = {
        name: f"lead(_point, {offset + 1}) IGNORE NULLS"
        for name, offset in offsets.items()
    }
    return _as_of_join(
        left, left_date, series, series_date, key, match_exprs, "_is_probe DESC"
    )


def as_of_join_backward(
    left: DataFrame,
    left_date: Column,
    series: DataFrame,
    series_date: Column,
    key: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` with the last series row on or before the left row's date, or null if none."""
    match_exprs = {output_col: "last(_point) IGNORE NULLS"}
    return _as_of_join(
        left,
        left_date,
        series,
        series_date,
        key,
        match_exprs,
        "_is_probe ROWS UNBOUNDED PRECEDING",
    )


def _as_of_join(
    left: DataFrame,
    left_date: Column,
    series: DataFrame,
    series_date: Column,
    key: Sequence[str],
    match_exprs: Mapping[str, str],
    tiebreak_and_frame: str,
) -> DataFrame:
    def pack_into_struct(rows: DataFrame, date: Column, name: str) -> DataFrame:
        non_key_cols = ", ".join(column for column in rows.columns if column not in key)
        return rows.select(
            *key, date.alias("_day"), F.expr(f"struct({non_key_cols}) AS {name}")
        )

    timeline = pack_into_struct(left, left_date, "_probe").unionByName(
        pack_into_struct(series, series_date, "_point"), allowMissingColumns=True
    )
    window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY _day, {tiebreak_and_frame})"
    return (
        timeline.selectExpr("*", "_probe IS NOT NULL AS _is_probe")
        .selectExpr(
            *key,
            "_probe",
            *[f"{expr} {window} AS {name}" for name, expr in match_exprs.items()],
        )
        .filter("_probe IS NOT NULL")
        .selectExpr(*key, "_probe.*", *match_exprs)
    )
