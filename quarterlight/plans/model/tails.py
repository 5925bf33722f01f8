"""Target labels: within each entry quarter, the worst returns are class 0 and the best are class 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.expressions import fraction_to_row_count
from quarterlight.operators.joins import broadcast_if_small
from quarterlight.operators.ordering import with_row_numbers
from quarterlight.plans.model.lines import filter_lines_with_return
from quarterlight.plans.model.settings import QUANTILE_ACCURACY
from quarterlight.sources.workspace import materialize_checkpoint

RETURN_SORT_KEYS = ["target_return", "report_date", "line_no"]


def label_tails(lines: DataFrame, tail_fraction: float) -> DataFrame:
    """Return the lines in either tail with ``target_class`` and ``quarter_rows``.

    If a quarter has only one line, that line is class 1.
    """
    numbered = with_row_numbers(
        filter_lines_with_return(lines),
        ["entry_quarter"],
        RETURN_SORT_KEYS,
        "place",
        "quarter_rows",
    )
    row_number = F.col("place")
    quarter_size = F.col("quarter_rows")
    tail_size = fraction_to_row_count(quarter_size, tail_fraction)
    labelled = numbered.withColumn(
        "target_class",
        F.when(row_number > quarter_size - tail_size, 1).when(
            row_number <= tail_size, 0
        ),
    )
    return labelled.filter("target_class IS NOT NULL").drop("place")


def with_tail_class(lines: DataFrame, tail_fraction: float) -> DataFrame:
    """Keep the lines that have a return and add ``target_class``, which is null between the tails.

    Only the key columns are sorted, to find each tail's cutoff. The full-width rows are then compared to the cutoffs.
    """
    sort_key = F.struct(*RETURN_SORT_KEYS)
    target_class = F.col("target_class")
    cutoffs = (
        label_tails(lines.select("entry_quarter", *RETURN_SORT_KEYS), tail_fraction)
        .groupBy("entry_quarter")
        .agg(
            F.max(F.when(target_class == 0, sort_key)).alias("low_end"),
            F.min(F.when(target_class == 1, sort_key)).alias("high_end"),
        )
    )
    return (
        filter_lines_with_return(lines)
        .join(broadcast_if_small(materialize_checkpoint(cutoffs)), "entry_quarter")
        .withColumn(
            "target_class",
            F.when(sort_key >= F.col("high_end"), 1).when(
                sort_key <= F.col("low_end"), 0
            ),
        )
        .drop("low_end", "high_end")
    )


def estimate_tail_cutoffs(lines: DataFrame, tail_fraction: float) -> DataFrame:
    """Estimate the return cutoffs of each quarter's tails, with exact counts of the lines at or beyond them."""
    returns = filter_lines_with_return(lines).select("entry_quarter", "target_return")
    quantiles = F.percentile_approx(
        "target_return", [tail_fraction, 1 - tail_fraction], QUANTILE_ACCURACY
    )
    cutoffs = returns.groupBy("entry_quarter").agg(
        F.count("*").alias("quarter_rows"),
        quantiles[0].alias("low_cutoff"),
        quantiles[1].alias("high_cutoff"),
    )
    return (
        returns.join(
            broadcast_if_small(materialize_checkpoint(cutoffs)), "entry_quarter"
        )
        .groupBy(cutoffs.columns)
        .agg(
            F.expr("count_if(target_return <= low_cutoff) AS low_rows"),
            F.expr("count_if(target_return >= high_cutoff) AS high_rows"),
        )
    )
