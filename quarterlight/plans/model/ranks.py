"""Feature ranks among all companies with the same entry quarter, normalized to [0, 1].

Given n values, k of which are less than or equal to a line's value, its rank is (k - 1) / (n - 1). Unlike with
``percent_rank``, ties get the maximum rank. There are few quarters and each grows with the market, so no window
here spans a whole quarter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.expressions import nested_literal
from quarterlight.operators.joins import broadcast_if_small
from quarterlight.operators.ranking import with_ranks
from quarterlight.plans.model.lines import unpivot_features
from quarterlight.plans.model.settings import LOWER_IS_BETTER, RANK_FEATURES
from quarterlight.sources.schemas import RANK_INPUTS
from quarterlight.sources.workspace import materialize_checkpoint

RANK_PARTITION_COLUMNS = ["feature_no", "entry_quarter"]

# Number of quantiles (knots) used to estimate a rank. Each has a relative error of at most 1 / KNOT_ACCURACY.
KNOTS = 256
KNOT_ACCURACY = 2_000

# The knots take 30 kB per quarter. Above this limit, a shuffle join replaces the broadcast, with the same result.
MAX_BROADCAST_QUARTERS = 1_000

_ROUNDING_SCALE = 1e10


def rank_feature_values(
    lines: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per line and non-null rank input, with its ``rank``. Scans ``lines`` three times."""
    unpivoted = unpivot_features(
        lines, ["line_no", "entry_quarter", *extra_columns], RANK_INPUTS
    ).filter("value IS NOT NULL")
    is_reversed = F.col("feature_no").isin(
        [RANK_INPUTS.index(name) for name in LOWER_IS_BETTER]
    )
    rank = _normalized_rank(F.col("rows_up_to"), F.col("group_rows"), is_reversed)
    return with_ranks(unpivoted, RANK_PARTITION_COLUMNS, "value", "line_no").select(
        "line_no", *RANK_PARTITION_COLUMNS, *extra_columns, rank.alias("rank")
    )


def with_quarter_ranks(
    lines: DataFrame, output_filter: Column | None = None
) -> DataFrame:
    """Replace the rank inputs with ranks computed over all lines, returning only lines matching ``output_filter``."""
    lines = lines.withColumn(
        "wanted", F.lit(True) if output_filter is None else output_filter
    )
    pivot_exprs = [
        F.expr(f"max(rank) FILTER (WHERE feature_no = {feature_no}) AS {name}")
        for feature_no, name in enumerate(RANK_FEATURES)
    ]
    # A line's ranks are spread across partitions, so partial aggregation before the shuffle would only widen the rows.
    unpivoted_ranks = (
        rank_feature_values(lines, ["wanted"]).filter("wanted").repartition("line_no")
    )
    ranks = unpivoted_ranks.groupBy("line_no").agg(*pivot_exprs)
    return (
        lines.filter("wanted")
        .drop("wanted", *RANK_INPUTS)
        .join(ranks.hint("merge"), "line_no", "left")
    )


def estimate_ranks(lines: DataFrame) -> DataFrame:
    """Return ``line_no``, ``entry_quarter`` and ranks accurate to within 0.005, without sorting the lines.

    A sketch computes evenly spaced quantiles (knots) per quarter and feature, and each value is located among them
    by binary search. If a quarter has no more values than knots, every value is a knot and its ranks are exact.
    """
    quantile_levels = nested_literal(
        [knot / KNOTS for knot in range(1, KNOTS + 1)], "array<double>"
    )
    quarter_stats = lines.groupBy("entry_quarter").agg(
        *[
            F.percentile_approx(name, quantile_levels, KNOT_ACCURACY).alias(
                f"{name}_knots"
            )
            for name in RANK_INPUTS
        ],
        *[F.count(name).alias(f"{name}_values") for name in RANK_INPUTS],
    )
    joined = lines.join(
        broadcast_if_small(
            materialize_checkpoint(quarter_stats), MAX_BROADCAST_QUARTERS
        ),
        "entry_quarter",
    )
    joined = joined.withColumns({f"{name}_passed": F.lit(0) for name in RANK_INPUTS})
    # Unroll the binary search into one projection per step so that it stays in whole-stage codegen.
    for stride in (1 << power for power in reversed(range(KNOTS.bit_length()))):
        step_template = (
            "{0}_passed + if(get({0}_knots, {0}_passed + {1} - 1) <= {0}, {1}, 0)"
        )
        joined = joined.withColumns(
            {
                f"{name}_passed": F.expr(step_template.format(name, stride))
                for name in RANK_INPUTS
            }
        )

    def estimate_rank(name: str) -> Column:
        cumulative_count = F.expr(
            f"greatest(ceil({name}_passed * {name}_values / {KNOTS}), 1)"
        )
        return F.when(
            F.isnotnull(name),
            _normalized_rank(
                cumulative_count,
                F.col(f"{name}_values"),
                F.lit(name in LOWER_IS_BETTER),
            ),
        )

    return joined.select(
        "line_no",
        "entry_quarter",
        *[estimate_rank(name).alias(f"{name}_rank") for name in RANK_INPUTS],
    )


def _normalized_rank(
    cumulative_count: Column, total_count: Column, is_reversed: Column
) -> Column:
    """Normalize a rank to [0, 1], using 0.5 for a group with a single value.

    Rounds to ten decimal places by scaling, which is much faster than converting through a decimal type.
    """
    ascending_rank = F.coalesce(
        F.try_divide(cumulative_count - 1, total_count - 1), F.lit(0.5)
    )
    return (
        F.floor(
            F.when(is_reversed, 1 - ascending_rank).otherwise(ascending_rank)
            * _ROUNDING_SCALE
            + 0.5
        )
        / _ROUNDING_SCALE
    )
