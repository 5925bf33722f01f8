"""Scoring and backtesting. Every report is scored, as an investor cannot know which returns will fall in a tail."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.expressions import fraction_to_row_count
from quarterlight.market import REPORT_KEY
from quarterlight.operators.ordering import with_row_numbers
from quarterlight.plans.model.bounds import Bounds, impute_and_clip
from quarterlight.plans.model.ensemble import Ensemble, with_predictions
from quarterlight.plans.model.lines import LINE_ID_COLUMNS, cast_lines
from quarterlight.plans.model.matrix import prepare_feature_matrix, build_ranked_tails
from quarterlight.plans.model.ranks import with_quarter_ranks
from quarterlight.plans.model.settings import FEATURES, ModelSettings
from quarterlight.sources.store import Store
from quarterlight.sources.workspace import materialize_checkpoint

SCORES_TABLE = "score"
PICKS_TABLE = "portfolio_pick"

_PICK_DETAIL_COLUMNS = [
    "sector",
    "market_cap",
    "entry_quarter",
    "entry_trade_date",
    "entry_adj_close",
]


def score_lines(lines: DataFrame, ensemble: Ensemble | None) -> DataFrame:
    """Score new lines and rank them by probability within each quarter.

    Feature ranks are computed over the given lines only. The target return is not required.
    """
    ranked = with_quarter_ranks(materialize_checkpoint(lines))
    return _score_and_rank(ranked, ensemble).select(
        *LINE_ID_COLUMNS, "predicted_probability", "quarter_rank"
    )


def compute_current_picks(
    candidates: DataFrame,
    bounds: Mapping[str, Bounds],
    ensemble: Ensemble | None,
    pick_fraction: float,
) -> DataFrame:
    """Return each candidate with its features, ``predicted_probability``, ``quarter_rank`` and ``is_pick`` flag.

    ``candidates`` must have the dataset schema. Features are ranked among the candidates. Without an ensemble, the
    last three columns are null.
    """
    numbered = with_row_numbers(candidates, [], REPORT_KEY, "line_no")
    features = materialize_checkpoint(
        impute_and_clip(
            with_quarter_ranks(materialize_checkpoint(cast_lines(numbered))), bounds
        )
    )
    scored = _score_and_rank(features, ensemble)
    is_pick = F.col("quarter_rank") <= fraction_to_row_count(
        F.col("candidate_rows"), pick_fraction
    )
    scores = scored.select(
        "line_no", "predicted_probability", "quarter_rank", is_pick.alias("is_pick")
    )
    details = numbered.select("line_no", *REPORT_KEY, *_PICK_DETAIL_COLUMNS)
    details = details.join(features.select("line_no", *FEATURES), "line_no")
    return details.join(scores, "line_no", "left").drop("line_no")


def score_test_years(lines: DataFrame, settings: ModelSettings) -> DataFrame:
    """Fit the ensemble, then score all reports in the test period and rank them within each quarter, best first."""
    in_test_years = F.col("report_date").between(settings.test_start, settings.test_end)
    ranked = build_ranked_tails(lines, settings, also=in_test_years)
    return _score_and_rank(
        ranked.filter(in_test_years),
        Ensemble.fit(prepare_feature_matrix(ranked, settings), settings),
    )


def backtest(scored: DataFrame, store: Store, pick_fraction: float) -> DataFrame:
    """Store each quarter's top and bottom picks, and report their mean returns, their spread and the overall mean."""
    candidates = scored.withColumn(
        "pick_rows", fraction_to_row_count(F.col("candidate_rows"), pick_fraction)
    ).selectExpr(
        *LINE_ID_COLUMNS,
        "predicted_probability",
        "quarter_rank",
        "target_return",
        "candidate_rows",
        "pick_rows",
        "quarter_rank <= pick_rows AS is_top",
        "quarter_rank > candidate_rows - pick_rows AS is_bottom",
    )
    store.put(PICKS_TABLE, candidates.filter("is_top OR is_bottom"))
    return (
        candidates.groupBy("entry_quarter", "candidate_rows", "pick_rows")
        .agg(
            F.expr("avg(target_return) AS mean_return"),
            F.expr("avg(target_return) FILTER (WHERE is_top) AS top_return"),
            F.expr("avg(target_return) FILTER (WHERE is_bottom) AS bottom_return"),
        )
        .selectExpr("*", "top_return - bottom_return AS spread")
    )


def _score_and_rank(features: DataFrame, ensemble: Ensemble | None) -> DataFrame:
    """Score rows of ranked features and rank them by probability per quarter. Returns no rows without an ensemble."""
    scored = with_predictions(
        impute_and_clip(features, ensemble.bounds) if ensemble else features.limit(0),
        ensemble,
    )
    sort_keys = [F.desc("predicted_probability"), "line_no"]
    return with_row_numbers(
        scored, ["entry_quarter"], sort_keys, "quarter_rank", "candidate_rows"
    )
