"""The model's features and parameters."""

import json
from dataclasses import asdict, dataclass
from datetime import date

from quarterlight.errors import InvalidInputError
from quarterlight.sources.schemas import FLAG_FEATURES, RANK_INPUTS

RANK_FEATURES = [f"{name}_rank" for name in RANK_INPUTS]
FEATURES = [*FLAG_FEATURES, *RANK_FEATURES]

# Inputs where lower values are better; their ranks are reversed.
LOWER_IS_BETTER = ["total_debt_to_ebitda"]

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# A gain at or below this threshold amounts to splitting a node that is already pure.
MIN_GAIN = 1e-12


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters of one forest and its ``weight`` in the ensemble.

    Trees are randomized by sampling rows if ``bootstrap`` is set, and by random split thresholds otherwise.
    In both cases, each feature is discretized into at most ``bins`` bins.
    """

    name: str
    trees: int
    max_depth: int
    min_leaf_rows: int
    bootstrap: bool
    weight: float
    seed: int = 42
    bins: int = 32


@dataclass(frozen=True)
class ModelSettings:
    """Training settings. Splits are inclusive report date ranges, and each needs ``min_split_rows`` rows to train."""

    train_start: date = date(2010, 1, 1)
    train_end: date = date(2014, 12, 31)
    test_start: date = date(2015, 1, 1)
    test_end: date = date(2020, 12, 31)
    tail_fraction: float = 0.15
    min_split_rows: int = 500
    random_forest: ForestSettings = ForestSettings(
        "random_forest",
        trees=600,
        max_depth=12,
        min_leaf_rows=8,
        bootstrap=True,
        weight=0.8,
    )
    extra_trees: ForestSettings = ForestSettings(
        "extra_trees",
        trees=700,
        max_depth=14,
        min_leaf_rows=6,
        bootstrap=False,
        weight=0.2,
    )

    def __post_init__(self):
        if not self.train_start <= self.train_end < self.test_start <= self.test_end:
            raise InvalidInputError("the train dates must lie before the test dates")
        if not 0 < self.tail_fraction <= 0.5:
            raise InvalidInputError("tail_fraction must lie above 0 and at most at 0.5")

    def as_json(self) -> str:
        """Serialize the settings to the JSON recorded with stored predictions."""
        return json.dumps(asdict(self), default=str)
