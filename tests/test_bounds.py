"""Tests for exact medians and clipping bounds on high-cardinality features."""

import numpy as np
import pytest

from quarterlight.plans.model import bounds
from quarterlight.plans.model.settings import FEATURES


def test_bounds_are_exact_without_full_sort(spark, monkeypatch):
    captured_dfs = []
    original_fn = bounds.with_running_totals
    monkeypatch.setattr(
        bounds,
        "with_running_totals",
        lambda *args: (captured_dfs.append(args[0]), original_fn(*args))[1],
    )
    edge_case_templates = [
        "if(id % 3 = 0, NULL, {})",
        "if(id % 500 = 0, {}, NULL)",
        "NULL",
        "40 * {} - 20",
        "id % 2",
    ]
    feature_exprs = [
        f"double({template.format(f'pmod(xxhash64(id, {i}), 1000003) / 1000003')}) AS {name}"
        for i, (name, template) in enumerate(
            zip(FEATURES, edge_case_templates + ["{}"] * len(FEATURES))
        )
    ]
    train_df = spark.range(30_000).selectExpr(*feature_exprs)
    actual = bounds.collect_bounds_by_feature(
        bounds.compute_exact_bounds(train_df).collect()
    )
    for name, column in train_df.toPandas().items():
        median = column.median() if column.notna().any() else 0
        assert actual[name] == pytest.approx(
            (median, *np.quantile(column.fillna(median), [0.01, 0.99])), abs=1e-12
        )
    assert captured_dfs[0].count() < 0.1 * 30_000 * len(FEATURES)
