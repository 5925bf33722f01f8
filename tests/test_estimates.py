"""Tests that sketch-based queries match exact results within their error tolerances."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest

from quarterlight.plans.audit import expected_sql as audit_sql
from quarterlight.plans.audit import queries as audit
from quarterlight.plans.core import expected_sql as core_sql
from quarterlight.plans.model import expected_sql as model_sql
from quarterlight.plans.model import queries as model
from quarterlight.plans.model import ranks
from quarterlight.plans.model.settings import FEATURES, RANK_FEATURES
from tests.comparing import run_sql
from tests.tables import make_trainer_lines, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write trainer input with per-quarter row counts near and well above the sketch capacity."""
    rows = make_trainer_lines({2011: 255, 2012: 256, 2013: 257, 2014: 30_000})
    return write_tables(tmp_path_factory.mktemp("crowded"), trainer_input=rows)


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, probability, sorted_values, tolerance):
    assert sorted_values[0] <= estimate <= sorted_values[-1]
    assert (
        bisect_left(sorted_values, estimate)
        <= (probability + tolerance) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (probability - tolerance) * len(sorted_values) - 1
    )


def query_sorted_values(sql, folder, key_columns, value_column):
    groups = defaultdict(list)
    for row in run_sql(sql, folder).to_pylist():
        groups[tuple(row[column] for column in key_columns)].append(row[value_column])
    return {key: sorted(values) for key, values in groups.items()}


def test_measure_quantiles(spark, folder):
    exact = query_sorted_values(
        core_sql.MEASURE_FACTS,
        folder,
        ["statement_type", "measure", "period_type"],
        "value",
    )
    for row in audit.measure_quantiles(spark, folder).collect():
        values = exact.pop(row[:3])
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for estimate, probability in [(row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)]:
            assert_quantile(estimate, probability, values, 0.005)
    assert not exact


def test_raw_cardinality(spark, folder):
    exact = {
        row["target_table"]: row
        for row in run_sql(audit_sql.EXACT_CARDINALITY, folder).to_pylist()
    }
    for row in audit.estimated_cardinality(spark, folder).collect():
        counts = exact.pop(row.target_table)
        assert row.raw_rows == counts["raw_rows"]
        for column in ["instruments", "core_rows"]:
            assert row[column] == pytest.approx(counts[column], rel=0.05, abs=2)
    assert not exact


def test_tail_cutoffs(spark, folder):
    exact = query_sorted_values(
        model_sql.INPUT_LINES, folder, ["entry_quarter"], "target_return"
    )
    for row in model.estimated_tail_cutoffs(spark, folder).collect():
        returns = exact.pop(row[:1])
        assert_quantile(row.low_cutoff, 0.15, returns, 0.001)
        assert_quantile(row.high_cutoff, 0.85, returns, 0.001)
        assert row.quarter_rows == len(returns)
        assert row.low_rows == sum(value <= row.low_cutoff for value in returns)
        assert row.high_rows == sum(value >= row.high_cutoff for value in returns)
    assert not exact


def test_feature_bounds(spark, folder):
    train_ids_sql = f"SELECT line_no FROM ({model_sql.TAIL_LABELS}) WHERE year(report_date) BETWEEN 2010 AND 2014"
    train = run_sql(
        f"SELECT * FROM ({model_sql.UNIMPUTED_FEATURES}) WHERE line_no IN ({train_ids_sql})",
        folder,
    )
    estimates = model.estimated_feature_bounds(spark, folder).collect()
    assert sorted(row.feature for row in estimates) == sorted(FEATURES)
    for row in estimates:
        non_null_values = sorted(train[row.feature].drop_null().to_pylist())
        assert (row.train_rows, row.missing_rows) == (
            len(train),
            len(train) - len(non_null_values),
        )
        assert_quantile(row.median, 0.5, non_null_values or [0], 0.001)
        if imputed_values := sorted(non_null_values + [row.median] * row.missing_rows):
            assert_quantile(row.lower_bound, 0.01, imputed_values, 0.001)
            assert_quantile(row.upper_bound, 0.99, imputed_values, 0.001)
        else:
            assert row.lower_bound is row.upper_bound is None


def test_quarter_ranks(spark, folder):
    exact = run_sql(model_sql.QUARTER_RANKS, folder).sort_by("line_no").to_pydict()
    estimated = (
        model.estimated_quarter_ranks(spark, folder)
        .toArrow()
        .sort_by("line_no")
        .to_pydict()
    )
    assert (estimated["line_no"], estimated["entry_quarter"]) == (
        exact["line_no"],
        exact["entry_quarter"],
    )
    for feature in RANK_FEATURES:
        assert [rank is None for rank in estimated[feature]] == [
            rank is None for rank in exact[feature]
        ]
        rank_rows = sorted(
            {
                row
                for row in zip(
                    exact["entry_quarter"], exact[feature], estimated[feature]
                )
                if None not in row
            }
        )
        assert all(
            0 <= estimate <= 1 and abs(estimate - rank) <= 0.005
            for _, rank, estimate in rank_rows
        )
        for previous, current in zip(rank_rows, rank_rows[1:]):
            assert previous[0] != current[0] or (
                previous[1] < current[1] and previous[2] <= current[2]
            )


def test_quarter_ranks_use_quantile_knots_when_quarter_count_exceeds_broadcast_limit(
    spark, tmp_path
):
    large_quarter_rows = make_trainer_lines({2014: 3000})
    year_offsets = range(1, ranks.MAX_BROADCAST_QUARTERS + 2)
    singleton_rows = [
        large_quarter_rows[0] | {"line_no": -n, "entry_quarter": date(2100 + n, 1, 1)}
        for n in year_offsets
    ]
    folder = write_tables(tmp_path, trainer_input=large_quarter_rows + singleton_rows)
    test_quarter_ranks(spark, folder)
    estimated_df = model.estimated_quarter_ranks(spark, folder).filter("line_no > 0")
    assert (
        estimated_df.select("earnings_yield_rank").distinct().count() <= ranks.KNOTS + 1
    )
