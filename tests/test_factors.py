"""Tests for rank correlation edge cases and shuffle volume."""

from datetime import date

import pandas as pd
import pytest

from quarterlight.plans.model.factors import compute_rank_correlations
from quarterlight.sources.schemas import RANK_INPUTS
from tests.sessions import completed_stages


def test_rank_correlations_handle_ties_nulls_duplicates_and_missing_quarter(
    spark, as_if_large
):
    quarter, (sparse_col, constant_col, single_value_col, *null_cols) = (
        date(2020, 1, 1),
        RANK_INPUTS,
    )
    rows = [
        (i, quarter, float(i % 7), float(i % 11) if i % 3 else None, 1.0, None)
        for i in range(60)
    ]
    rows += [
        *rows[:9],
        (60, quarter, 2.0, None, None, 5.0),
        (61, None, 1.0, 1.0, 1.0, 1.0),
    ]
    columns = [
        "line_no",
        "entry_quarter",
        "target_return",
        sparse_col,
        constant_col,
        single_value_col,
    ]
    input_df = spark.createDataFrame(rows, columns).selectExpr(
        "*", *[f"double(NULL) AS {column}" for column in null_cols]
    )
    ranks = (
        pd.DataFrame(rows[:-1], columns=columns)[["target_return", sparse_col]]
        .dropna()
        .rank()
    )

    expected = {
        (column, entry_quarter): (0, None)
        for column in RANK_INPUTS
        for entry_quarter in (quarter, None)
    } | {
        (sparse_col, quarter): (
            len(ranks),
            pytest.approx(ranks[sparse_col].corr(ranks.target_return), abs=1e-12),
        ),
        (constant_col, quarter): (69, None),
        (single_value_col, quarter): (1, None),
    }
    assert {
        row[:2]: row[2:] for row in compute_rank_correlations(input_df).collect()
    } == expected


def test_factor_values_are_shuffled_once(spark):
    value_exprs = [
        f"double(hash(id, '{column}')) AS {column}"
        for column in ["target_return", *RANK_INPUTS]
    ]
    input_df = spark.range(2000).selectExpr(
        "id AS line_no", "date'2020-01-01' AS entry_quarter", *value_exprs
    )
    with completed_stages(spark) as stages:
        total_pairs = sum(
            row.pair_count for row in compute_rank_correlations(input_df).collect()
        )
    assert total_pairs == 2000 * len(RANK_INPUTS)
    assert (
        total_pairs
        <= sum(stage.shuffleWriteRecords() for stage in stages)
        < 1.2 * total_pairs
    )
