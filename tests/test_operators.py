"""Tests comparing the generic operators with brute-force results on skewed data with many ties."""

import random
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarterlight.operators import classifier_metrics, ranking
from quarterlight.operators.as_of import as_of_join_forward, as_of_join_backward
from quarterlight.operators.components import connected_components
from quarterlight.operators.identity import SurrogateKey
from quarterlight.operators.ordering import with_row_numbers
from quarterlight.operators.versions import latest_by_key, filter_new_or_updated
from quarterlight.sources.workspace import materialize_parquet
from tests.comparing import to_sorted_tuples


@pytest.fixture
def values():
    """Return skewed rows: most belong to one group, and a third share the same value."""
    rng = random.Random(3)
    generators = [
        lambda: rng.choice([0.0, -0.0]),
        lambda: float(rng.randrange(-9, 9)),
        lambda: rng.gauss(0, 1e6),
    ]
    rows = [
        (rng.choice("aaaaaabbc"), rng.choice(generators)(), row_id)
        for row_id in range(1500)
    ]
    return [*rows, ("alone", 1e308, 1500)]


def collect_sorted_groups(rows, value_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(value_fn(row))
    return {name: sorted(members) for name, members in groups.items()}


def test_row_numbers_within_groups(spark, values, as_if_large):
    sorted_groups = collect_sorted_groups(values, lambda row: (-row[1], row[2]))
    df = spark.createDataFrame(values, "name string, value double, id long")
    numbered_df = with_row_numbers(df, ["name"], [F.desc("value"), "id"])
    expected = [
        (n, sorted_groups[name].index((-value, n)) + 1, len(sorted_groups[name]))
        for name, value, n in values
    ]
    assert to_sorted_tuples(numbered_df, "id", "position", "group_rows") == expected


@pytest.mark.parametrize("rows_per_piece", [1, 40, 100_000])
def test_ranks_are_independent_of_bucket_boundaries(
    spark, values, monkeypatch, rows_per_piece
):
    monkeypatch.setattr(ranking, "ROWS_PER_PIECE", rows_per_piece)
    sorted_groups = collect_sorted_groups(values, lambda row: row[1])
    df = spark.createDataFrame(values, "name string, value double, id long")
    expected = [
        (
            n,
            bisect_left(sorted_groups[name], value),
            bisect_right(sorted_groups[name], value),
            len(sorted_groups[name]),
        )
        for name, value, n in values
    ]
    ranked_df = ranking.with_ranks(df, ["name"], "value", "id")
    assert (
        to_sorted_tuples(ranked_df, "id", "rows_below", "rows_up_to", "group_rows")
        == expected
    )


@pytest.mark.parametrize("rows_per_piece", [40, 100_000])
def test_ranks_among_rows_with_non_null_column(
    spark, values, monkeypatch, rows_per_piece
):
    monkeypatch.setattr(ranking, "ROWS_PER_PIECE", rows_per_piece)
    sorted_groups = collect_sorted_groups(
        [row for row in values if row[2] % 3], lambda row: row[1]
    ) | {"alone": []}
    df = spark.createDataFrame(values, "name string, value double, id long")
    expected = [
        (
            n,
            bisect_left(sorted_groups[name], value),
            bisect_right(sorted_groups[name], value),
            len(sorted_groups[name]),
        )
        for name, value, n in values
    ]
    ranked_df = ranking.with_ranks(
        df.selectExpr("*", "nullif(id % 3, 0) AS note"),
        ["name"],
        "value",
        "id",
        ["note"],
    )
    assert (
        to_sorted_tuples(
            ranked_df, "id", "note_rows_below", "note_rows_up_to", "note_group_rows"
        )
        == expected
    )


def test_running_totals_over_a_whole_table(spark, values, as_if_large):
    df = spark.createDataFrame(values, "name string, value double, id long")
    total = sum(n for _, _, n in values)
    expected = [
        (
            n,
            sum(
                other_id for _, other_value, other_id in values if other_value <= value
            ),
            total,
        )
        for _, value, n in values
    ]
    assert (
        to_sorted_tuples(
            ranking.with_running_totals(df, [], "value", ["id"]),
            "id",
            "id_up_to",
            "id_total",
        )
        == expected
    )


def test_as_of_joins(spark):
    rng = random.Random(4)
    days = {
        "dense": sorted(rng.sample(range(60), 40)),
        "sparse": [30],
        "unprobed": [1],
        "absent": [],
    }
    series_df = spark.createDataFrame(
        [(key, day) for key in days for day in days[key]], "key string, day int"
    )
    probe_rows = [
        (key, day)
        for key in ["absent", "dense", "sparse"]
        for day in range(-1, 62)
        for _ in range(2)
    ]
    probe_df = spark.createDataFrame(probe_rows, "key string, asked int")

    def get_day(key, index):
        return days[key][index] if 0 <= index < len(days[key]) else None

    forward_df = as_of_join_forward(
        probe_df,
        F.col("asked"),
        series_df,
        F.col("day"),
        ["key"],
        {"first": 0, "later": 5},
    )
    expected = [
        (
            key,
            day,
            *[get_day(key, bisect_left(days[key], day) + offset) for offset in (0, 5)],
        )
        for key, day in probe_rows
    ]
    assert (
        to_sorted_tuples(forward_df, "key", "asked", "first.day", "later.day")
        == expected
    )

    backward_df = as_of_join_backward(
        probe_df, F.col("asked"), series_df, F.col("day"), ["key"], "last"
    )
    expected = [
        (key, day, get_day(key, bisect_right(days[key], day) - 1))
        for key, day in probe_rows
    ]
    assert to_sorted_tuples(backward_df, "key", "asked", "last.day") == expected


def test_connected_components_of_chain_star_and_cycle(spark, capsys):
    chain = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(599, n) for n in range(300, 599)],
        (700, 701),
        (701, 702),
        (702, 700),
        (9, 9),
    ]
    expected = [
        (n, root)
        for root, end in [(0, 200), (300, 600), (700, 703)]
        for n in range(root + 1, end)
    ]
    components_df = connected_components(
        materialize_parquet(spark.createDataFrame(edges * 2, "a int, b int"))
    )
    assert to_sorted_tuples(components_df) == expected

    # A size estimate that grows with each iteration would stall query planning on longer chains.
    components_df.explain(mode="cost")
    assert not re.search(r"sizeInBytes=[\d.]+E\+\d{3}", capsys.readouterr().out)


def test_latest_version_replaces_entire_row_and_ties_keep_stored_row(spark):
    schema = "key string, id int, value int"
    order_by = [F.desc("id")]
    versions_df = spark.createDataFrame(
        [("a", 1, 1), ("a", 2, None), ("b", 5, 5), ("c", 1, 1), ("d", 1, 1)], schema
    )
    latest_df = latest_by_key(versions_df, ["key"], order_by)
    stored_df = spark.createDataFrame(
        [("a", 1), ("b", 5), ("c", 9), ("e", 1)], "key string, id int"
    )
    assert to_sorted_tuples(
        filter_new_or_updated(latest_df, stored_df, ["key"], order_by)
    ) == [("a", 2, None), ("d", 1, 1)]


class CollidingKey(SurrogateKey):
    """Surrogate key that forces collisions by mapping all keys to three hash values."""

    def first_choice(self):
        return F.pmod(super().first_choice(), F.lit(3))


def test_ids_stay_distinct_and_stable_when_hashes_collide(spark):
    surrogate_key = CollidingKey("member_id", ["id"])
    stored_df = surrogate_key.assign(spark.range(10, 20))
    extended_df = surrogate_key.extend(spark.range(15), stored_df)
    dimension_df = stored_df.unionByName(extended_df).distinct()
    ids = dict(to_sorted_tuples(dimension_df, "id", "member_id"))
    assert dimension_df.count() == len(set(ids.values())) == 20
    assert (
        dict(
            to_sorted_tuples(
                surrogate_key.refer(
                    spark.range(20), surrogate_key.exceptions(dimension_df)
                )
            )
        )
        == ids
    )


@pytest.fixture
def scores():
    rng = random.Random(6)
    return [
        (round(rng.random() * 0.8 + 0.2 * target, 2), target)
        for target in rng.choices([0, 1], k=400)
    ]


def test_metrics_match_brute_force_with_tied_pairs_counted_as_half(
    spark, scores, as_if_large
):
    positives, negatives = (
        [score for score, target in scores if target == label] for label in (1, 0)
    )
    true_positives = sum(score >= 0.5 for score in positives)
    true_negatives = sum(score < 0.5 for score in negatives)
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    rows = [("both", *row) for row in scores] + [("one class", 0.5, 1)]
    scored_df = spark.createDataFrame(
        rows, "name string, score double, target_class int"
    )
    both_classes, one_class = to_sorted_tuples(
        classifier_metrics.compute_metrics(scored_df, ["name"]),
        "name",
        *classifier_metrics.METRICS,
    )
    balanced_accuracy = (
        true_positives / len(positives) + true_negatives / len(negatives)
    ) / 2
    assert both_classes[1:] == pytest.approx(
        [
            (true_positives + true_negatives) / 400,
            balanced_accuracy,
            u_statistic / len(positives) / len(negatives),
        ]
    )
    assert one_class[1:] == (1, None, None)


def test_roc_curve_is_downsampled_by_fpr_percent(spark, scores, as_if_large):
    scores += [(2.0, 0)] * 5

    def positive_rate(threshold, label):
        class_scores = [score for score, target in scores if target == label]
        return sum(score >= threshold for score in class_scores) / len(class_scores)

    curve = [
        (score, positive_rate(score, 0), positive_rate(score, 1))
        for score in {score for score, _ in scores}
    ]
    expected = [
        (
            percent,
            *min(
                (point for point in curve if point[1] <= percent / 100),
                default=(None, 0, 0),
            ),
        )
        for percent in range(101)
    ]
    scored_df = spark.createDataFrame(scores, "score double, target_class int")
    assert (
        to_sorted_tuples(
            classifier_metrics.downsample_roc_curve(scored_df),
            "fpr_percent",
            "threshold",
            "fpr",
            "tpr",
        )
        == expected
    )
    assert classifier_metrics.downsample_roc_curve(
        scored_df.filter("target_class = 1")
    ).isEmpty()


def test_confusion_matrix_keeps_empty_cells(spark):
    predictions_df = spark.createDataFrame(
        [(1, 1), (1, 1), (1, 1), (1, 0)], "target_class int, predicted_label int"
    )
    expected = [
        (0, 0, 0, 0, None),
        (0, 1, 0, 0, None),
        (1, 0, 1, 4, 0.25),
        (1, 1, 3, 4, 0.75),
    ]
    assert (
        to_sorted_tuples(classifier_metrics.confusion_matrix(predictions_df))
        == expected
    )
