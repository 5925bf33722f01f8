"""Unit tests for the quality and toxicity classifiers, and accuracy checks on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from quarterlight.llm import queries
from quarterlight.llm.folding import normalize_text
from quarterlight.llm.insults import INSULTS
from quarterlight.llm.labelled import Calibration, LabelledSample, SampleLimits, sigmoid
from quarterlight.llm.lexicon import learn_lexicon
from quarterlight.llm.quality_classifier import (
    QualityClassifier,
    dual_coordinate_descent,
    log_count_ratios,
)
from quarterlight.llm.toxicity import ToxicityModel
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_labelled_pandas,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)

MODELS = [(QualityClassifier, "quality_score"), (ToxicityModel, "toxicity_score")]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int").coalesce(
        1
    )


def rude(seed: int) -> str:
    """Generate synthetic prose containing insults."""
    return f"{generate_prose(seed, 30)} you idiot {generate_prose(seed + 1000, 30)} what a moron {generate_prose(seed + 2000, 30)}"


def make_small_corpus() -> tuple[list[tuple], list[tuple]]:
    rows = [
        (seed, rude(seed).upper() if seed % 4 == 0 else generate_prose(seed, 90))
        for seed in range(120)
    ]
    return rows, [(seed, int(seed % 4 != 0), int(seed % 4 == 0)) for seed in range(120)]


# The obfuscated spellings are synthetic test data.
@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT",
        "1d10t",
        "іdіоt",
        "ídïöt",
        "ＩＤＩＯＴ",
        "id​iot",
        "id!ot!!",
        "«idiot$$$",
    ],
)
def test_normalize_text_handles_obfuscated_spellings(disguised):
    assert normalize_text(f"an {disguised}, in 2024") == " an idiot in 2024 "


def test_lexicon_matches_words_stems_and_phrases_outside_exceptions():
    model = ToxicityModel({"trash": 1.0, "idiot*": 1.0, "idiot": 0.5, "shut up": 1.0})
    texts = [
        "trash trash",
        "trashy",
        "the trash can",
        "trash, trash can",
        "1diots",
        "idiot",
        "shut\nup",
        "trash " * 9,
    ]
    assert model.scores(pa.array(texts))["toxic_matches"] == [2, 0, 0, 1, 1, 1, 1, 9]
    short_score, long_score = model.scores(
        pa.array(["trash idiot", f"trash idiot {generate_prose(1, 2000)}"])
    )["toxicity_score"]
    assert short_score > 0.9 and long_score < 0.1


def test_lexicon_learns_terms_and_exceptions_without_overfitting_to_duplicates():
    clean = [
        f"{generate_prose(seed, 90)} {'village idiot' * (seed % 40 == 0)}"
        for seed in range(200, 400)
    ]
    toxic = [*map(rude, range(40)), *[f"{rude(41)} bystander"] * 30]
    model = ToxicityModel.fit_sample(
        LabelledSample(pa.array(clean + toxic), np.arange(270) >= 200)
    )
    assert {term for term, weight in model.terms.items() if weight > 0.5} == {
        "you",
        "idiot",
        "what",
        "a",
        "moron",
    }
    assert "village idiot" in model.exceptions


@pytest.mark.parametrize(
    ("words", "matches", "insults"),
    [(100_000, 1000, ["idiot", "moron", "cretin"]), (2000, 200, ["idiot"])],
)
def test_counts_every_insult_in_long_text(words, matches, insults):
    # The prose and insults are synthetic test data.
    passages = [generate_prose(seed, words // matches - 1) for seed in range(matches)]
    toxic = " ".join(
        f"{passage} {insults[i % len(insults)]}" for i, passage in enumerate(passages)
    )
    scores = ToxicityModel().scores(pa.array([toxic, " ".join([*passages, *insults])]))
    assert scores["toxic_matches"] == [matches, len(insults)]
    assert scores["toxicity_score"][0] > 0.9 and scores["toxicity_score"][1] < 0.1


def test_calibration_weights_include_every_match():
    # The prose and insults are synthetic test data.
    texts = [
        *(generate_prose(seed, 90) for seed in range(200, 400)),
        *map(rude, range(40)),
        generate_prose(99, 900) + " idiot" * 50,
    ]
    lexicon = learn_lexicon(
        LabelledSample(pa.array(texts), np.arange(241) >= 200), INSULTS
    )
    assert lexicon.held_out_weights[-1] == pytest.approx(50, rel=0.1)


def test_repeated_filler_does_not_lower_toxicity_score():
    model = ToxicityModel({"trash": 1.0, "idiot": 1.0})
    base_score, padded_score = model.scores(
        pa.array(["trash idiot", "trash idiot" + " so be it." * 2000])
    )["toxicity_score"]
    assert padded_score == pytest.approx(base_score, abs=0.01)


@pytest.mark.parametrize("labelled", [0, 8])
def test_detects_built_in_insults_absent_from_training_data(labelled):
    rows, label_rows = make_small_corpus()
    texts = pa.array([text for _, text in rows[:labelled]], pa.string())
    model = ToxicityModel.fit_sample(
        LabelledSample(
            texts, np.array([toxic for *_, toxic in label_rows[:labelled]], bool)
        ),
        INSULTS,
    )
    # The insults and obfuscated spellings are synthetic test data.
    unseen = [
        f"{generate_prose(7, 30)} {suffix}"
        for suffix in ("you 1mbec1le, you cret!n", "trash can, garbage collection", "")
    ]
    assert list(model.scores(pa.array(unseen))["toxicity_score"] >= 0.7) == [
        True,
        False,
        False,
    ]


def test_labels_override_built_in_insults():
    clean = [
        f"{generate_prose(seed, 90)} {'clown' * (seed % 10 == 0)} {generate_prose(seed + 500, 9)}"
        for seed in range(200, 400)
    ]
    model = ToxicityModel.fit_sample(
        LabelledSample(
            pa.array([*clean, *map(rude, range(40))]), np.arange(240) >= 200
        ),
        INSULTS,
    )
    assert (
        "clown" not in model.terms
        and model.terms["idiot"] > model.terms["cretin"] > 0.5
    )


def test_solver_finds_maximum_margin():
    feature_indices = [np.array([0])] * 3
    values = [np.float32([2]), np.float32([-2]), np.float32([9])]
    weights, bias = dual_coordinate_descent(
        feature_indices, values, np.array([True, False, True]), cost=10, dimensions=1
    )
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=0.05)


def test_log_count_ratio_sign_matches_feature_class():
    ratios = log_count_ratios(
        [np.array([0, 2]), np.array([1, 2])], np.array([True, False])
    )
    assert (
        ratios[0] == pytest.approx(-ratios[1])
        and ratios[0] > 0
        and ratios[2] == ratios[3] == 0
    )


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    calibration = Calibration.fit(
        margins, rng.random(20_000) < sigmoid(2 * margins - 1), prior=Calibration(3, 0)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx((2, -1), abs=0.1)


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    rows, label_rows = make_small_corpus()
    docs = make_documents_df(spark, rows)
    assert (
        len(SampleLimits(rows=7).draw(docs, labels(spark, label_rows), "toxic").labels)
        == 7
    )
    assert (
        2000
        < SampleLimits(text_bytes=3000)
        .draw(docs, labels(spark, label_rows), "toxic")
        .texts.nbytes
        < 3100
    )
    edge_case_labels = [
        (1, 0, 1),
        (1, 0, 1),
        (2, 0, 0),
        (2, 0, 1),
        (3, 0, None),
        (None, 0, 1),
        (999, 0, 1),
    ]
    assert SampleLimits().draw(
        docs, labels(spark, edge_case_labels), "toxic"
    ).texts.to_pylist() == [rows[1][1]]


@pytest.mark.parametrize(("kind", "score"), MODELS)
def test_fits_and_scores_edge_case_rows(spark, kind, score):
    rows, label_rows = make_small_corpus()
    docs = with_clashing_columns(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), score, "label", "lot"
    )
    model = kind.fit(
        docs,
        labels(spark, label_rows + [(doc_id, 1, 0) for doc_id, _ in EDGE_CASE_ROWS]),
    )
    scored = to_sorted_tuples(model.with_scores(docs), "doc_id", score)
    assert len(scored) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= value <= 1 for _, value in scored
    )
    score_by_id = dict(scored)
    assert (
        score_by_id[9001] == score_by_id[9002]
        and score_by_id[-5] == score_by_id[2**62]
        and abs(score_by_id[0] - score_by_id[1]) > 0.8
    )


@pytest.mark.parametrize(("kind", "score"), MODELS)
def test_empty_tables_and_a_single_class(spark, kind, score):
    empty_docs = make_documents_df(spark, [])
    docs = make_documents_df(spark, EDGE_CASE_ROWS[:5])
    assert (
        kind.fit(empty_docs, labels(spark, [])).with_scores(empty_docs).collect() == []
    )
    for label_rows in ([], [(9004, 0, 0)], [(9001, 0, 0), (9002, 1, 1)]):
        scored = kind.fit(docs, labels(spark, label_rows)).with_scores(docs)
        assert all(0 <= value < 0.7 for (value,) in to_sorted_tuples(scored, score))


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, query):
    rows, label_rows = make_small_corpus()
    baseline = to_sorted_tuples(
        query(
            spark,
            write_corpus(spark, tmp_path / "honest", documents=rows, labels=label_rows),
        )
    )
    flipped_labels = [
        (i, 1 - quality, 1 - toxic) if baseline[i][1] else (i, quality, toxic)
        for i, quality, toxic in label_rows
    ]
    assert (
        to_sorted_tuples(
            query(
                spark,
                write_corpus(
                    spark, tmp_path / "flipped", documents=rows, labels=flipped_labels
                ),
            )
        )
        == baseline
    )


@pytest.mark.parametrize(
    ("query", "label", "recall"),
    [
        (queries.quality_scores, "quality", 0.95),
        (queries.toxicity_scores, "toxic", 0.8),
    ],
)
def test_held_out_accuracy_on_the_sample_corpus(
    spark, sample_dir, query, label, recall
):
    held_out = to_labelled_pandas(
        query(spark, sample_dir).where("held_out"), sample_dir
    )
    positive_rate = held_out.groupby(label).predicted.mean()
    assert positive_rate[0] <= 0.05 and positive_rate[1] >= recall
