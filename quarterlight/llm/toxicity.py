"""Toxicity scoring with a weighted lexicon, matched against normalized text by an Aho-Corasick automaton.

A text's *density* is the total weight of its matches divided by the square root of its length. Two insults make a
short text toxic, while a single insult in a long text does not. Terms inside an exception phrase are ignored.
Length is measured in distinct word trigrams, so repeated filler cannot dilute the score.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterlight.llm.folding import normalize_text
from quarterlight.llm.insults import EXCEPTIONS, INSULTS
from quarterlight.llm.labelled import Calibration, LabelledSample, SampleLimits
from quarterlight.llm.lexicon import STEM_MARK, learn_lexicon
from quarterlight.llm.tasks import Columns, with_text_columns
from quarterlight.llm.texts import decode_strings

# Added to every text's length to avoid inflating the density of very short texts.
_LENGTH_SMOOTHING_WORDS = 100
# Used without labels: one term of weight 1 scores below 0.7, while two reach 0.7 in texts of up to 180 words.
_DEFAULT_CALIBRATION = Calibration(slope=50.0, intercept=-5.1)
# This density is clearly toxic. Higher values are clipped, as they would flatten a curve fitted to few labels.
_CLEARLY_TOXIC_THRESHOLD = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon, its exception phrases, and a calibration curve that maps density to score.

    A term is one or more whole words; a trailing ``*`` makes its last word a prefix match. The defaults are common
    English insults and require no labels.
    """

    terms: Mapping[str, float] = field(default_factory=INSULTS.copy)
    exceptions: Sequence[str] = EXCEPTIONS
    calibration: Calibration = _DEFAULT_CALIBRATION

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        limits: SampleLimits = SampleLimits(),
        seed_terms: Mapping[str, float] = INSULTS,
    ) -> "ToxicityModel":
        """Fit a model on the documents labelled 0 or 1 in ``labels``, sampled within ``limits``."""
        return cls.fit_sample(limits.draw(docs, labels, label_col), seed_terms)

    @classmethod
    def fit_sample(
        cls, sample: LabelledSample, seed_terms: Mapping[str, float] | None = None
    ) -> "ToxicityModel":
        """Reweight ``seed_terms`` and learn new terms. If either class is missing, use the seed terms unchanged."""
        seed_terms = seed_terms or {}
        if sample.labels.all() or not sample.labels.any():
            return cls(seed_terms)
        lexicon = learn_lexicon(sample, seed_terms)
        densities = _density(lexicon.held_out_weights, lexicon.lengths).clip(
            max=_CLEARLY_TOXIC_THRESHOLD
        )
        calibration = Calibration.fit(
            densities, lexicon.labels, prior=_DEFAULT_CALIBRATION
        )
        return cls(lexicon.terms, (*EXCEPTIONS, *lexicon.exceptions), calibration)

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add ``toxicity_score`` (0 to 1) and ``toxic_matches``, computed over the full text without a shuffle.

        Null and empty texts are scored as having no matches. Scores depend only on the text, not the document id.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        schema = "toxicity_score double, toxic_matches long"
        return with_text_columns(
            docs, lambda texts: broadcast_model.value.scores(texts), schema
        )

    def scores(self, texts: pa.Array) -> Columns:
        """Compute the ``with_scores`` columns for a batch of texts."""
        normalized_texts = [normalize_text(text) for text in decode_strings(texts)]
        matches = [self._match_weights(text) for text in normalized_texts]
        lengths = [
            _count_distinct_trigrams(text) if weights else 0
            for text, weights in zip(normalized_texts, matches)
        ]
        densities = _density(np.array([*map(sum, matches)]), np.array(lengths))
        return {
            "toxicity_score": self.calibration(densities),
            "toxic_matches": [*map(len, matches)],
        }

    def _match_weights(self, normalized_text: str) -> list[float]:
        """Return the highest term weight at each start position, ignoring matches inside exception phrases."""
        raw_matches = (
            self._automaton.iter(normalized_text) if len(self._automaton) else ()
        )
        matches = [
            (end, weight is None, end - length, weight)
            for end, (length, weight) in raw_matches
        ]
        max_weights, exception_start = {}, math.inf
        for _, is_exception, start, weight in sorted(matches, reverse=True):
            if is_exception:
                exception_start = min(exception_start, start)
            elif start < exception_start:
                max_weights[start] = max(weight, max_weights.get(start, weight))
        return [*max_weights.values()]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase, weight in [
            *self.terms.items(),
            *((phrase, None) for phrase in self.exceptions),
        ]:
            pattern = (
                normalize_text(phrase).rstrip()
                if phrase.endswith(STEM_MARK)
                else normalize_text(phrase)
            )
            if pattern.strip():
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton


def _count_distinct_trigrams(normalized_text: str) -> int:
    words = normalized_text.split()
    return len(set(zip(words, words[1:], words[2:])))


def _density(weights: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return weights / np.sqrt(lengths + _LENGTH_SMOOTHING_WORDS)
