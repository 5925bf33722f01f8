"""Learn a weighted lexicon and its exception phrases from document-level labels.

Candidate terms are words and stems shared by several words. Each is modelled as either neutral (no more associated
with flagged texts than the average word) or a marker (found almost only in flagged texts). A term's weight is the
posterior probability that it is a marker, scaled by its precision above the base rate. Known words start from their
own prior, which is then updated from the labels.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterlight.llm.arrays import (
    flag_run_starts,
    hash_columns,
    lengths_to_offsets,
    slice_by_size,
)
from quarterlight.llm.folding import normalize_text
from quarterlight.llm.labelled import LabelledSample, sigmoid
from quarterlight.llm.tasks import BATCH_BYTES
from quarterlight.llm.texts import Texts, byte_lengths, decode_strings

STEM_MARK = "*"

_STEM_LETTERS = range(4, 9)
_MIN_WORDS_PER_STEM = 3
_MARKER_PURITIES = (0.5, 0.9, 0.99)
_TERMS_PER_MARKER = 1000
_ITERATIONS = 30
_MIN_WEIGHT = 0.15
_MIN_EXCEPTION_TEXTS = 3
_FOLDS = 10
_SKETCH_SIZE = 16


class LearnedLexicon(NamedTuple):
    """Weighted terms and exception phrases, plus the total out-of-fold weight of each training text."""

    terms: dict[str, float]
    exceptions: list[str]
    held_out_weights: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray


class _CandidateTerms(NamedTuple):
    """Candidate terms of one type. ``of_word`` maps each word to its term index, or ``len(names)`` if it has none."""

    names: list[str]
    of_word: np.ndarray
    weigh: Callable[[np.ndarray, np.ndarray, float], np.ndarray]

    def weights(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Compute term weights from per-word clean and flagged document frequencies, appending 0 for unmapped words."""
        clean, flagged = (
            np.bincount(self.of_word, class_freqs, len(self.names) + 1)[:-1]
            for class_freqs in doc_freqs
        )
        weights = self.weigh(
            clean, flagged, (doc_freqs[1].sum() + 1) / (doc_freqs.sum() + 2)
        )
        return np.append(np.where(weights >= _MIN_WEIGHT, weights, 0), 0)


def learn_lexicon(
    sample: LabelledSample, word_priors: Mapping[str, float]
) -> LearnedLexicon:
    """Learn a lexicon from a sample that contains both classes.

    ``word_priors`` maps single words to their prior probability, between 0 and 1, of being a marker. Near duplicates
    are counted once; otherwise every rare word in a duplicated text would become a marker.
    """
    vocabulary, texts = _encode_texts(sample.texts)
    unique_indices = _deduplicate_texts(texts)
    texts, labels = [texts[i] for i in unique_indices], sample.labels[unique_indices]
    doc_freqs = _document_frequencies(texts, labels, len(vocabulary))
    candidate_sets = [
        *_build_candidates(vocabulary, doc_freqs[1].nonzero()[0]),
        _known_word_candidates(vocabulary, word_priors),
    ]

    held_out_weights = np.zeros(len(texts))
    for fold in (slice(start, None, _FOLDS) for start in range(_FOLDS)):
        train_freqs = doc_freqs - _document_frequencies(
            texts[fold], labels[fold], len(vocabulary)
        )
        weights = reduce(
            np.maximum,
            (
                candidates.weights(train_freqs)[candidates.of_word]
                for candidates in candidate_sets
            ),
        )
        held_out_weights[fold] = [weights[text].sum() for text in texts[fold]]

    terms = {}
    is_matched = np.zeros(len(vocabulary), bool)
    for candidates in candidate_sets:
        weights = candidates.weights(doc_freqs)
        terms |= {candidates.names[i]: float(weights[i]) for i in weights.nonzero()[0]}
        is_matched |= weights[candidates.of_word] > 0
    exceptions = _find_exception_bigrams(vocabulary, texts, labels, is_matched)
    lengths = np.array(
        [
            np.count_nonzero(flag_run_starts(_sorted_trigram_hashes(text)))
            for text in texts
        ]
    )
    return LearnedLexicon(terms, exceptions, held_out_weights, lengths, labels)


def _encode_texts(texts: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the vocabulary of normalized words and each text encoded as vocabulary indices."""
    batches, counts = [], []
    for batch_slice in slice_by_size(byte_lengths(texts), BATCH_BYTES):
        words = Texts.of(
            pa.array(
                [normalize_text(text) for text in decode_strings(texts[batch_slice])]
            )
        ).words()
        batches.append(pc.dictionary_encode(words.contents().view(pa.string())))
        counts.append(words.counts)
    encoded = pa.chunked_array(batches).unify_dictionaries().combine_chunks()
    return encoded.dictionary, np.split(
        encoded.indices.to_numpy(), lengths_to_offsets(np.concatenate(counts))[1:-1]
    )


def _sorted_trigram_hashes(text: np.ndarray) -> np.ndarray:
    return np.sort(hash_columns(text[:-2], text[1:-1], text[2:]))


def _deduplicate_texts(texts: list[np.ndarray]) -> list[int]:
    """Return the indices of texts that share at most half of their bottom-k trigram sketch with earlier sketches."""
    seen, unique_indices = set(), []
    for i, text in enumerate(texts):
        sketch = set(_sorted_trigram_hashes(text)[:_SKETCH_SIZE].tolist())
        if 2 * len(sketch & seen) <= len(sketch):
            unique_indices.append(i)
        seen |= sketch
    return unique_indices


def _document_frequencies(
    texts: list[np.ndarray], labels: np.ndarray, vocab_size: int
) -> np.ndarray:
    doc_freqs = np.zeros((2, vocab_size))
    for text, label in zip(texts, labels):
        doc_freqs[int(label)][text] += 1
    return doc_freqs


def _build_candidates(
    vocabulary: pa.Array, flagged_words: np.ndarray
) -> list[_CandidateTerms]:
    """Build candidate terms from the words in flagged texts and their stems of each length."""

    def build_terms(
        word_forms: pa.Array, suffix: str, min_words: int
    ) -> _CandidateTerms:
        form_counts = pc.value_counts(word_forms.take(flagged_words))
        names = form_counts.field("values").filter(
            form_counts.field("counts").to_numpy() >= min_words
        )
        return _CandidateTerms(
            [name + suffix for name in names.to_pylist()],
            _lookup_indices(word_forms, names),
            _estimate_new_weights,
        )

    stems = (
        pc.utf8_slice_codeunits(vocabulary, 0, stem_length)
        for stem_length in _STEM_LETTERS
    )
    return [
        build_terms(vocabulary, "", 1),
        *(
            build_terms(word_forms, STEM_MARK, _MIN_WORDS_PER_STEM)
            for word_forms in stems
        ),
    ]


def _known_word_candidates(
    vocabulary: pa.Array, word_priors: Mapping[str, float]
) -> _CandidateTerms:
    names = [normalize_text(word).strip() for word in word_priors]
    priors = np.array([*word_priors.values()])
    return _CandidateTerms(
        names,
        _lookup_indices(vocabulary, pa.array(names, vocabulary.type)),
        partial(_update_known_weights, priors),
    )


def _lookup_indices(word_forms: pa.Array, names: pa.Array) -> np.ndarray:
    return pc.index_in(word_forms, value_set=names).fill_null(len(names)).to_numpy()


def _log_likelihood_ratios(
    clean: np.ndarray, flagged: np.ndarray, neutral: float
) -> np.ndarray:
    """Compute the log-likelihood ratio of each term's counts under the marker versus the neutral hypothesis."""
    precisions = neutral + (1 - neutral) * np.array(_MARKER_PURITIES)[:, None]
    log_ratios = flagged * np.log(precisions / neutral) + clean * np.log(
        (1 - precisions) / (1 - neutral)
    )
    return np.logaddexp.reduce(log_ratios) - np.log(len(precisions))


def _update_known_weights(
    priors: np.ndarray, clean: np.ndarray, flagged: np.ndarray, neutral: float
) -> np.ndarray:
    """Compute weights for known words. A pseudocount of one flagged text lets an unseen word keep its prior."""
    priors = priors.clip(1 / _TERMS_PER_MARKER, 1 - 1 / _TERMS_PER_MARKER)
    posteriors = sigmoid(
        _log_likelihood_ratios(clean, flagged, neutral) + np.log(priors / (1 - priors))
    )
    return (
        posteriors * ((flagged + 1) / (clean + flagged + 1) - neutral) / (1 - neutral)
    )


def _estimate_new_weights(
    clean: np.ndarray, flagged: np.ndarray, neutral: float
) -> np.ndarray:
    """Compute term weights, estimating the proportion of markers by expectation-maximization."""
    total = (clean + flagged).clip(min=1)
    log_ratios = _log_likelihood_ratios(clean, flagged, neutral)
    unique_log_ratios, term_counts = np.unique(
        log_ratios[flagged > 0], return_counts=True
    )
    # Correct for selection bias: each candidate also represents equally rare terms that occur in no flagged text.
    estimated_terms = (1 / (1 - (1 - neutral) ** total[flagged > 0])).sum()
    prior_odds = 1 / _TERMS_PER_MARKER
    for _ in range(_ITERATIONS):
        expected_markers = sigmoid(unique_log_ratios + np.log(prior_odds)) @ term_counts
        prior_odds = (expected_markers + 1) / (
            estimated_terms - expected_markers + _TERMS_PER_MARKER
        )
    return (
        sigmoid(log_ratios + np.log(prior_odds))
        * (flagged / total - neutral)
        / (1 - neutral)
    )


def _find_exception_bigrams(
    vocabulary: pa.Array,
    texts: list[np.ndarray],
    labels: np.ndarray,
    is_matched: np.ndarray,
) -> list[str]:
    """Find bigrams that contain a lexicon term and occur in several texts, at least 90% of them clean."""
    doc_freqs: dict[tuple[int, int], list[int]] = {}
    for text, label in zip(texts, labels):
        matched = is_matched[text]
        starts = (matched[:-1] | matched[1:]).nonzero()[0]
        for bigram in set(zip(text[starts].tolist(), text[starts + 1].tolist())):
            doc_freqs.setdefault(bigram, [0, 0])[int(label)] += 1
    return sorted(
        f"{vocabulary[first]} {vocabulary[second]}"
        for (first, second), (clean, flagged) in doc_freqs.items()
        if clean >= max(_MIN_EXCEPTION_TEXTS, 9 * flagged)
    )
