"""A word-level probabilistic suffix tree; see Ron, Singer and Tishby, "The Power of Amnesia" (1996).

A *state* is a context of one or more tokens, and its parent is the same context without its oldest token. The root
is a unigram model. A state assigns discounted probabilities to its frequent successors and backs off to its parent
to distribute the remaining mass over all other tokens, so every state's distribution sums to one. A context becomes
a state only if that distribution diverges enough from the parent's. A token is scored by the longest state that
immediately precedes it.

An n-gram is identified by a 64-bit hash, its ``key``. Its ``context`` omits the last token and its ``suffix`` omits
the first. The tree is built one n-gram order at a time, and each level is a pair of tables.

A level stores *weights*: the log10 ratios of a state's probabilities to its parent's. Multiplying the ratios along
a path converts the root's probability into the longest state's, so a text's score is its unigram score plus the
weights of all its n-grams.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.errors import InvalidInputError
from quarterlight.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets
from quarterlight.llm.texts import Texts

END = 0


class NGrams(NamedTuple):
    """The n-gram ending at each token. ``is_whole`` is true where the text has enough preceding tokens."""

    keys: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray
    is_whole: np.ndarray


class Tokens(NamedTuple):
    """The 64-bit word hashes of a batch of texts, each terminated by ``END``, and the start offset of each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Tokens":
        """Tokenize texts by lowercasing ASCII letters and splitting on ASCII whitespace."""
        words = Texts.of(texts).lowered().words()
        hashes = np.full(len(words) + len(texts), END, np.int64)
        hashes[np.arange(len(words)) + words.rows] = words.hashes().view(np.int64)
        return cls(hashes, lengths_to_offsets(words.counts + 1))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, self.offsets[:-1])

    def grams(self, length: int) -> NGrams:
        """Return the n-grams of the given length. A whole n-gram starts no earlier than the ``END`` before its text.

        Keys are polynomial hashes of the token hashes, which are already well mixed, so no finalizer is needed.
        """
        keys = self.hashes.view(np.uint64)
        is_whole = np.ones(len(self.hashes), bool)
        contexts = suffixes = np.zeros(len(keys), np.uint64)
        for context_length in range(1, length):
            contexts = np.roll(keys, 1)
            suffixes = keys
            is_whole = np.roll(is_whole, 1)
            is_whole[self.offsets[:-1]] = context_length == 1
            keys = contexts * GOLDEN_GAMMA
            keys += self.hashes.view(np.uint64)
        return NGrams(keys, contexts, suffixes, is_whole)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of the suffix tree.

    ``depth`` is the maximum context length in tokens. ``min_count`` is the count at which an n-gram is frequent,
    regardless of corpus size. A state must gain ``min_divergence`` nats over all its occurrences. ``discount`` is
    subtracted from each count, and ``strength`` is the pseudocount given to the parent's distribution.
    """

    depth: int = 3
    min_count: int = 2
    min_divergence: float = 2.0
    discount: float = 0.75
    strength: float = 2.0

    def __post_init__(self):
        if (
            self.depth < 0
            or not 0 < self.discount < self.min_count
            or self.strength < 0
        ):
            raise InvalidInputError(f"can't grow a tree with {self}")


class RootCounts(NamedTuple):
    """The total and distinct token counts of the training corpus."""

    train_tokens: int
    distinct_tokens: int

    def probabilities(self, counts: np.ndarray | Column) -> np.ndarray | Column:
        """Return unigram probabilities with add-0.5 smoothing and one extra entry for out-of-vocabulary tokens."""
        return (counts + 0.5) / (self.train_tokens + 0.5 * (self.distinct_tokens + 1))


class Level(NamedTuple):
    """The states of one context length and their frequent successor n-grams, each with ``key`` and ``weight``.

    A state's weight applies to every token that follows it, and a successor's weight is added to that.
    """

    states: DataFrame
    successors: DataFrame


def with_parent_probability(ngrams: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Add ``inherited``, the parent's probability of the last token, to the frequent n-grams."""
    parents = lower_order.select(
        F.col("key").alias("suffix"), F.col("probability").alias("inherited")
    )
    return ngrams.join(parents, "suffix").select("key", "context", "count", "inherited")


def select_states(
    ngrams: DataFrame, lower_order: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Return each ``context`` that meets the KL divergence threshold, its ``backoff`` and its normalizer ``mass``."""
    smoothed = _smoothed_count(settings)
    parent_prob = F.col("inherited")
    mass = F.col("count") + settings.strength
    context_totals = ngrams.groupBy("context").agg(
        F.sum(smoothed).alias("smoothed"),
        F.sum(parent_prob).alias("inherited"),
        F.sum(smoothed * F.log(smoothed / parent_prob)).alias("gain"),
    )
    remaining_prob = 1 - F.col("smoothed") / mass
    backoff = remaining_prob / (1 - parent_prob)
    divergence = (
        F.col("gain") - F.col("smoothed") * F.log(mass)
    ) / mass + remaining_prob * F.log(backoff)
    return (
        context_totals.join(
            lower_order.select(F.col("key").alias("context"), "count"), "context"
        )
        .filter(F.col("count") * divergence >= settings.min_divergence)
        .select("context", mass.alias("mass"), backoff.alias("backoff"))
    )


def with_probabilities(
    ngrams: DataFrame, states: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Return each n-gram's ``key``, ``count``, last-token ``probability`` and ``weight``.

    ``weight`` is null unless the n-gram's context is a state.
    """
    state_prob = _smoothed_count(settings) / F.col("mass")
    weight = F.log10(state_prob / (F.col("inherited") * F.col("backoff")))
    return ngrams.join(states, "context", "left").select(
        "key",
        "count",
        F.coalesce(state_prob, "inherited").alias("probability"),
        weight.alias("weight"),
    )


def _smoothed_count(settings: TreeSettings) -> Column:
    """Return an n-gram's discounted count plus the pseudocount from its parent."""
    return F.col("count") - settings.discount + settings.strength * F.col("inherited")
