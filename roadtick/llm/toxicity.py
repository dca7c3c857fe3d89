"""Toxicity scoring using logistic regression on hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). FTRL uses per-feature learning rates and keeps a weight at exactly zero until its
accumulated gradient exceeds the L1 penalty, so the model is small enough to broadcast. In each
epoch, several tasks train on their own partition of the examples, then their states are averaged.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from roadtick.llm.tasks import map_texts, iter_slices, sum_over_partitions, encode_utf8
from roadtick.llm.words import HashedWords, WordTokeniser, extend_hashes, mix64
from roadtick.toolkit.joins import broadcast_if_small
from roadtick.workspace import ScratchTables

_FEATURE_BITS = 22
_NUM_FEATURES = 2**_FEATURE_BITS

# The intercept is learned as an extra feature that is present in every text.
_INTERCEPT_INDEX = _NUM_FEATURES

# Word offsets for each feature type: unigrams, bigrams, and bigrams that skip one or two words.
_SKIP_GRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))

# Fraction of features dropped from toxic training examples. Long examples contain many insults, so
# without dropout the model would learn that a text needs many insults to be toxic.
_DROPOUT = 0.2


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(n))``.

    The optimiser state has two accumulators per feature, named as in the paper: ``z``, the sum of
    gradients minus their proximal corrections, and ``n``, the sum of squared gradients.
    """

    alpha: float = 3.0
    beta: float = 2.0
    l1: float = 4.0
    l2: float = 0.01

    def weights(self, features: np.ndarray, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights of ``features`` from their state. The intercept has no L1 penalty."""
        penalty = np.float32(self.l1) * (features != _INTERCEPT_INDEX)
        soft_thresholded = np.clip(z, -penalty, penalty) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, state: np.ndarray, features: np.ndarray, label: bool) -> None:
        """Update ``state`` (one row per feature) in place from an example's distinct ``features``."""
        z, n = state.take(features, axis=0).T
        weights = self.weights(features, z, n)
        gradient = _logistic(weights.sum()) - label
        updated_n = n + gradient**2
        sigma = (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha
        state[features, 0] = z + gradient - sigma * weights
        state[features, 1] = updated_n


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of up to 2^22 hashed ``features`` and their non-zero ``weights``."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Predict the probability that a whole text is toxic, counting each feature once.

        Texts that are null or have no words are scored using only the intercept.
        """
        return map_texts(text, self._start_scoring, "double")

    def _start_scoring(self) -> Callable[[list[bytes]], pa.Array]:
        tokeniser = WordTokeniser()
        weights = np.zeros(_NUM_FEATURES, np.float32)
        weights[self.features] = self.weights
        is_nonzero = weights != 0

        def score_batch(texts: list[bytes]) -> pa.Array:
            text_indices, features = _extract_distinct_features(
                tokeniser.split(texts), is_nonzero
            )
            weight_sums = np.bincount(text_indices, weights[features], len(texts))
            return pa.array(_logistic(weight_sums + self.intercept))

        return score_batch


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 8,
    num_tasks: int = 4,
    ftrl: Ftrl = Ftrl(),
    seed: int = 0,
) -> ToxicityModel:
    """Train on the texts in ``docs`` whose ``doc_id`` has a non-null ``toxic`` value in ``labels``.

    Up to ``max_examples`` labelled ids are sampled by hash and split across ``num_tasks`` tasks.
    An id is toxic if any of its labels is true. Examples are deduplicated by text and label, and
    null texts are treated as empty. With no examples, every score is 0.5.
    """
    labelled_df = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    labelled_df = labelled_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample_df = labelled_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_df = sample_df.orderBy(xxhash64(lit(seed), "doc_id")).limit(max_examples)
    texts_df = docs.select("doc_id", encode_utf8("text").alias("text"))
    examples_df = texts_df.join(
        broadcast_if_small(sample_df, max_examples), "doc_id"
    ).drop("doc_id")

    state = np.zeros((_NUM_FEATURES + 1, 2), np.float32)
    with ScratchTables(docs.sparkSession) as scratch:
        examples_df = scratch.materialise(examples_df.distinct(), "toxicity-examples")
        row_hash = xxhash64(lit(seed), "text", "toxic")
        train_df = examples_df.repartitionById(
            num_tasks, pmod(row_hash, lit(num_tasks)).cast("int")
        )
        train_df = train_df.sortWithinPartitions(row_hash).persist()
        for epoch in range(epochs):
            tracked = np.flatnonzero(state[:, 1])
            broadcast_state = docs.sparkSession.sparkContext.broadcast(
                (tracked, state[tracked])
            )
            train_fn = partial(
                _train_partition,
                broadcast_state,
                ftrl,
                ftrl.l1 / epochs,
                (abs(seed), epoch),
            )
            state += (
                sum_over_partitions(train_df, train_fn, state.shape).astype(np.float32)
                / num_tasks
            )
            broadcast_state.destroy()
        train_df.unpersist()

    weights = ftrl.weights(np.arange(len(state)), *state.T)
    features = np.flatnonzero(weights[:_NUM_FEATURES])
    return ToxicityModel(features, weights[features], float(weights[_INTERCEPT_INDEX]))


def _train_partition(
    start: Broadcast,
    ftrl: Ftrl,
    negligible: float,
    seed: tuple[int, int],
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train for one pass over a partition and return the state delta relative to ``start``.

    The intercept and the features tracked in ``start`` are always included. Other features are
    included only if ``abs(z)`` is at least ``negligible``, meaning it would reach the L1 penalty at
    the current rate. This prunes nearly all of them.
    """
    tracked, initial_state = start.value
    state = np.zeros((_NUM_FEATURES + 1, 2), np.float32)
    state[tracked] = initial_state
    tokeniser = WordTokeniser()
    rng = np.random.default_rng(seed)
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            texts = batch["text"][chunk].to_pylist()
            labels = batch["toxic"][chunk].to_pylist()
            text_indices, features = _extract_distinct_features(tokeniser.split(texts))
            examples = np.split(
                features, np.searchsorted(text_indices, range(1, len(texts)))
            )
            for example, is_toxic in zip(examples, labels):
                if is_toxic:
                    example = example[rng.random(len(example)) >= _DROPOUT]
                ftrl.learn(state, np.append(example, _INTERCEPT_INDEX), is_toxic)

    update_mask = np.abs(state[:, 0]) >= negligible
    update_mask[tracked] = update_mask[_INTERCEPT_INDEX] = True
    state[tracked] -= initial_state
    state[~update_mask] = 0
    return state


def _extract_distinct_features(
    words: HashedWords, mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return sorted, distinct (text index, feature) pairs, filtered by feature ``mask`` if given."""
    pairs = []
    for text_indices, hashes in _iter_ngram_hashes(words):
        features = (mix64(hashes) >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
        selector = slice(None) if mask is None else mask[features]
        pairs.append(text_indices[selector] << _FEATURE_BITS | features[selector])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> _FEATURE_BITS, pairs & (_NUM_FEATURES - 1)


def _iter_ngram_hashes(words: HashedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and hashes per feature type. Stems let inflected forms share a weight."""
    yield words.text, words.stem
    for feature_type, offsets in enumerate(_SKIP_GRAM_OFFSETS, start=1):
        num_ngrams = max(len(words.hash) - offsets[-1], 0)
        hashes = np.full(num_ngrams, feature_type, np.uint64)
        for offset in offsets:
            hashes = extend_hashes(hashes, words.hash[offset : offset + num_ngrams])
        is_same_text = words.text[:num_ngrams] == words.text[offsets[-1] :]
        yield words.text[:num_ngrams][is_same_text], hashes[is_same_text]


def _logistic(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
