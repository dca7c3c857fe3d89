"""Byte-level and document-level language identification.

Each text is lower-cased and split into windows of ``WINDOW_BYTES``. A bidirectional recurrent
network predicts language probabilities for every byte of each window. Document probabilities are
the mean over all bytes, regardless of document length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    length,
    lit,
    sequence,
    struct,
    substring,
    when,
)

from roadtick.llm import gru
from roadtick.llm.rows import sample_per_label, uniform
from roadtick.llm.tasks import map_texts

UNDETERMINED = "und"
WINDOW_BYTES = 64

# Large enough to amortise NumPy's per-call overhead, small enough to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1024

# This byte never occurs in valid UTF-8.
_FILL_BYTE = 0xFF


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the ``languages`` its label indices map to."""

    languages: tuple[str, ...]
    network: gru.ByteGru | None

    def identify(self, text_col: str = "text") -> Column:
        """Return a struct of the most likely ``lang`` and its mean-pooled probability ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties go to the language that sorts first.
        """
        undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        if not self.languages:
            return undetermined
        prediction = map_texts(
            text_col, lambda: self._likeliest, "struct<lang string, score double>"
        )
        return when(has_letter(text_col), prediction).otherwise(undetermined)

    def spans(self, text_col: str = "text") -> Column:
        """Return an array of single-language spans, each with ``lang``, ``start`` and ``stop``.

        Positions are zero-based UTF-8 byte offsets into the lower-cased text, with ``stop``
        exclusive. The array is empty if the text is null or empty, or the model has no languages.
        """
        return_type = "array<struct<lang string, start long, stop long>>"
        if not self.languages:
            return array().cast(return_type)
        return map_texts(text_col, lambda: self._spans, return_type)

    def _likeliest(self, texts: list[bytes]) -> pa.Array:
        windows, text_indices = _build_byte_windows(texts)
        pooled = np.zeros((len(texts), len(self.languages)))
        for batch_slice, probabilities in self._read(windows):
            probabilities *= (windows[batch_slice].T != gru.PADDING)[:, None]
            np.add.at(pooled, text_indices[batch_slice], probabilities.sum(axis=0).T)
        scores = pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 0.5)
        languages = pa.array(self.languages).take(pooled.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [languages, pa.array(scores)], ["lang", "score"]
        )

    def _spans(self, texts: list[bytes]) -> pa.Array:
        windows, text_indices = _build_byte_windows(texts)
        labels = np.empty_like(windows)
        for batch_slice, probabilities in self._read(windows):
            labels[batch_slice] = probabilities.argmax(axis=1).T
        is_text = windows != gru.PADDING
        labels = labels[is_text]
        lengths = np.bincount(text_indices, is_text.sum(axis=1), len(texts)).astype(
            np.int64
        )
        text_starts = np.cumulative_sum(lengths, include_initial=True)

        bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, text_starts)
        first_span_indices = np.searchsorted(bounds, text_starts)
        offsets = np.repeat(text_starts[:-1], np.diff(first_span_indices))
        languages = pa.array(self.languages).take(labels[bounds[:-1]])
        spans = pa.StructArray.from_arrays(
            [languages, bounds[:-1] - offsets, bounds[1:] - offsets],
            ["lang", "start", "stop"],
        )
        return pa.ListArray.from_arrays(first_span_indices.astype(np.int32), spans)

    def _read(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            yield batch_slice, self.network.probabilities(windows[batch_slice])


def has_letter(text_col: str) -> Column:
    """Return whether the text contains a letter in any script, or false if it is null."""
    return coalesce(col(text_col).rlike(r"\p{L}"), lit(False))


def train_language_identifier(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    windows_per_text: int = 8,
    hidden_units: int | None = None,
    steps: int | None = None,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a language identifier on rows with a ``lang`` and at least one letter in ``text``.

    The network is fitted on a bounded sample: at most ``texts_per_language`` distinct texts per
    language, and ``windows_per_text`` windows at random offsets in each. The defaults are two
    ``hidden_units`` and 100 ``steps`` per language, sized for a minimum of four languages.
    Inference time grows with ``hidden_units``.
    """
    valid_df = labelled_df.filter(has_letter("text")).select(
        col("lang").alias("label"), "text"
    )
    draws_df = sample_per_label(valid_df, texts_per_language, seed).select(
        "label",
        col("text").cast("binary"),
        explode(sequence(lit(1), lit(windows_per_text))).alias("draw"),
    )
    n_offsets = greatest(length("text") - WINDOW_BYTES, lit(0)) + 1
    start = floor(uniform(lit(seed), "text", "draw") * n_offsets).cast("int") + 1
    sample = sorted(
        draws_df.select("label", substring("text", start, WINDOW_BYTES)).collect()
    )
    if not sample:
        return LanguageIdentifier((), None)

    windows, text_indices = _build_byte_windows([bytes(window) for _, window in sample])
    languages, labels = np.unique([label for label, _ in sample], return_inverse=True)
    scale = max(len(languages), 4)
    network = gru.train(
        windows,
        labels[text_indices],
        hidden_units or 2 * scale,
        steps or 100 * scale,
        seed,
    )
    return LanguageIdentifier(tuple(languages.tolist()), network)


def _build_byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-cased texts as padded byte windows, and the text index of each window."""
    lowered = [text.decode(errors="ignore").lower().encode() for text in texts]
    counts = [-(-len(text) // WINDOW_BYTES) for text in lowered]
    pad_byte = bytes([_FILL_BYTE])
    padded = b"".join(
        text.ljust(n * WINDOW_BYTES, pad_byte) for text, n in zip(lowered, counts)
    )
    windows = np.frombuffer(padded, np.uint8).astype(np.int16).reshape(-1, WINDOW_BYTES)
    windows[windows == _FILL_BYTE] = gru.PADDING
    return windows, np.repeat(np.arange(len(texts)), counts)
