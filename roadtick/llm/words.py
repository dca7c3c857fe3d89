"""Vectorised tokenisation of texts into arrays of word hashes, with no per-word Python loop."""

import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from roadtick.llm.tasks import positions_within_runs

# Characters processed per chunk. This bounds memory usage for long texts.
_CHUNK_CHARS = 2**17
_NON_WORD_PATTERN = re.compile(r"[\W_]")

_STEM_CHARS = 5
_POSITION_FACTORS = 64
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """Parallel arrays with one entry per word, in reading order.

    ``text`` is the index of the source text. ``hash`` is the hash of the lower-cased word, and
    ``stem`` the hash of its first five characters. ``initial`` is its first character in the
    original case. ``joiner`` is the separator from the previous word if that is a single character,
    and empty otherwise.
    """

    text: np.ndarray
    hash: np.ndarray
    stem: np.ndarray
    initial: np.ndarray
    joiner: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers using the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend_hashes(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the rolling hash of each word sequence after appending one word."""
    return sequence_hashes * _GOLDEN_RATIO + word_hashes


class WordTokeniser:
    """Splits text into alphanumeric runs in any script. Create one instance per task."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = code_points.view("U1")
        is_word_char = np.strings.isalnum(characters)
        uppercase = np.flatnonzero(is_word_char & np.strings.isupper(characters))
        self._folded = np.where(is_word_char, code_points, 0)
        self._folded[uppercase] = [
            ord(chr(code_point).lower()[0]) for code_point in uppercase
        ]
        self._factors = mix64(np.arange(1, _POSITION_FACTORS + 1, dtype=np.uint64))

    def split(self, texts: list[bytes]) -> HashedWords:
        """Split UTF-8 ``texts`` into hashed words, treating invalid bytes as separators."""
        decoded = [text.decode(errors="replace") for text in texts]
        joined = "\n".join(decoded) + "\n"
        chunk_results = [
            self._split_piece(joined[span], span.start) for span in _pieces(joined)
        ]
        starts, stops, hashes, stems, initials, separators = map(
            np.concatenate, zip(*chunk_results)
        )

        separators[:1] = 0
        separators[1:] *= starts[1:] == stops[:-1] + 1
        text_starts = np.cumsum([0, *(len(text) + 1 for text in decoded)])
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        return HashedWords(
            text_indices, hashes, stems, initials.view("U1"), separators.view("U1")
        )

    def _split_piece(self, chunk: str, offset: int) -> tuple[np.ndarray, ...]:
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        case_folded = self._folded.take(code_points)
        is_word_char = case_folded != 0
        boundaries = np.flatnonzero(np.diff(is_word_char, prepend=False, append=False))
        starts, stops = boundaries[::2], boundaries[1::2]

        lengths = stops - starts
        terms = (
            self._factors.take(positions_within_runs(lengths) & (_POSITION_FACTORS - 1))
            * case_folded[is_word_char]
        )
        prefix_sums = np.cumulative_sum(terms, include_initial=True)
        word_offsets = np.cumsum(lengths) - lengths
        hashes, stems = (
            mix64(prefix_sums[word_offsets + num_chars] - prefix_sums[word_offsets])
            for num_chars in (lengths, np.minimum(lengths, _STEM_CHARS))
        )
        return (
            starts + offset,
            stops + offset,
            hashes,
            stems,
            code_points[starts],
            code_points[starts - 1],
        )


def _pieces(text: str) -> Iterator[slice]:
    start = 0
    while start < len(text):
        separator = _NON_WORD_PATTERN.search(text, start + _CHUNK_CHARS)
        stop = separator.start() if separator else len(text)
        yield slice(start, stop)
        start = stop
