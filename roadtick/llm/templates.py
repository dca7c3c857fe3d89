"""Normalise texts into templates by replacing numbers, names and units with typed placeholders.

"Ann walks 5 miles" and "Tom Lee walks 2.5 km" both become "NAME walks NUMBER UNIT". Each
placeholder is a template slot that stores a hash of the words it replaced.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from roadtick.llm.words import HashedWords, WordTokeniser, extend_hashes, mix64

WINDOW_COLUMNS = (
    "window long, is_literal boolean, position int, tokens int, slots array<long>"
)

# Spelled-out numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""

# Units with a regular "-s" plural: length, mass, volume, time, currency and a few others.
_REGULAR_UNITS = """
    millimetre millimeter centimetre centimeter metre meter kilometre kilometer yard mile acre
    milligram gram kilogram ton tonne ounce pound lb millilitre milliliter litre liter cup pint
    quart gallon second minute hour day week month year cent dollar euro rupee degree watt volt
"""

# Units with irregular plurals, and unit symbols.
_OTHER_UNITS = "inch inches foot feet mm cm m km ft mg g kg oz ml l mph kph percent yen usd eur gbp"

# Pronouns vary with the name they refer to, so they are normalised but do not get their own slot.
_PRONOUNS = "he him his himself she her hers herself"

# Common sentence-initial words that should not be classified as names when capitalised.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute did do does during each every
    find for from given how i if in is it last let no now of on or so solve suppose that the their
    then there these they this to today we what when where which while who why with yesterday you
"""

_WORD, _NUMBER, _NAME, _UNIT, _PRONOUN = range(5)

# Separators allowed within a multi-word number or name.
_JOINERS = {_NUMBER: list(" .,:/-"), _NAME: list(" -'")}


class TokenisedTexts(NamedTuple):
    """Parallel per-token arrays: text index, token hash and slot value hash (0 if not a slot)."""

    text: np.ndarray
    token: np.ndarray
    slot: np.ndarray


class Canonicaliser:
    """Converts texts into hashed token windows. Create one instance per task.

    Each text is tokenised in two forms: template and literal. Name detection relies on
    capitalisation, so the literal form is needed to match duplicates that differ in case, as well
    as texts that are almost entirely numbers.
    """

    def __init__(self) -> None:
        self._splitter = WordTokeniser()
        plurals = " ".join(f"{unit}s" for unit in _REGULAR_UNITS.split())
        vocabulary = {
            _NUMBER: _NUMBER_WORDS,
            _UNIT: f"{_REGULAR_UNITS} {plurals} {_OTHER_UNITS}",
            _PRONOUN: _PRONOUNS,
            _WORD: _SENTENCE_STARTERS,
        }
        vocab_words = self._splitter.split(
            [words.encode() for words in vocabulary.values()]
        )
        self._listed = pd.Index(vocab_words.hash)
        self._kinds = np.array(list(vocabulary), np.uint8)[vocab_words.text]

    def windows(
        self,
        texts: list[bytes],
        widths: Iterable[int],
        hash_filter: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
        """Yield (text indices, batch) for windows of these ``widths`` that pass ``hash_filter``.

        Batches follow the ``WINDOW_COLUMNS`` schema: the window's hash, whether it is literal, its
        ``position`` in the text, the text's length in ``tokens``, and each token's slot value hash
        in ``slots``.
        """
        words = self._splitter.split(texts)
        literal = TokenisedTexts(words.text, words.hash, np.zeros_like(words.hash))
        for is_literal, tokenised in ((False, self._template(words)), (True, literal)):
            text_starts = np.searchsorted(tokenised.text, np.arange(len(texts) + 1))
            for width in widths:
                hashes = _hash_windows(
                    tokenised.token, width, seed=2 * width + is_literal
                )
                starts = np.flatnonzero(hash_filter(hashes))
                starts = starts[
                    tokenised.text[starts] == tokenised.text[starts + width - 1]
                ]
                text_indices = tokenised.text[starts]
                slots = tokenised.slot[starts[:, None] + np.arange(width)].view(
                    np.int64
                )
                offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
                columns = {
                    "window": hashes[starts].view(np.int64),
                    "is_literal": np.full(len(starts), is_literal),
                    "position": (starts - text_starts[text_indices]).astype(np.int32),
                    "tokens": np.diff(text_starts)[text_indices].astype(np.int32),
                    "slots": pa.ListArray.from_arrays(offsets, slots.ravel()),
                }
                yield text_indices, pa.record_batch(columns)

    def _template(self, words: HashedWords) -> TokenisedTexts:
        kinds = np.zeros(len(words.hash), np.uint8)
        kinds[np.strings.isupper(words.initial)] = _NAME
        kinds[np.strings.isnumeric(words.initial)] = _NUMBER
        vocab_indices = self._listed.get_indexer(words.hash)
        kinds = np.where(vocab_indices < 0, kinds, self._kinds[vocab_indices])

        is_continuation = np.zeros(len(kinds), bool)
        for kind, separators in _JOINERS.items():
            candidates = np.flatnonzero((kinds[1:] == kind) & (kinds[:-1] == kind)) + 1
            is_continuation[candidates] = np.isin(words.joiner[candidates], separators)
        token_starts = np.flatnonzero(~is_continuation)
        prefix_sums = np.cumulative_sum(words.hash, include_initial=True)
        value_hashes = np.diff(prefix_sums[token_starts], append=prefix_sums[-1])

        kinds = kinds[token_starts]
        is_slot = (kinds != _WORD) & (kinds != _PRONOUN)
        tokens = np.where(kinds == _WORD, value_hashes, kinds)
        return TokenisedTexts(words.text[token_starts], tokens, value_hashes * is_slot)


def _hash_windows(tokens: np.ndarray, width: int, seed: int) -> np.ndarray:
    num_windows = max(len(tokens) - width + 1, 0)
    hashes = np.full(num_windows, seed, np.uint64)
    for offset in range(width):
        hashes = extend_hashes(hashes, tokens[offset : offset + num_windows])
    return mix64(hashes)
