"""Corpus word counts and the word-to-symbol encoding used by sequence models.

Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended. The most
frequent words each get a dedicated symbol. All others, including out-of-vocabulary words, share
symbols by suffix hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length

from roadtick.llm.tasks import iter_slices, encode_utf8
from roadtick.workspace import materialise

# Additive smoothing, applied to every word's count and to a single unknown word.
PSEUDO_COUNT = 0.5

# Bytes of text tokenised and looked up per batch, to amortise the fixed cost of each lookup.
LOOKUP_BYTES = 6 * 2**20

# Upper case, so it cannot collide with a lower-cased word.
_END_MARKER = b"END"

_SUFFIX_BUCKETS = 509
_MAX_SYMBOLS = 2**15
_MIN_SYMBOL_COUNT = 8

# Per-word overhead in the lexicon, and the largest fraction of the size limit one word may use.
_ENTRY_BYTES = 12
_MAX_ENTRY_FRACTION = 0.02


class EncodedTexts(NamedTuple):
    """Dictionary-encoded texts, where ``tokens`` are indices into the distinct ``words``.

    ``lengths`` is the token count per text. Each word has a symbol and a count, which is 0 if the
    word is not in the lexicon.
    """

    lengths: np.ndarray
    tokens: np.ndarray
    words: pa.Array
    symbols: np.ndarray
    counts: np.ndarray


class Lexicon(NamedTuple):
    """Most frequent ``words`` with ``counts``; the first ``own_symbols`` have dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    own_symbols: int

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Tokenise UTF-8 ``texts`` and look up each word's symbol and count."""
        lengths, tokens, words = _tokenise(texts)
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        symbols = np.where(
            ranks < self.own_symbols, ranks, self.own_symbols + _hash_suffixes(words)
        )
        counts = np.append(self.counts, 0)[ranks]
        return EncodedTexts(lengths, tokens, words, symbols.astype(np.int16), counts)


@dataclass(frozen=True)
class Vocabulary:
    """The full ``word``/``count`` table, its totals, and a ``lexicon`` that fits in task memory.

    ``symbol_counts`` is the sum of word counts and pseudo-counts per symbol.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    lexicon: Lexicon
    symbol_counts: np.ndarray


def count_words(docs: DataFrame, lexicon_bytes: int) -> Vocabulary:
    """Count the tokens in the ``text`` column and build a lexicon of at most ``lexicon_bytes``."""
    partial_counts_df = docs.select(encode_utf8("text")).mapInArrow(
        _count_words_per_slice, "word binary, ending long, count long"
    )
    counts_df = partial_counts_df.groupBy("word", "ending").agg(
        F.sum("count").alias("count")
    )
    counts_df = materialise(counts_df, "word-counts")

    top_words = _select_most_frequent(counts_df, lexicon_bytes)
    top_counts = top_words["count"].to_numpy()
    num_dedicated = min(
        int((top_counts >= _MIN_SYMBOL_COUNT).sum()), _MAX_SYMBOLS - _SUFFIX_BUCKETS
    )
    lexicon = Lexicon(
        top_words["word"].combine_chunks().cast(pa.binary()), top_counts, num_dedicated
    )

    suffix_totals = np.zeros((_SUFFIX_BUCKETS, 2), np.int64)
    for bucket, *totals in (
        counts_df.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    ):
        suffix_totals[bucket] = totals
    dedicated_counts = top_counts[:num_dedicated] + PSEUDO_COUNT
    shared_counts = suffix_totals @ [1, PSEUDO_COUNT] + PSEUDO_COUNT
    shared_counts -= np.bincount(
        top_words["ending"].to_numpy()[:num_dedicated],
        dedicated_counts,
        _SUFFIX_BUCKETS,
    )
    num_tokens, num_distinct = suffix_totals.sum(axis=0).tolist()
    return Vocabulary(
        counts_df.drop("ending"),
        num_tokens,
        num_distinct,
        lexicon,
        np.append(dedicated_counts, shared_counts),
    )


def _select_most_frequent(counts: DataFrame, max_bytes: int) -> pa.Table:
    """Return the words above the lowest count cutoff that fits ``max_bytes``, most frequent first.

    N tokens have fewer than sqrt(2N) distinct counts, so a histogram avoids sorting all words.
    """
    entry_size = length("word") + _ENTRY_BYTES
    counts = counts.filter(entry_size <= _MAX_ENTRY_FRACTION * max_bytes)
    histogram = counts.groupBy("count").agg(F.sum(entry_size).alias("size"))
    histogram = (
        histogram.orderBy(desc("count")).limit(max_bytes // _ENTRY_BYTES + 1).toArrow()
    )
    exceeds_limit = np.cumsum(histogram["size"].to_numpy()) > max_bytes
    cutoff = int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
    top_words = counts.filter(col("count") > cutoff).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _count_words_per_slice(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for texts in (batch.column(0) for batch in batches):
        for text_slice in iter_slices(texts, LOOKUP_BYTES):
            _, tokens, words = _tokenise(texts[text_slice])
            counts = np.bincount(tokens, minlength=len(words))
            counts_batch = pa.record_batch(
                {"word": words, "ending": _hash_suffixes(words), "count": counts}
            )
            yield counts_batch.filter(counts > 0)


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenise ``texts`` into the ``lengths``, ``tokens`` and ``words`` of ``EncodedTexts``."""
    terminated_texts = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())),
        _END_MARKER.decode(),
        " ",
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated_texts))
    tokens = token_lists.flatten().view(pa.binary()).dictionary_encode()
    lengths = pc.list_value_length(token_lists).to_numpy().astype(np.int64)
    return lengths, tokens.indices.to_numpy(), tokens.dictionary


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word into one of ``_SUFFIX_BUCKETS`` buckets."""
    suffixes = pc.binary_slice(words, -2).dictionary_encode()
    buckets = [
        int.from_bytes(suffix) % _SUFFIX_BUCKETS
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(buckets, np.int64)[suffixes.indices.to_numpy()]
