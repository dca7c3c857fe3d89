"""Text likelihood scoring with a word-level hidden Markov model.

Hidden states emit the symbols defined by ``vocabulary``. When words share a symbol, its probability
is split in proportion to their counts. The model therefore covers every word in the corpus while
the state held by each task stays bounded. Rare word counts are looked up with a join, which has no
hot keys because the frequent words are broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from roadtick.llm.hmm import Hmm
from roadtick.llm.tasks import (
    positions_within_runs,
    iter_slices,
    sum_over_partitions,
    encode_utf8,
)
from roadtick.llm.vocabulary import (
    LOOKUP_BYTES,
    PSEUDO_COUNT,
    Lexicon,
    Vocabulary,
    count_words,
)
from roadtick.workspace import ScratchTables, materialise

_SYMBOL_BYTES = 2

_SCORED_COLUMNS = "n_tokens long, n_listed long, log_counts double, log_ratio double, unlisted array<binary>"


@dataclass(frozen=True)
class LanguageModel:
    """A ``vocabulary`` and the ``hmm`` over its symbols."""

    vocabulary: Vocabulary
    hmm: Hmm

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the whole text, summed exactly over all state paths.
        ``base_score`` is the unigram baseline, and ``n_known`` counts the tokens seen in training.
        Null text is treated as empty and has only the end token. Duplicate rows and rows with a
        null id are scored normally. Only ``doc_id`` and ``text`` are read.
        """
        vocab = self.vocabulary
        sc = docs.sparkSession.sparkContext
        model_bc = sc.broadcast(
            (tuple(vocab.lexicon), vocab.symbol_counts, tuple(self.hmm))
        )
        texts_df = docs.select("doc_id", encode_utf8("text").alias("text"))
        id_ddl = f"doc_id {texts_df.schema['doc_id'].dataType.simpleString()}"
        scored_df = texts_df.mapInArrow(
            partial(_score, parts=model_bc), f"{id_ddl}, {_SCORED_COLUMNS}"
        )
        scored_df = materialise(
            scored_df.withColumn("row", monotonically_increasing_id()), "scores"
        )

        # Words missing from the broadcast lexicon were scored as unknown, so correct their counts.
        rare_words_df = scored_df.select("row", explode("unlisted").alias("word"))
        log_correction = log10(col("count") / PSEUDO_COUNT + 1)
        corrections_df = (
            rare_words_df.join(vocab.counts, "word")
            .groupBy("row")
            .agg(count("*").alias("n_rare"), F.sum(log_correction).alias("gain"))
        )
        log_counts = col("log_counts") + coalesce("gain", lit(0.0))
        log_total = math.log10(vocab.tokens + PSEUDO_COUNT * (vocab.distinct + 1))
        return scored_df.join(corrections_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_listed") + coalesce("n_rare", lit(0))).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_ratio")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 5,
    max_sequence_tokens: int = 512,
    lexicon_bytes: int = 6 * 2**20,
    seed: int = 0,
) -> LanguageModel:
    """Train a language model on all tokens in ``text`` with ``iterations`` rounds of Baum-Welch.

    Training texts are split into sequences of at most ``max_sequence_tokens`` to bound task memory.
    ``lexicon_bytes`` limits the size of the broadcast lexicon and does not affect word counts. Null
    text is treated as empty, and duplicate rows count once per occurrence. With empty input, all
    endings are equally likely.
    """
    sc = docs.sparkSession.sparkContext
    vocab = count_words(docs, lexicon_bytes)
    hmm = Hmm.guess(vocab.symbol_counts, states, seed)
    shape = (1 + states + len(vocab.symbol_counts), states)

    lexicon_bc = sc.broadcast(tuple(vocab.lexicon))
    encode = partial(_encode_sequences, lexicon=lexicon_bc, most=max_sequence_tokens)
    with ScratchTables(docs.sparkSession) as scratch:
        sequences_df = docs.select(encode_utf8("text")).mapInArrow(
            encode, "symbols binary"
        )
        sequences_df = scratch.materialise(sequences_df, "symbol-sequences")
        for _ in range(iterations):
            hmm_bc = sc.broadcast([param.astype(np.float32) for param in hmm])
            counts = sum_over_partitions(
                sequences_df,
                partial(_compute_expected_counts, hmm=hmm_bc, shape=shape),
                shape,
            )
            hmm = Hmm.from_counts(counts, vocab.symbol_counts)
            hmm_bc.destroy()
    return LanguageModel(vocab, hmm)


def _encode_sequences(
    batches: Iterator[pa.RecordBatch], lexicon: Broadcast, most: int
) -> Iterator[pa.RecordBatch]:
    """Encode texts as packed binary sequences of up to ``most`` symbols each."""
    for texts in (batch.column(0) for batch in batches):
        for chunk in iter_slices(texts, LOOKUP_BYTES):
            lengths, tokens, _, symbols, _ = Lexicon(*lexicon.value).encode(
                texts[chunk]
            )
            n_seqs = -(-lengths // most)
            starts = (
                np.repeat(np.cumsum(lengths) - lengths, n_seqs)
                + positions_within_runs(n_seqs) * most
            )
            offsets = (np.append(starts, len(tokens)) * _SYMBOL_BYTES).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(symbols[tokens])]
            packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
            yield pa.record_batch({"symbols": packed})


def _compute_expected_counts(
    batches: Iterator[pa.RecordBatch], hmm: Broadcast, shape: tuple[int, int]
) -> np.ndarray:
    counts = np.zeros(shape)
    for sequences in (batch.column(0) for batch in batches):
        for chunk in iter_slices(sequences):
            symbols = np.frombuffer(b"".join(sequences[chunk].to_pylist()), np.int16)
            lengths = pc.binary_length(sequences[chunk]).to_numpy() // _SYMBOL_BYTES
            counts += Hmm(*hmm.value).expected_counts(symbols, lengths)
    return counts


def _score(
    batches: Iterator[pa.RecordBatch], parts: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Compute ``_SCORED_COLUMNS`` for each text.

    A text's probability is that of its symbol sequence, multiplied by word count / symbol count for
    each token. ``log_counts`` sums the log word counts, and ``log_ratio`` is the log of the
    remaining factors.
    """
    lexicon, symbol_counts, hmm = parts.value
    lexicon, hmm = Lexicon(*lexicon), Hmm(*hmm)
    for batch in batches:
        for chunk in iter_slices(batch["text"], LOOKUP_BYTES):
            lengths, tokens, words, symbols, counts = lexicon.encode(
                batch["text"][chunk]
            )
            starts = np.cumsum(lengths) - lengths
            unlisted = np.flatnonzero((counts == 0)[tokens])
            offsets = np.searchsorted(unlisted, np.append(starts, len(tokens))).astype(
                np.int32
            )
            log_symbol_counts = np.add.reduceat(
                np.log10(symbol_counts)[symbols][tokens], starts
            )
            columns = {
                "doc_id": batch["doc_id"][chunk],
                "n_tokens": lengths,
                "n_listed": lengths - np.diff(offsets),
                "log_counts": np.add.reduceat(
                    np.log10(counts + PSEUDO_COUNT)[tokens], starts
                ),
                "log_ratio": hmm.log10_likelihoods(symbols[tokens], lengths)
                - log_symbol_counts,
                "unlisted": pa.ListArray.from_arrays(
                    offsets, words.take(tokens[unlisted])
                ),
            }
            yield pa.record_batch(columns)
