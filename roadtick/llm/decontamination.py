"""Detect benchmark items in a corpus, including copies with substituted numbers, names or units.

Documents and items are split into windows of template tokens (see ``templates``) and joined on
window hash. Windows that match at the same offset form an alignment, which is kept only if its slot
substitutions are consistent: a reparameterised question replaces every occurrence of a name with
the same new name, unlike a text that only shares the phrasing. Case and punctuation are ignored.

A slot-only window would match any list, so it can extend an alignment but cannot seed one.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from roadtick.llm.rows import identity, join_by_identity
from roadtick.llm.tasks import iter_slices, encode_utf8
from roadtick.llm.templates import WINDOW_COLUMNS, Canonicaliser
from roadtick.toolkit.joins import broadcast_if_small
from roadtick.workspace import ScratchTables, materialise

# Bloom filter size in 64-bit cells per window, capped at 32 MB in total.
_BLOOM_CELLS_PER_WINDOW = 4
_MAX_BLOOM_CELLS = 2**22

# Offsets of the six-bit fields in a window's hash; each field selects one bit in the cell.
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document contains a benchmark item.

    Consistent matches of ``window`` tokens must cover at least ``enough_tokens`` tokens or an
    ``enough_share`` fraction of the item. Items shorter than a window must match in full; items
    under ``shortest_item`` tokens never match, as a match could be coincidental. Consistency is the
    fraction of an alignment's distinct (old, new) slot value pairs that a one-to-one substitution
    can explain.

    Slots alone are not evidence: a full match must contain at least one fixed word, and a partial
    match at least half a ``window`` of fixed words, which need not be contiguous.
    """

    window: int = 8
    shortest_item: int = 5
    enough_tokens: int = 13
    enough_share: float = 0.6
    min_consistency: float = 0.75


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``matched_tokens``, ``coverage`` (the matched fraction
    of the item) and ``changed_slots`` (0 for a verbatim copy). Null and empty texts never match,
    and duplicate rows in either table count once.
    """
    leaks = _compute_leaks(docs, benchmark, rule)
    return leaks.select(
        "doc.doc_id", "item.item_id", "matched_tokens", "coverage", "changed_slots"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``contaminated`` flag and count of matched ``items``.

    ``item_id``, ``coverage`` and ``changed_slots`` describe the item with the highest coverage
    (the smallest ID on ties), and are null for clean documents. Other columns are not read.
    """
    best = F.min(struct(-col("coverage"), "item.item_id", "coverage", "changed_slots"))
    per_doc = _compute_leaks(docs, benchmark, rule).groupBy("doc")
    leak_summary = per_doc.agg(count("*").alias("items"), best.alias("best"))
    doc_keys = docs.select(identity(docs).alias("doc"))
    return join_by_identity(
        doc_keys, leak_summary, "doc", "left", are_rare=True
    ).select(
        "doc.doc_id",
        isnotnull("items").alias("contaminated"),
        coalesce("items", lit(0)).alias("items"),
        "best.item_id",
        "best.coverage",
        "best.changed_slots",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return uncontaminated rows unchanged, including duplicates and null or empty texts."""
    leaks = _compute_leaks(docs, benchmark, rule).select("doc")
    keyed_docs = docs.select(identity(docs).alias("doc"), struct("*").alias("row"))
    return join_by_identity(
        keyed_docs, leaks, "doc", "left_anti", are_rare=True
    ).select("row.*")


def _compute_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    with ScratchTables(docs.sparkSession) as scratch:
        item_windows = scratch.materialise(
            _extract_item_windows(benchmark, rule), "item-windows"
        )
        has_fixed_word = array_contains("item_slots", 0)
        seed_windows = item_windows.filter(has_fixed_word)
        slot_only_windows = item_windows.filter(~has_fixed_word)

        texts = docs.select(
            identity(docs).alias("doc"), encode_utf8("text").alias("text")
        )
        candidates, seed_count = _find_candidate_windows(texts, seed_windows)
        matches = candidates.join(
            broadcast_if_small(seed_windows, seed_count), ["window", "is_literal"]
        )
        if not slot_only_windows.isEmpty():
            matches = scratch.materialise(matches, "seed-matches")
            matches = matches.unionByName(
                _extend_matches(texts, matches, slot_only_windows)
            )
        return materialise(
            _select_best_matches(_find_consistent_alignments(matches, rule), rule),
            "leaks",
        )


def _find_candidate_windows(
    texts: DataFrame, item_windows: DataFrame
) -> tuple[DataFrame, int]:
    """Return the text windows that may be in ``item_windows``, and the number of item windows."""
    counts_by_width = dict(item_windows.groupBy(size("item_slots")).count().collect())
    window_count = sum(counts_by_width.values())
    return (
        _extract_windows(
            texts,
            sorted(counts_by_width),
            _build_bloom_filter(item_windows, window_count),
        ),
        window_count,
    )


def _extend_matches(
    texts: DataFrame, matches: DataFrame, slot_only_windows: DataFrame
) -> DataFrame:
    """Match ``slot_only_windows`` at the offsets of the existing ``matches``.

    Only texts that match an item with such windows are rescanned, and each window is compared at
    a single position per alignment.
    """
    shift = (col("position") - col("item_position")).alias("shift")
    alignments = matches.select("doc", "item", "is_literal", shift).distinct()
    expected_windows = alignments.join(slot_only_windows, ["item", "is_literal"])
    expected_windows = expected_windows.withColumn(
        "position", col("item_position") + col("shift")
    ).drop("shift")
    aligned_docs = expected_windows.select("doc").distinct()
    texts = join_by_identity(texts, aligned_docs, "doc", "left_semi", are_rare=True)
    candidates, _ = _find_candidate_windows(texts, slot_only_windows)
    return candidates.join(
        expected_windows, ["doc", "position", "window", "is_literal"]
    )


def _extract_windows(
    texts: DataFrame,
    widths: Sequence[int],
    hash_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract the windows that pass ``hash_filter`` from (key, text bytes) rows, with their key."""
    key_field = texts.schema[0]

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for keys, values in (batch.columns for batch in batches):
            for chunk in iter_slices(values):
                window_batches = canonicaliser.windows(
                    values[chunk].to_pylist(), widths, hash_filter
                )
                for row_indices, windows in window_batches:
                    yield windows.append_column(
                        key_field.name, keys[chunk].take(row_indices)
                    )

    return texts.mapInArrow(
        extract_batches,
        f"{WINDOW_COLUMNS}, {key_field.name} {key_field.dataType.simpleString()}",
    )


def _extract_item_windows(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Extract all item windows; an item shorter than a window yields one of its own length."""
    item = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    widths = range(min(rule.shortest_item, rule.window), rule.window + 1)
    texts = benchmark.select(item, encode_utf8("text")).distinct()
    windows = _extract_windows(texts, widths, lambda hashes: np.ones(len(hashes), bool))

    return windows.filter(size("slots") == least("tokens", lit(rule.window))).select(
        "window",
        "is_literal",
        "item",
        *(col(name).alias(f"item_{name}") for name in ("position", "tokens", "slots")),
    )


def _build_bloom_filter(
    item_windows: DataFrame, window_count: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter on window hashes that drops most non-matches before the join."""
    num_cells = min(
        2 ** (window_count * _BLOOM_CELLS_PER_WINDOW).bit_length(), _MAX_BLOOM_CELLS
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(window, {n}) & 63))" for n in _BLOOM_HASH_SHIFTS
    )
    nonzero_cells = item_windows.groupBy(col("window").bitwiseAND(num_cells - 1)).agg(
        bit_or(expr(bitmask_sql))
    )
    cell_indices, bitmasks = (
        column.to_numpy() for column in nonzero_cells.toArrow().columns
    )
    cells = np.zeros(num_cells, np.int64)
    cells[cell_indices] = bitmasks
    broadcast_cells = item_windows.sparkSession.sparkContext.broadcast(cells)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        hashes = hashes.view(np.int64)
        cell_values = broadcast_cells.value.take(hashes & (num_cells - 1))
        is_candidate = cell_values != 0
        for shift in _BLOOM_HASH_SHIFTS:
            remaining = np.flatnonzero(is_candidate)
            is_candidate[remaining] = (
                cell_values[remaining] >> (hashes[remaining] >> shift & 63) & 1
            )
        return is_candidate

    return might_contain


def _find_consistent_alignments(matches: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the alignments that meet ``rule.min_consistency``.

    Each entry in ``pairs`` has an item token's position (``place``) and its ``old`` and ``new``
    slot values.
    """
    pairs = transform(
        "slots",
        lambda doc_slot, offset: struct(
            (col("item_position") + offset).alias("place"),
            col("item_slots")[offset].alias("old"),
            doc_slot.alias("new"),
        ),
    )
    shift = col("position") - col("item_position")
    alignments = (
        matches.withColumn("pair", explode(pairs))
        .groupBy("doc", "item", "is_literal", "item_tokens", shift)
        .agg(collect_set("pair").alias("pairs"))
    )

    def count_distinct_slots(key_fn: Callable[[Column], Column]) -> Column:
        slots = F.filter("pairs", lambda pair: pair.old != 0)
        return size(array_distinct(transform(slots, key_fn)))

    one_to_one_count = least(
        count_distinct_slots(lambda pair: pair.old),
        count_distinct_slots(lambda pair: pair.new),
    )
    substitution_count = count_distinct_slots(lambda pair: xxhash64(pair.old, pair.new))
    return alignments.filter(
        one_to_one_count >= rule.min_consistency * substitution_count
    )


def _select_best_matches(alignments: DataFrame, rule: LeakRule) -> DataFrame:
    """Aggregate alignments by match type (literal or template) and keep the best valid match."""
    changed_position = when(col("old") != col("new"), col("place"))
    fixed_position = when(col("old") == 0, col("place"))
    match_stats = (
        alignments.select("doc", "item", "is_literal", "item_tokens", inline("pairs"))
        .groupBy("doc", "item", "is_literal", "item_tokens")
        .agg(
            size(collect_set("place")).alias("matched_tokens"),
            size(collect_set(changed_position)).alias("changed_slots"),
            size(collect_set(fixed_position)).alias("fixed_words"),
        )
        .withColumn("coverage", col("matched_tokens") / col("item_tokens"))
    )
    has_enough_tokens = col("matched_tokens") >= rule.enough_tokens
    is_significant = (2 * col("fixed_words") >= rule.window) | (col("coverage") == 1)
    rank_key = struct("coverage", "is_literal", "matched_tokens", "changed_slots")
    return (
        match_stats.filter(
            is_significant
            & (has_enough_tokens | (col("coverage") >= rule.enough_share))
        )
        .groupBy("doc", "item")
        .agg(F.max(rank_key).alias("best"))
        .select("doc", "item", "best.*")
    )
