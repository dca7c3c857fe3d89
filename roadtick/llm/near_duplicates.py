"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Candidate pairs are found with covering locality-sensitive hashing (Pagh, "CoveringLSH:
Locality-sensitive Hashing without False Negatives", 2016): for any two fingerprints within the
distance threshold, at least one mask excludes all differing bits, so the pair collides in that
mask's hash table. Fingerprints are deduplicated before the search, and each bucket emits a spanning
forest instead of all matching pairs.
"""

import random
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from roadtick.graphs.components import (
    connected_components,
    union_sets,
    replace_with_roots,
)
from roadtick.llm.rows import identity
from roadtick.llm.tasks import map_texts
from roadtick.toolkit.joins import broadcast_if_small, join_salted
from roadtick.workspace import ScratchTables, materialise

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Buckets with more fingerprints than this are split using a second family of masks.
HOT_BUCKET_THRESHOLD = 512

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_EDGES_PER_BATCH = 2**20


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash fingerprint by bitwise majority vote over the shingle hashes.

    The text is split on ASCII whitespace, with A-Z lowercased. Every window of ``shingle_words``
    words is a shingle, duplicates included, and is hashed with XXH64. Shorter texts form a single
    shingle; texts that are null or have no words get fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return map_texts(text, lambda: compute_fingerprints, "long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are connected components, with edges between fingerprints within Hamming distance
    ``max_distance``. Texts without words share fingerprint 0 and therefore a group. Duplicate rows
    are preserved, and ``component_id`` is null only if every id in the group is null. Only the
    ``doc_id`` and ``text`` columns are read.
    """
    hashed_df = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    hashed_df = materialise(hashed_df, "fingerprints")
    with ScratchTables(docs.sparkSession) as scratch:
        clusters_df = _group_by_fingerprint(
            hashed_df, col("doc_id"), max_distance, scratch
        )
        min_ids_df = clusters_df.groupBy("root").agg(
            F.min("first").alias("component_id")
        )
        groups_df = join_salted(clusters_df, min_ids_df, "root", salt_by="fingerprint")
        groups_df = materialise(
            groups_df.select("fingerprint", "component_id"), "fingerprint-groups"
        )
    return join_salted(hashed_df, groups_df, "fingerprint", salt_by="doc_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the ``near_duplicate_groups``.

    A row with a null id is kept only if every id in its group is null. Exact duplicates are reduced
    to one row.
    """
    key = identity(docs).alias("key")
    with ScratchTables(docs.sparkSession) as scratch:
        hashed_df = docs.select(
            key, simhash("text", shingle_words).alias("fingerprint")
        )
        hashed_df = scratch.materialise(hashed_df, "fingerprints")
        sort_key = struct(isnull("key.doc_id").alias("lacks_id"), "key")
        clusters_df = _group_by_fingerprint(hashed_df, sort_key, max_distance, scratch)
        retained_keys_df = clusters_df.groupBy("root").agg(
            F.min("first")["key"].alias("key")
        )
        retained_keys_df = materialise(retained_keys_df.select("key"), "kept-documents")

    # Cast the key to its stored type so the join reuses the deduplication shuffle.
    key = identity(docs).cast(retained_keys_df.schema["key"].dataType).alias("key")
    deduplicated_df = docs.select(key, struct("*").alias("row")).dropDuplicates(["key"])
    return deduplicated_df.join(retained_keys_df, "key", "left_semi").select("row.*")


def build_covering_masks(positions: list[int], max_distance: int) -> list[int]:
    """Build masks over bit ``positions`` so that any ``max_distance`` bits are excluded by one mask.

    Each position is assigned a non-zero binary vector of length ``max_distance + 1``. Each such
    vector also defines a mask, containing the positions not orthogonal to it. ``max_distance``
    vectors cannot span the space, so some vector is orthogonal to all of them. Each mask contains
    about half of the positions.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    shuffled_vectors = random.Random(len(positions)).sample(vectors, len(vectors))
    return [
        sum(
            1 << position
            for i, position in enumerate(positions)
            if (shuffled_vectors[i % len(shuffled_vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Map each distinct ``fingerprint`` with a near match, as ``node``, to its component ``root``.

    Buckets larger than ``hot_threshold`` are split. Their members differ only outside the bucket's
    mask, so a second covering family over those bits introduces no false negatives. About a quarter
    of the bits then remain free, which caps a bucket at roughly 2^17 distinct fingerprints
    regardless of skew.
    """
    masks = build_covering_masks(list(range(_FINGERPRINT_BITS)), max_distance)
    tables_df = fingerprints.select(
        "fingerprint", posexplode(_long_array_literal(masks)).alias("table", "mask")
    )
    entries_df = tables_df.withColumn("bucket", _bucket_key("table"))

    with ScratchTables(fingerprints.sparkSession) as scratch:
        hot_buckets_df = (
            entries_df.groupBy("bucket").count().filter(col("count") > hot_threshold)
        )
        hot_buckets_df = scratch.materialise(hot_buckets_df, "crowded-buckets")
        entries_df = entries_df.join(
            broadcast_if_small(hot_buckets_df, hot_buckets_df.count()), "bucket", "left"
        )

        free_bits = (
            [bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1]
            for mask in masks
        )
        masks_by_table = array(
            *(
                _long_array_literal(build_covering_masks(bits, max_distance))
                for bits in free_bits
            )
        )
        split_masks = when(isnull("count"), _long_array_literal([0])).otherwise(
            masks_by_table[col("table")]
        )
        entries_df = entries_df.select(
            "fingerprint", "bucket", explode(split_masks).alias("mask")
        )
        edges_df = (
            entries_df.select(
                _bucket_key("bucket", "mask").alias("bucket"), "fingerprint"
            )
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(
                partial(_iter_bucket_edges, max_distance=max_distance),
                "src long, dst long",
            )
        )
        return connected_components(edges_df.distinct())


def _group_by_fingerprint(
    df: DataFrame, sort_key: Column, max_distance: int, scratch: ScratchTables
) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum ``sort_key`` (``first``) and its ``root``."""
    distinct_df = df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    distinct_df = scratch.materialise(distinct_df, "distinct-fingerprints")
    roots_df = cluster_fingerprints(distinct_df, max_distance)
    clusters_df = replace_with_roots(
        distinct_df.withColumn("root", col("fingerprint")), "root", roots_df
    )
    return scratch.materialise(clusters_df, "fingerprint-classes")


def _bucket_key(*table_cols: str) -> Column:
    return xxhash64(*table_cols, col("fingerprint").bitwiseAND(col("mask")))


def _long_array_literal(masks: list[int]) -> Column:
    signed = np.array(masks, np.uint64).view(np.int64)
    return from_json(lit(str(signed.tolist())), "array<long>")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _iter_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each bucket, given batches sorted by bucket.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        entries = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(
            entries, [np.searchsorted(entries[0], entries[0, -1])]
        )
        yield _find_spanning_edges(*complete, max_distance)
    yield _find_spanning_edges(*pending, max_distance)


def _find_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return at most one edge per entry, preserving the connectivity of all matching pairs."""
    bits = fingerprints.view(np.uint64)
    indices = roots = np.arange(len(fingerprints))
    edges, num_edges, offset = [], 0, 0
    while len(indices):
        offset += 1
        indices = indices[: np.searchsorted(indices, len(fingerprints) - offset)]
        indices = indices[buckets[indices] == buckets[indices + offset]]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        edges.append(np.stack([matches, matches + offset]))
        num_edges += len(matches)
        if num_edges > _EDGES_PER_BATCH or not len(indices):
            roots = union_sets(roots, np.hstack(edges))
            edges = []
            num_edges = 0

    component_min = fingerprints.copy()
    np.minimum.at(component_min, roots, fingerprints)
    has_edge = component_min[roots] != fingerprints
    return pa.record_batch(
        {"src": fingerprints[has_edge], "dst": component_min[roots][has_edge]}
    )
