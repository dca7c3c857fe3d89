"""Tests SimHash fingerprints and near-duplicate clustering against reference implementations."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from roadtick.llm.near_duplicates import (
    build_covering_masks,
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints: set[int], max_distance: int) -> list[set[int]]:
    groups = []
    for fingerprint in fingerprints:
        matches = [
            g
            for g in groups
            if any((fingerprint ^ other).bit_count() <= max_distance for other in g)
        ]
        groups = [group for group in groups if group not in matches] + [
            {fingerprint}.union(*matches)
        ]
    return groups


def to_signed_int64(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


@pytest.mark.parametrize(
    ("bits", "distance"), [(64, 4), (31, 4), (64, 2), (3, 3), (64, 0)]
)
def test_masks_cover_every_combination_of_differing_bits(bits, distance):
    masks = build_covering_masks(list(range(bits)), distance)
    bit_combinations = itertools.combinations(
        [1 << bit for bit in range(bits)], distance
    )
    differences = np.fromiter(map(sum, bit_combinations), np.uint64)
    assert np.any([differences & np.uint64(mask) == 0 for mask in masks], axis=0).all()


def test_masks_keep_half_of_the_bits():
    assert {mask.bit_count() for mask in build_covering_masks(list(range(64)), 4)} <= {
        32,
        33,
        34,
    }


@pytest.mark.parametrize(("distance", "crowded"), [(4, 1000), (4, 1), (2, 5)])
def test_chained_and_dense_clusters_match_brute_force(
    spark, settings, distance, crowded
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 777)
    rng, fingerprints = random.Random(5), set()

    def flip_random_bits(fingerprint: int, num_bits: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(25):
        steps = rng.choices([distance - 1, distance, distance, distance + 1], k=12)
        fingerprints |= set(
            itertools.accumulate(steps, flip_random_bits, initial=rng.getrandbits(64))
        )
    fingerprints |= {
        flip_random_bits(2**64 - 1, rng.randint(1, distance + 1)) for _ in range(300)
    }

    fingerprints_df = create_df(
        spark, "fingerprint long", [(to_signed_int64(fp),) for fp in fingerprints]
    )
    clusters = {}
    for node, root in collect_rows(
        cluster_fingerprints(fingerprints_df, distance, crowded)
    ):
        clusters.setdefault(root, set()).add(node % 2**64)
    expected = [
        group
        for group in brute_force_clusters(fingerprints, distance)
        if len(group) > 1
    ]
    assert sorted(map(sorted, clusters.values())) == sorted(map(sorted, expected))


class TestDocuments:
    NEAR_COPIES = [
        (50 + n, f"{generate_text(7, 900)} {generate_text(n, 12)}".upper(), None)
        for n in range(6)
    ]
    SHORT = [(60 + n, generate_text(8, n), None) for n in range(1, 6)]
    ROWS = (
        make_document_rows(30)
        + make_edge_case_rows(40_000)
        + NEAR_COPIES
        + SHORT
        + [(99, generate_text(-8), None)]
    )

    @pytest.fixture(scope="class")
    def groups(self) -> list[list[tuple]]:
        """Return the expected near-duplicate groups, with a fingerprint appended to each row."""
        fingerprinted_rows = [(*row, reference_simhash(row[1])) for row in self.ROWS]
        groups = brute_force_clusters({row[3] for row in fingerprinted_rows}, 4)
        return [
            [row for row in fingerprinted_rows if row[3] in group] for group in groups
        ]

    @staticmethod
    def first_id(group: list[tuple]) -> int | None:
        return min((row[0] for row in group if row[0] is not None), default=None)

    def test_assigns_fingerprint_and_min_doc_id_of_group(self, spark, groups):
        expected = [
            (row[0], to_signed_int64(row[3]), self.first_id(g))
            for g in groups
            for row in g
        ]
        docs = with_conflicting_columns(documents(spark, self.ROWS))
        assert_same_rows(near_duplicate_groups(docs), expected)
        assert any(len({row[3] for row in group}) > 1 for group in groups)

    def test_deduplication_keeps_one_complete_row_per_group(self, spark, groups):
        docs = with_conflicting_columns(documents(spark, self.ROWS))
        deduplicated = drop_near_duplicates(docs)
        expected = [
            next(row[:3] for row in g if row[0] == self.first_id(g)) for g in groups
        ]
        assert deduplicated.columns == docs.columns
        assert_same_rows([row[:3] for row in collect_rows(deduplicated)], expected)

    def test_shuffles_text_only_once(self, spark, settings):
        settings("spark.sql.autoBroadcastJoinThreshold", -1)
        deduplicated = drop_near_duplicates(
            create_df(spark, "doc_id long, text string", [(1, "ka")])
        )
        plan = deduplicated._jdf.queryExecution().executedPlan().toString()
        assert plan.partition("LocalTableScan")[0].count("Exchange") == 1

    def test_empty_input_returns_no_rows(self, spark):
        assert near_duplicate_groups(documents(spark, [])).isEmpty()
        assert drop_near_duplicates(documents(spark, [])).isEmpty()
