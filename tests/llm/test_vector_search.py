"""Tests that vector search matches brute force and prunes most candidates before exact scoring."""

import math

import numpy as np
import pytest

from roadtick.llm import vector_search
from roadtick.llm.vector_search import build_approximation_file, quantise
from tests.building import INF, NAN, create_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows: list[tuple], query_ids: set[int], k: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(256 * x) for x in embedding]) for vec_id, embedding in rows
    ]
    neighbours = []
    for query_id in query_ids:
        query = min(vector for vec_id, vector in vectors if vec_id == query_id)
        neg_scores = [
            (-math.sumprod(*_truncate_to_common_length(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        top_k = enumerate(sorted(neg_scores)[:k], start=1)
        neighbours += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return neighbours


def _truncate_to_common_length(left: list, right: list) -> tuple[list, list]:
    return left[: len(right)], right[: len(left)]


def search(spark, rows: list[tuple], query_ids: set[int], k: int, **sizes):
    embeddings_df = with_conflicting_columns(
        create_df(spark, EMBEDDING_SCHEMA, rows)
    ).repartition(3)
    index = build_approximation_file(quantise(embeddings_df))
    return index.search(
        index.entries.filter(index.entries.vec_id.isin(query_ids)), k, **sizes
    )


@pytest.mark.parametrize("sizes", [{}, {"page_values": 900, "block_values": 60}])
def test_matches_brute_force_on_random_vectors_with_duplicates(spark, sizes):
    vectors = np.random.default_rng(1).normal(0, 0.3, (600, 12))
    vectors[::3] = 2 * vectors[0]
    rows = list(enumerate(vectors.tolist(), start=-50))
    query_ids = set(range(-50, 550, 25))
    assert_same_rows(
        search(spark, rows, query_ids, 5, **sizes), brute_force_knn(rows, query_ids, 5)
    )


@pytest.mark.parametrize("k", [2, 20])
def test_handles_edge_cases_and_skips_invalid_vectors(spark, k):
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 0.0, 9.0]),
        (5, [4e6, 4e6]),
    ]
    valid_rows += [
        (6, [1.0, 1.0]),
        (6, [1.0, 1.0]),
        (6, [-1.0, 1.0]),
        (7, [4e6, 4e6 - 0.004]),
    ]
    invalid_rows = [
        (8, None),
        (9, [None, 1.0]),
        (10, [NAN]),
        (11, [-INF]),
        (12, [1e30]),
        (None, [9.0]),
    ]
    actual = search(spark, valid_rows + invalid_rows, set(range(13)), k)
    assert_same_rows(actual, brute_force_knn(valid_rows, set(range(1, 8)), k))


def test_handles_external_queries_with_extra_dimensions_or_nulls(spark):
    schema = "vec_id long, vector array<long>"
    index = build_approximation_file(
        create_df(spark, schema, [(1, [1, 2]), (2, [3, 0])])
    )
    queries = create_df(spark, schema, [(9, [1, 5, 100]), (8, None), (None, [1, 1])])
    assert collect_rows(index.search(queries, 1)) == [(9, 1, 1, 11)]


def test_returns_no_rows_without_candidates_or_queries(spark):
    assert search(spark, [], {0}, 5).isEmpty()
    assert search(spark, [(0, [1.0])], {0}, 5).isEmpty()
    assert search(spark, [(1, [1.0]), (2, [1.0])], {0}, 5).isEmpty()


def test_score_bounds_hold_and_prune_most_vectors(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(0, 0.3, (2000, 16)).tolist()))
    index = build_approximation_file(quantise(create_df(spark, EMBEDDING_SCHEMA, rows)))
    entries = collect_rows(index.entries.select("cells", "vector"))
    cells, vectors = (
        np.array([list(entry[column]) for entry in entries]) for column in (0, 1)
    )

    bounds = vector_search._iter_score_bounds(vectors[:20], cells, index.edges)
    for query, (lower, upper) in zip(vectors, bounds):
        scores = vectors @ query
        assert (lower <= scores).all() and (scores <= upper).all()
        assert (upper >= np.sort(scores)[-5]).sum() < 40
