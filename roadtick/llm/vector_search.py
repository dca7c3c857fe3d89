"""Exact top-k inner-product search using a vector-approximation file (VA-file).

Each component is approximated by its grid cell index (Weber et al., "A Quantitative Analysis and
Performance Study for Similarity-Search Methods in High-Dimensional Spaces", 1998). The cells give
lower and upper bounds on each vector's score. Exact scores are then computed in descending order
of upper bound, until no remaining vector can enter the top k.

The file is partitioned into pages and the queries into blocks. Each task searches one page for one
block and emits at most k rows per query, regardless of duplicate vectors or tied scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    col,
    concat,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from roadtick.toolkit.tasks import repartition_and_group
from roadtick.workspace import materialise

_CELLS_PER_DIMENSION = 128
_BOUNDS_PER_BATCH = 2**20

# By the Cauchy-Schwarz inequality, scores of vectors below this squared length fit in 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62


def quantise(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Quantise each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Drops rows with a null id or embedding, a null or non-finite component, or components large
    enough to overflow a score. Other columns are not read.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_length = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.filter(
        isnotnull("vec_id") & (squared_length < _MAX_SQUARED_LENGTH)
    )
    vector = transform(scaled, lambda x: floor(x))
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index with ``size`` rows in ``entries`` (``vec_id``, ``cells``, ``vector``).

    ``edges`` holds the cell boundaries, one row per dimension; cell n spans edges n to n + 1.
    """

    entries: DataFrame
    size: int
    edges: np.ndarray

    def search(
        self,
        queries: DataFrame,
        k: int,
        page_values: int = 2**20,
        block_values: int = 2**19,
    ) -> DataFrame:
        """Return the top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        ``queries`` has ``vec_id`` and ``vector``. Entries with the query's own id are excluded,
        ties go to the smaller id, and a query with fewer than ``k`` candidates returns fewer rows.
        Shorter vectors are zero-padded. Duplicate entries get consecutive ranks. Queries with a
        null id or vector are dropped; the rest are deduplicated by id, keeping the smallest vector.
        Each task holds about ``page_values`` entry and ``block_values`` query components.
        """
        edges, num_dims = self.edges, len(self.edges)
        queries = queries.select(
            "vec_id", F.slice("vector", 1, num_dims).alias("vector")
        ).dropna()
        queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        queries = materialise(queries, "search-queries")
        num_pages = max(math.ceil(self.size * num_dims / page_values), 1)
        num_blocks = max(math.ceil(queries.count() * num_dims / block_values), 1)

        def group_by_tile(df: DataFrame, **parts: Column) -> GroupedData:
            df = df.select(
                "*", *(partition_id.alias(name) for name, partition_id in parts.items())
            )
            tile_id = col("page") * num_blocks + col("block")
            return repartition_and_group(df.withColumn("tile", tile_id), "tile")

        grouped_entries = group_by_tile(
            self.entries,
            page=_hash_partition_id(num_pages, "entry"),
            block=_explode_partition_ids(num_blocks),
        )
        grouped_queries = group_by_tile(
            queries,
            page=_explode_partition_ids(num_pages),
            block=_hash_partition_id(num_blocks, "vec_id"),
        )
        candidates_df = grouped_entries.cogroup(grouped_queries).applyInArrow(
            lambda page, block: _search_page(page, block, edges, k),
            "query_id long, vec_id long, score long",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked_df = candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked_df.filter(col("rank") <= k)


def build_approximation_file(vectors: DataFrame) -> ApproximationFile:
    """Build a VA-file from ``vec_id`` and integer ``vector`` rows, using equal-frequency cells."""
    num_dims = max(vectors.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    padded = concat(
        "vector", array_repeat(lit(0).cast("long"), num_dims - F.size("vector"))
    )
    quantiles = percentile_approx(
        "col",
        [cell / _CELLS_PER_DIMENSION for cell in range(1, _CELLS_PER_DIMENSION)],
        4 * _CELLS_PER_DIMENSION,
    )
    by_dimension = vectors.select(posexplode(padded)).groupBy("pos")
    edges = np.zeros((num_dims, _CELLS_PER_DIMENSION + 1), np.int64)
    for dimension, min_value, inner_edges, max_value in by_dimension.agg(
        F.min("col"), quantiles, F.max("col")
    ).collect():
        edges[dimension] = sorted([min_value, *inner_edges, max_value])

    @arrow_udf("binary")
    def encode_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = zip(edges[:, 1:-1], _to_matrix(batch, num_dims).T)
            cell_indices = np.column_stack(
                [np.searchsorted(*column) for column in columns]
            )
            yield pa.array(map(bytes, cell_indices.astype(np.uint8)), pa.binary())

    # A unique ``entry`` id distributes rows evenly across pages, even if they are duplicates.
    entry_id = monotonically_increasing_id().alias("entry")
    entries_df = vectors.select(
        "vec_id", encode_cells("vector").alias("cells"), "vector", entry_id
    )
    entries_df = materialise(entries_df, "approximation-file")
    return ApproximationFile(entries_df, entries_df.count(), edges)


def _hash_partition_id(parts: int, key: str) -> Column:
    return pmod(xxhash64(key), lit(parts))


def _explode_partition_ids(parts: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(parts - 1)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(num_dims) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _search_page(
    page: pa.Table, block: pa.Table, edges: np.ndarray, k: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(page) and len(block):
        page = page.sort_by("vec_id")
        ids = page["vec_id"].to_numpy()
        vectors = _to_matrix(page["vector"], len(edges))
        cells = np.frombuffer(b"".join(page["cells"].to_pylist()), np.uint8).reshape(
            vectors.shape
        )
        queries = _to_matrix(block["vector"], len(edges))
        bounds = _iter_score_bounds(queries, cells, edges)
        for query_id, query, (lower, upper) in zip(
            block["vec_id"].to_numpy(), queries, bounds
        ):
            indices, scores = _refine_top_k(
                query, vectors, ids != query_id, lower, upper, k
            )
            results.append(
                np.stack([np.full(len(indices), query_id), ids[indices], scores])
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _iter_score_bounds(
    queries: np.ndarray, cells: np.ndarray, edges: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's lower and upper score bounds for the vectors approximated by ``cells``."""
    dimensions = np.arange(len(edges))
    lower_edges = edges[dimensions, cells]
    upper_edges = edges[dimensions, cells + 1]
    centres = (upper_edges + lower_edges) / 2

    # The margin covers rounding error when the sums exceed a double's exact integer range.
    margin = np.finfo(np.float64).eps * (len(edges) + 2) * np.abs(edges).max(axis=1)
    radii = (upper_edges - lower_edges) / 2 + margin
    batch_size = max(_BOUNDS_PER_BATCH // len(cells), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size].astype(np.float64)
        centre_scores = batch @ centres.T
        max_errors = np.abs(batch) @ radii.T
        yield from zip(centre_scores - max_errors, centre_scores + max_errors)


def _refine_top_k(
    query: np.ndarray,
    vectors: np.ndarray,
    is_candidate: np.ndarray,
    least: np.ndarray,
    most: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of the top ``k`` candidates; ties go to the lower index.

    ``least`` and ``most`` are the lower and upper bounds on each vector's score.
    """
    lower_bounds = least[is_candidate]
    threshold = (
        np.partition(lower_bounds, -k)[-k] if len(lower_bounds) >= k else -np.inf
    )
    pending = np.flatnonzero(is_candidate & (most >= threshold))
    pending = pending[np.argsort(-most[pending])]

    indices = scores = np.empty(0, np.int64)
    batch_size = k
    while len(pending) and (len(indices) < k or most[pending[0]] >= scores[-1]):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        indices = np.append(indices, batch)
        scores = np.append(scores, vectors[batch] @ query)
        top_k = np.lexsort((indices, -scores))[:k]
        indices = indices[top_k]
        scores = scores[top_k]
        batch_size = 2 * batch_size
    return indices, scores
