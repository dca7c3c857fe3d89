"""Connected components by iterative contraction.

Each iteration relabels every node with the ID of a connected node that has a low random rank, and
updates the edges to match. This removes a constant fraction of the nodes, so the iteration count is
logarithmic in the graph's size, regardless of topology (Bögeholz et al., "In-database connected
component analysis", 2020). Tasks contract their local edges first to reduce the iteration count.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.tasks import runs_in_tasks
from roadtick.workspace import ScratchTables, materialise

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` to a ``root``, the representative node of its connected component.

    Edges are treated as undirected.
    """
    with ScratchTables(edges.sparkSession) as scratch:
        edges = scratch.materialise(edges.select("src", "dst"), "component-edges")
        root_mappings = []
        while not root_mappings or not edges.isEmpty():
            roots = find_local_roots(edges, len(root_mappings), edges_per_chunk)
            root_mappings.append(scratch.materialise(roots, "component-roots"))
            edges = scratch.materialise(
                contract_edges(edges, root_mappings[-1]), "component-edges"
            )

        # Later mappings are smaller, so compose them in reverse order.
        roots = root_mappings.pop()
        while root_mappings:
            roots = replace_with_roots(root_mappings.pop(), "root", roots)
        return materialise(roots, "components")


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots, leaving unmatched nodes unchanged."""
    lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    joined = join_lookup(df, lookup, column, "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")


def contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace edge endpoints with their roots, then drop self-loops and duplicates."""
    relabelled = replace_with_roots(
        replace_with_roots(edges, "src", roots), "dst", roots
    )
    return relabelled.where(col("src") != col("dst")).select("src", "dst").distinct()


def find_local_roots(edges: DataFrame, salt: int, edges_per_chunk: int) -> DataFrame:
    """Run one contraction iteration, mapping each ``node`` to a ``root`` connected in a chunk."""
    node_type = edges.schema["src"].dataType.simpleString()
    ranks = {
        f"{endpoint}_rank": xxhash64(endpoint, lit(salt)) for endpoint in ("src", "dst")
    }
    candidates = edges.withColumns(ranks).mapInPandas(
        lambda batches: map(
            _find_chunk_roots, _rechunk_batches(batches, edges_per_chunk)
        ),
        f"node {node_type}, root {node_type}, rank long",
    )
    return candidates.groupBy("node").agg(min_by("root", "rank").alias("root"))


def _rechunk_batches(
    batches: Iterator[pd.DataFrame], chunk_size: int
) -> Iterator[pd.DataFrame]:
    """Regroup batches into chunks of fewer than ``2 * chunk_size`` rows."""
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            buffer.append(batch[start : start + chunk_size])
            if sum(map(len, buffer)) >= chunk_size:
                yield pd.concat(buffer)
                buffer = []
    if buffer:
        yield pd.concat(buffer)


@runs_in_tasks
def _find_chunk_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the lowest-ranked node in its connected component within this chunk."""
    endpoints = pd.concat([edges["src"], edges["dst"]], ignore_index=True)
    ranks = pd.concat([edges["src_rank"], edges["dst_rank"]], ignore_index=True)
    nodes = (
        pd.DataFrame({"root": endpoints, "rank": ranks})
        .drop_duplicates()
        .sort_values("rank")
    )
    index_pairs = pd.Index(nodes["root"]).get_indexer(endpoints).reshape(2, -1)

    root_indices = union_sets(np.arange(len(nodes)), index_pairs)
    return nodes.iloc[root_indices].assign(node=nodes["root"].to_numpy())


def union_sets(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the sets of the two indices in each column of ``pairs`` (vectorised union-find).

    Both ``roots`` and the result map each index to the smallest index in its set.
    """
    roots = roots.copy()
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
