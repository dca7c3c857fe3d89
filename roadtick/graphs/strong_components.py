"""Strongly connected components (SCCs) of a directed graph with string node IDs.

Cycles within a single edge block are first contracted to single nodes, which greatly reduces a road
network. Colouring then resolves the components that span blocks: nodes in one SCC have the same
ancestors and descendants, so an edge between nodes that differ in either can be removed.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, substr, when

from roadtick.graphs.blocks import EDGES_PER_BLOCK, get_distinct_nodes, partition_edges
from roadtick.graphs.components import (
    connected_components,
    contract_edges,
    replace_with_roots,
)
from roadtick.graphs.paths import FORWARD, union_reversed_graph, search
from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.tasks import repartition_and_group, runs_in_tasks
from roadtick.workspace import ScratchTables, materialise


def strong_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` with the ``root`` that identifies its strongly connected component."""
    remaining = partition_edges(edges.select("src", "dst"), edges_per_block)
    assignments = get_distinct_nodes(remaining).withColumn("root", col("node"))
    by_block = repartition_and_group(remaining, "block")
    roots = connected_components(
        by_block.applyInPandas(_find_block_sccs, "src string, dst string")
    )

    with ScratchTables(edges.sparkSession) as scratch:
        for salt in count():
            assignments = replace_with_roots(assignments, "root", roots)
            remaining = scratch.materialise(
                contract_edges(remaining, roots), "open-edges"
            )
            remaining = scratch.materialise(
                _trim_dangling_edges(remaining), "open-edges"
            )
            if remaining.isEmpty():
                return materialise(assignments, "strong-components")

            colours = scratch.materialise(
                _compute_colours(remaining, salt, edges_per_block), "colours"
            )
            roots = colours.where("upstream = downstream").select("node", "upstream")
            roots, remaining = roots.toDF("node", "root"), _filter_same_colour_edges(
                remaining, colours
            )


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Keep edges that have both a predecessor and a successor, as every edge on a cycle does."""
    with_predecessor = join_lookup(
        edges, edges.select("dst").distinct().toDF("src"), "src", "left_semi"
    )
    return join_lookup(
        with_predecessor, edges.select("src").distinct().toDF("dst"), "dst", "left_semi"
    )


def _compute_colours(edges: DataFrame, salt: int, edges_per_block: int) -> DataFrame:
    """Colour each ``node`` by its ``upstream`` and ``downstream`` nodes of lowest random rank."""
    blocks = partition_edges(
        union_reversed_graph(edges.withColumn("weight", lit(0.0))), edges_per_block
    )
    node, seed = (substr(col(name), lit(2)) for name in ("node", "seed"))
    seed_columns = {"search": lit(0), "distance": F.hash(node, lit(salt))}
    is_forward = col("node").startswith(FORWARD)
    return (
        search(blocks, get_distinct_nodes(blocks).withColumns(seed_columns))
        .groupBy(node.alias("node"))
        .agg(
            F.max(when(is_forward, seed)).alias("upstream"),
            F.max(when(~is_forward, seed)).alias("downstream"),
        )
    )


def _filter_same_colour_edges(edges: DataFrame, colours: DataFrame) -> DataFrame:
    """Keep edges whose endpoints have the same colour, since only those can lie on a cycle."""
    colour = struct("upstream", "downstream")
    for endpoint in ("src", "dst"):
        lookup = colours.select(
            col("node").alias(endpoint), colour.alias(f"{endpoint}_colour")
        )
        edges = join_lookup(edges, lookup, endpoint)
    return edges.where(col("src_colour") == col("dst_colour")).select("src", "dst")


@runs_in_tasks
def _find_block_sccs(edges: pd.DataFrame) -> pd.DataFrame:
    """Run Kosaraju's algorithm on one block and pair each non-root node with its SCC root."""
    forward = defaultdict(list)
    backward = defaultdict(list)
    for src, dst in zip(edges["src"], edges["dst"]):
        forward[src].append(dst)
        backward[dst].append(src)

    visited, pairs = set(), []
    for root in reversed(_dfs_postorder(forward, forward, set())):
        pairs += [
            (node, root) for node in _dfs_postorder(backward, [root], visited)[:-1]
        ]
    return pd.DataFrame(pairs, columns=["src", "dst"])


def _dfs_postorder(
    graph: Mapping[str, list[str]], start_nodes: Iterable[str], visited: set
) -> list[str]:
    """Return unvisited reachable nodes in depth-first postorder, adding them to ``visited``."""
    postorder, stack = [], [(None, iter(start_nodes))]
    while stack:
        node = next((node for node in stack[-1][1] if node not in visited), None)
        if node is None:
            postorder.append(stack.pop()[0])
        else:
            visited.add(node)
            stack.append((node, iter(graph.get(node, ()))))
    return postorder[:-1]
