"""Shortest-path searches over edges with string node IDs and a non-negative ``weight``.

Each task runs Dijkstra's algorithm on one block, starting from that block's candidate labels.
Labels improved at the block boundary become candidates for adjacent blocks in the next superstep.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    floor,
    get,
    inline,
    least,
    lit,
    struct,
)

from roadtick.graphs.blocks import (
    EDGES_PER_BLOCK,
    Supersteps,
    explode_exit_blocks,
    get_exit_block_ranges,
    partition_edges,
)
from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.tasks import runs_in_tasks
from roadtick.workspace import ScratchTables

SEARCHES_PER_TASK = 512

_LABEL_FIELDS = {
    "search": "long",
    "node": "string",
    "distance": "double",
    "seed": "string",
    "route": "array<string>",
    "first_exit": "long",
    "last_exit": "long",
    "block": "long",
}

# Node ID prefixes for the forward and reversed graphs in ``union_reversed_graph``.
FORWARD, BACKWARD = ">", "<"


def search(
    blocks: DataFrame, seeds: DataFrame, goals: DataFrame | None = None
) -> DataFrame:
    """Run a batch of searches from ``seeds`` with columns ``search``, ``node`` and ``distance``.

    Each result row has a ``search``, a ``node``, its shortest ``distance``, the source ``seed``
    (the smallest on ties) and a ``route`` of ``edge`` names. Without ``goals``, every reachable
    node is returned, and its route contains only the last edge.

    ``goals`` has columns ``search``, ``node`` and ``bound``, the maximum distance of interest. When
    given, a search stops once its goals are settled, and keeps labels, with full routes, only for
    goals and block boundary nodes. It also reports nodes whose incoming edges have ``is_landmark``
    set, if it reaches them before stopping.
    """
    supersteps = Supersteps(
        blocks, ", ".join(f"{name} {dtype}" for name, dtype in _LABEL_FIELDS.items())
    )
    search_fn = partial(_search_block, keep_all=goals is None)
    initial_labels = seeds.select(
        col("search").cast("long"),
        "node",
        col("distance").cast("double"),
        col("node").alias("seed"),
        array().cast("array<string>").alias("route"),
    )
    candidates = join_lookup(
        initial_labels, get_exit_block_ranges(blocks), "node"
    ).withColumn("block", explode_exit_blocks())
    with ScratchTables(blocks.sparkSession) as scratch:
        goal_dfs = (
            []
            if goals is None
            else [scratch.materialise(_assign_goals_to_blocks(goals, blocks), "goals")]
        )
        labels, context_dfs = initial_labels, goal_dfs
        while not (
            candidates := _prune_candidates(candidates, goals, labels, scratch)
        ).isEmpty():
            improved = supersteps.run(
                _build_task_input(candidates, context_dfs), search_fn
            )
            candidates = improved.withColumnRenamed("block", "origin").withColumn(
                "block", explode_exit_blocks()
            )
            candidates = candidates.where("block != origin").drop("origin")

            accumulated = supersteps.results()
            labels = accumulated.select(*initial_labels.columns).union(initial_labels)
            context_dfs = [
                *goal_dfs,
                accumulated.drop("route", "step").withColumn("role", lit("known")),
            ]

    best = F.min(struct("distance", "seed", "route")).alias("best")
    return labels.groupBy("search", "node").agg(best).select("search", "node", "best.*")


def distances_from(
    edges: DataFrame, node: str, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` reachable from a source, with its ``distance`` and last edge ``via``."""
    seed = edges.sparkSession.sql(
        "VALUES (0, :node, 0) AS seeds(search, node, distance)", args={"node": node}
    )
    reachable = search(
        partition_edges(select_search_columns(edges), edges_per_block), seed
    )
    return reachable.select("node", "distance", get("route", 0).alias("via"))


def select_search_columns(edges: DataFrame) -> DataFrame:
    """Select the columns a search requires; ``edge`` is null if the edges are unnamed."""
    edge_name = col("edge") if "edge" in edges.columns else lit(None).cast("string")
    return edges.select("src", "dst", "weight", edge_name.alias("edge"))


def union_reversed_graph(edges: DataFrame) -> DataFrame:
    """Union the graph with its reverse to search both in one run. Nodes are tagged by direction."""
    tagged_edges = [
        struct(
            tag_node(lit(prefix), src).alias("src"),
            tag_node(lit(prefix), dst).alias("dst"),
        )
        for prefix, src, dst in ((FORWARD, "src", "dst"), (BACKWARD, "dst", "src"))
    ]
    return select_search_columns(edges).select(
        inline(array(*tagged_edges)), "weight", "edge"
    )


def tag_node(prefix: Column, node: Column | str) -> Column:
    """Prefix a node ID with its direction, as in ``union_reversed_graph``."""
    return concat(prefix, node)


def _assign_goals_to_blocks(goals: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each goal to every ``block`` that contains one of its incoming edges."""
    node_blocks = blocks.select(col("dst").alias("node"), "block").distinct()
    goal_blocks = join_lookup(goals.select("search", "node"), node_blocks, "node")
    return goal_blocks.withColumn("role", lit("goal"))


def _build_task_input(candidates: DataFrame, context_dfs: list[DataFrame]) -> DataFrame:
    """Union candidates with the context rows for the same search and block, and assign shards."""
    rows = candidates.withColumn("role", lit("offer"))
    for context_df in context_dfs:
        matched = context_df.join(candidates, ["search", "block"], "left_semi")
        rows = rows.unionByName(matched, allowMissingColumns=True)
    return rows.withColumn("shard", floor(col("search") / SEARCHES_PER_TASK))


def _prune_candidates(
    candidates: DataFrame,
    goals: DataFrame | None,
    labels: DataFrame,
    scratch: ScratchTables,
) -> DataFrame:
    """Add each search's distance ``limit`` and ``goals`` count; drop candidates over the limit."""
    if goals is None:
        return candidates.withColumns({"limit": lit(math.inf), "goals": lit(-1)})
    goal_keys = ["search", "node"]
    goal_distances = goals.join(
        labels.select(*goal_keys, "distance"), goal_keys, "left"
    )
    limits = (
        goal_distances.groupBy(*goal_keys)
        .agg(F.min(least("bound", "distance")).alias("bound"))
        .groupBy("search")
        .agg(F.max("bound").alias("limit"), count("*").alias("goals"))
    )
    within_limit = join_lookup(candidates, limits, "search").where("distance <= limit")
    return scratch.materialise(within_limit, "offers")


@runs_in_tasks
def _search_block(
    rows: pd.DataFrame, edges: pd.DataFrame, *, keep_all: bool
) -> pd.DataFrame:
    """Search one block from the candidates in ``rows`` and return the improved labels."""
    block = edges["block"].iloc[0]
    adjacency = defaultdict(list)
    rows_by_search = defaultdict(list)
    for edge in edges.itertuples():
        adjacency[edge.src].append(edge)
    for row in rows.itertuples():
        rows_by_search[row.search].append(row)

    is_boundary = (edges["first_exit"] < block) | (edges["last_exit"] > block)
    output_nodes = set(
        edges["dst"][keep_all | is_boundary | edges.get("is_landmark", False)]
    )
    labels = [
        (search_id, *label, block)
        for search_id, search_rows in rows_by_search.items()
        for label in _dijkstra(
            search_rows, adjacency, output_nodes, whole_routes=not keep_all
        )
    ]
    return pd.DataFrame(labels, columns=list(_LABEL_FIELDS))


def _dijkstra(
    rows: list,
    adjacency: Mapping[str, list],
    output_nodes: set[str],
    whole_routes: bool,
) -> Iterator[tuple]:
    """Yield one search's accepted candidates and improved labels for goals and ``output_nodes``."""
    known_labels = sorted(
        (row.distance, row.seed, row.node) for row in rows if row.role == "known"
    )
    best = {node: (distance, seed) for distance, seed, node in reversed(known_labels)}
    goals = {row.node for row in rows if row.role == "goal"}
    candidates = [row for row in rows if row.role == "offer"]
    limit = candidates[0].limit
    remaining_goals = candidates[0].goals

    # Each heap entry ends with a tie-breaker and the candidate or edge that reached the node.
    queue = sorted(
        (row.distance, row.seed, row.node, -1 - row.Index, row) for row in candidates
    )
    predecessors = {}
    while queue and remaining_goals:
        distance, seed, node, index, predecessor = heapq.heappop(queue)
        if node in best and (distance, seed) >= best[node]:
            continue
        best[node], predecessors[node] = (distance, seed), predecessor
        remaining_goals -= node in goals
        if index < 0:
            yield node, distance, seed, list(predecessor.route), None, None
        elif node in goals or node in output_nodes:
            route = (
                _reconstruct_route(node, predecessors)
                if whole_routes
                else [predecessor.edge]
            )
            yield node, distance, seed, route, predecessor.first_exit, predecessor.last_exit
        for edge in adjacency.get(node, ()):
            if edge.dst not in predecessors and distance + edge.weight <= limit:
                heapq.heappush(
                    queue, (distance + edge.weight, seed, edge.dst, edge.Index, edge)
                )


def _reconstruct_route(node: str, predecessors: Mapping[str, tuple]) -> list[str]:
    edge_names = []
    while hasattr(predecessor := predecessors[node], "src"):
        if predecessor.edge is None:
            return []
        edge_names.append(predecessor.edge)
        node = predecessor.src
    return [*predecessor.route, *reversed(edge_names)]
