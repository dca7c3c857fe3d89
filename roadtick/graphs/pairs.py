"""Shortest paths between many node pairs, sharing searches across pairs where possible.

Each pair is searched from the endpoint shared by more pairs, so a common destination needs only one
search. These searches stop at hubs to avoid fanning out over the whole network; one search then
runs from each hub for all the pairs that reached it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, least, lit, reverse, struct, when

from roadtick.graphs.blocks import partition_edges
from roadtick.graphs.paths import (
    BACKWARD,
    FORWARD,
    union_reversed_graph,
    tag_node,
    search,
)
from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.ranking import with_global_row_number
from roadtick.workspace import materialise

# Every task gets its own copy of a block, so small blocks perform better for many short searches.
EDGES_PER_SMALL_BLOCK = 10_000

# Out-degree above which a node is a hub; ordinary junctions have only a few outgoing edges.
HUB_DEGREE = 16

_ENDPOINT_COLUMNS = ["source", "target"]


def find_pair_shortest_paths(
    edges: DataFrame,
    pairs: DataFrame,
    edges_per_block: int = EDGES_PER_SMALL_BLOCK,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Find the shortest ``distance`` and ``route`` for distinct (``source``, ``target``) pairs.

    Each pair has a distance ``bound``, which may be infinite, and is returned only if it has a path
    no longer than that. The route lists the ``edge`` names in travel order, and is empty if there
    are none.
    """
    edges = union_reversed_graph(edges)
    hubs = (
        edges.groupBy(col("src").alias("node"))
        .count()
        .filter(col("count") > hub_degree)
    )
    hubs = materialise(hubs.select("node"), "hubs")
    landmarks = hubs.select(col("node").alias("dst"), lit(True).alias("is_landmark"))
    edges = join_lookup(edges, landmarks, "dst", "left").fillna({"is_landmark": False})
    blocks = partition_edges(edges, edges_per_block)

    queries = materialise(_assign_search_endpoints(pairs), "pairs")
    local_paths = _search_targets(
        join_lookup(blocks, hubs.toDF("src"), "src", "left_anti"), queries
    )
    queries = materialise(
        join_lookup(queries, local_paths, ["start", "node"], "left"), "pairs"
    )
    candidates = queries.select(
        *_ENDPOINT_COLUMNS, "node", "bound", "distance", "route"
    )

    paths_to_hubs = join_lookup(local_paths, hubs, "node", "left_semi").toDF(
        "start", "hub", "so_far", "driven"
    )
    hub_queries = join_lookup(queries, paths_to_hubs, "start").select(
        *_ENDPOINT_COLUMNS,
        col("hub").alias("start"),
        "node",
        (least("bound", "distance") - col("so_far")).alias("bound"),
        "so_far",
        "driven",
    )
    hub_queries = materialise(hub_queries.filter("bound >= 0"), "pairs")
    if not hub_queries.isEmpty():
        paths_from_hubs = join_lookup(
            hub_queries, _search_targets(blocks, hub_queries), ["start", "node"]
        )
        totals = (col("so_far") + col(name) for name in ("bound", "distance"))
        candidates = candidates.union(
            paths_from_hubs.select(
                *_ENDPOINT_COLUMNS, "node", *totals, concat("driven", "route")
            )
        )

    route = when(col("node").startswith(BACKWARD), reverse("route")).otherwise(
        col("route")
    )
    shortest = F.min(struct("distance", route.alias("route"))).alias("best")
    return (
        candidates.filter("distance <= bound")
        .groupBy(*_ENDPOINT_COLUMNS)
        .agg(shortest)
        .select(*_ENDPOINT_COLUMNS, "best.*")
    )


def _assign_search_endpoints(pairs: DataFrame) -> DataFrame:
    """Choose each pair's search direction and add its tagged ``start`` and target ``node``."""
    with_counts = pairs
    for endpoint in _ENDPOINT_COLUMNS:
        with_counts = join_lookup(
            with_counts,
            pairs.groupBy(endpoint).agg(count("*").alias(f"{endpoint}s")),
            endpoint,
        )
    forward, backward = (
        struct(
            tag_node(lit(tag), start).alias("start"),
            tag_node(lit(tag), node).alias("node"),
        )
        for tag, start, node in (
            (FORWARD, *_ENDPOINT_COLUMNS),
            (BACKWARD, *reversed(_ENDPOINT_COLUMNS)),
        )
    )
    endpoints = when(col("targets") > col("sources"), backward).otherwise(forward)
    return with_counts.withColumn("way", endpoints).select(
        *_ENDPOINT_COLUMNS, "bound", "way.*"
    )


def _search_targets(blocks: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``start``, ``node``, ``distance`` and ``route`` for target nodes.

    The result also includes some intermediate nodes.
    """
    # Numbering by node ID tends to co-locate neighbours, which need the same blocks, in one task.
    starts = with_global_row_number(queries.select("start").distinct(), "start").toDF(
        "start", "search"
    )
    targets = queries.groupBy("start", "node").agg(F.max("bound").alias("bound"))
    targets = materialise(join_lookup(targets, starts, "start"), "goals")
    seeds = starts.select(
        "search", col("start").alias("node"), lit(0).alias("distance")
    )
    labels = search(blocks, seeds, targets).withColumnRenamed("seed", "start")
    return materialise(
        labels.select("start", "node", "distance", "route"), "path-labels"
    )
