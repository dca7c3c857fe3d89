"""Graph analytics on the road network."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from roadtick.functions.clock import MINUTE, add_seconds, seconds_between
from roadtick.functions.readings import (
    CONGESTED_RATIO,
    STATIONARY_SPEED_THRESHOLD,
    weighted_mean_speed,
)
from roadtick.graphs.components import connected_components, replace_with_roots
from roadtick.graphs.pagerank import pagerank
from roadtick.graphs.pairs import find_pair_shortest_paths
from roadtick.graphs.paths import distances_from
from roadtick.graphs.strong_components import strong_components
from roadtick.operators.fixes import with_adjacent_fixes
from roadtick.operators.moves import MAX_PLAUSIBLE_SPEED, link_changes
from roadtick.operators.roads import (
    minute_speeds,
    join_roads,
    select_valid_roads,
    select_valid_stats,
)
from roadtick.operators.trips import is_trip_start, is_visit_start
from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.sequences import (
    earliest,
    highest,
    lowest,
    aggregate_sessions,
    total,
    with_lag_lead,
)
from roadtick.workspace import materialise


def compute_shortest_travel_times(
    links: DataFrame, stats: DataFrame, target: str
) -> DataFrame:
    """Compute each node's minimum ``seconds`` to ``target`` and the ``next_link`` to take.

    Each road uses its observed mean speed, floored at ``STATIONARY_SPEED_THRESHOLD``, or its
    free-flow speed if it has no observations. Both columns are null if the target is unreachable.
    """
    clamped_speed = greatest(weighted_mean_speed(), lit(STATIONARY_SPEED_THRESHOLD))
    observed_speeds = (
        select_valid_stats(stats).groupBy("link").agg(clamped_speed.alias("speed"))
    )
    roads = select_valid_roads(links)
    reversed_edges = roads.join(observed_speeds, "link", "left").select(
        col("to_node").alias("src"),
        col("from_node").alias("dst"),
        (col("length_m") / coalesce("speed", "free_flow_speed")).alias("weight"),
        col("link").alias("edge"),
    )
    travel_times = distances_from(reversed_edges, target).toDF(
        "node", "seconds", "next_link"
    )
    nodes = roads.select(
        explode(array("from_node", "to_node")).alias("node")
    ).distinct()
    return nodes.join(travel_times, "node", "left")


def compute_trip_detours(fixes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the driven and shortest-path distances for each trip over connected roads."""
    enriched_fixes = join_roads(
        fixes, links, "from_node", "to_node", "length_m", how="left"
    )
    link_entries = with_adjacent_fixes(
        enriched_fixes, previous=["link", "to_node"]
    ).filter(is_visit_start())
    is_contiguous = is_trip_start() | col("previous_to_node").eqNullSafe(
        col("from_node")
    )
    routes = aggregate_sessions(
        link_entries,
        "name",
        is_trip_start(),
        connected=lowest(isnotnull("from_node") & is_contiguous),
        first=earliest(col("from_node")),
        last=highest(struct("time", "to_node")),
        driven_m=total(col("length_m")),
    )
    trips = materialise(
        routes.filter("connected").select(
            "name",
            "start_time",
            col("first.value").alias("from_node"),
            "last.to_node",
            "driven_m",
        ),
        "trips",
    )

    endpoint_cols = ["from_node", "to_node"]
    pairs = trips.groupBy(*endpoint_cols).agg(F.min("driven_m").alias("least_driven"))
    edges = (
        select_valid_roads(links)
        .select(*endpoint_cols, "length_m")
        .toDF("src", "dst", "weight")
    )
    paths = find_pair_shortest_paths(
        edges, pairs.toDF("source", "target", "bound")
    ).drop("route")
    shortest_distances = pairs.join(
        paths.toDF(*endpoint_cols, "distance"), endpoint_cols, "left"
    ).select(*endpoint_cols, least("least_driven", "distance").alias("shortest_m"))
    return join_lookup(trips, shortest_distances, endpoint_cols)


def reconstruct_route_gaps(
    fixes: DataFrame, links: DataFrame, max_gap_seconds: int = 120
) -> DataFrame:
    """Return each gap in a vehicle's route with the shortest path across it.

    A gap occurs between consecutive fixes on non-adjacent roads. ``missed_m`` and ``route`` are
    null if no path exists. ``plausible`` indicates whether a vehicle could have driven it in time.
    """
    enriched_fixes = join_roads(fixes, links, "from_node", "to_node", how="left")
    gaps = (
        with_lag_lead(
            enriched_fixes, "name", max_gap_seconds, previous=["link", "to_node"]
        )
        .filter("link != previous_link AND from_node != previous_to_node")
        .select(
            "name",
            col("previous_time").alias("start_time"),
            col("time").alias("end_time"),
            col("previous_link").alias("from_link"),
            col("link").alias("to_link"),
            col("previous_to_node").alias("source"),
            col("from_node").alias("target"),
        )
    )
    gaps = materialise(gaps, "holes")
    endpoint_cols = ["source", "target"]
    edges = select_valid_roads(links).select("from_node", "to_node", "length_m", "link")
    pairs = gaps.select(*endpoint_cols).distinct().withColumn("bound", lit(math.inf))
    paths = find_pair_shortest_paths(edges.toDF("src", "dst", "weight", "edge"), pairs)

    is_plausible = col("distance") <= MAX_PLAUSIBLE_SPEED * seconds_between(
        "start_time", "end_time"
    )
    return join_lookup(gaps, paths, endpoint_cols, "left").select(
        *gaps.drop(*endpoint_cols).columns,
        col("distance").alias("missed_m"),
        array_join("route", ">").alias("route"),
        is_plausible.eqNullSafe(True).alias("plausible"),
    )


def find_congestion_clusters(stats: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each congested (link, minute) cell to a cluster of connected cells, called a jam.

    Cells are adjacent if they are consecutive minutes on a road, or if one road leads into the
    other in the same minute. A cluster is identified by its earliest cell, then its smallest link.
    """
    cells = materialise(
        join_roads(
            minute_speeds(stats), links, "from_node", "to_node", "free_flow_speed"
        )
        .filter(col("mean_speed") < CONGESTED_RATIO * col("free_flow_speed"))
        .select("link", "minute_start", "from_node", "to_node")
        .withColumn("cell", monotonically_increasing_id()),
        "congested-cells",
    )
    cluster_members = replace_with_roots(
        cells.select("link", "minute_start", col("cell").alias("jam")),
        "jam",
        connected_components(_build_cell_adjacency_edges(cells)),
    )
    cluster_stats = (
        cluster_members.groupBy("jam", "link")
        .agg(F.min("minute_start").alias("jam_start"), count("*").alias("cells"))
        .groupBy("jam")
        .agg(
            F.min(struct("jam_start", col("link").alias("jam_link"))).alias("first"),
            F.sum("cells").alias("jam_cells"),
            count("*").alias("jam_links"),
        )
    )
    return join_lookup(cluster_members, cluster_stats, "jam").select(
        "link", "minute_start", "first.*", "jam_cells", "jam_links"
    )


def _build_cell_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Build edges that preserve cell connectivity without enumerating every adjacent pair.

    Cells share a boundary at a junction within a minute, or on a road between consecutive minutes.
    If a boundary has both incoming and outgoing cells, they are all connected, so each needs only
    one edge to a representative cell.
    """
    minute = col("minute_start")
    next_minute = add_seconds("minute_start", MINUTE)
    boundaries = [
        struct(
            lit(kind).alias("kind"),
            col(location_col).alias("place"),
            time.alias("time"),
            lit(is_incoming).alias("leads_in"),
        )
        for kind, location_col, time, is_incoming in (
            ("junction", "to_node", minute, True),
            ("junction", "from_node", minute, False),
            ("road", "link", next_minute, True),
            ("road", "link", minute, False),
        )
    ]
    boundary_keys = ["kind", "place", "time"]
    cell_boundaries = cells.select("cell", inline(array(*boundaries)))
    representatives = (
        cell_boundaries.groupBy(*boundary_keys)
        .agg(
            F.min("cell").alias("dst"),
            (F.min("leads_in") != F.max("leads_in")).alias("both"),
        )
        .filter("both")
    )
    edges = join_lookup(cell_boundaries, representatives, boundary_keys).select(
        col("cell").alias("src"), "dst"
    )
    return edges.filter(col("src") != col("dst"))


def compute_link_pagerank(fixes: DataFrame) -> DataFrame:
    """Compute each link's PageRank ``score`` in the graph of observed link transitions."""
    transition_counts = link_changes(fixes).groupBy("previous_link", "link").count()
    return pagerank(transition_counts.toDF("src", "dst", "weight")).toDF(
        "link", "score"
    )


def find_strongly_connected_components(links: DataFrame) -> DataFrame:
    """Return each node's strongly connected ``component`` (smallest node ID) and size ``nodes``."""
    node_roots = strong_components(
        links.select("from_node", "to_node").toDF("src", "dst")
    )
    components = node_roots.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("nodes")
    )
    return join_lookup(node_roots, components, "root").drop("root")
