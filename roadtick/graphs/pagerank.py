"""Weighted PageRank over edges with string node IDs and a positive ``weight``.

Every node starts with one unit of mass and propagates a damped fraction of all the mass it
receives. A node's total received mass is proportional to its PageRank, even with dangling nodes. If
no node's residual (unsent mass) exceeds ``e``, every total is within a relative error ``e`` of its
limit, which gives a convergence criterion with a guaranteed error bound. Mass propagates locally
within a block, so a superstep is needed only when it crosses a block boundary.

Residuals that cycle between blocks decay slowly. However, the criterion also holds for any affine
combination of the supersteps' totals, and with suitable weights these residuals cancel out
(reduced-rank extrapolation).
"""

import math
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit

from roadtick.graphs.blocks import (
    Supersteps,
    explode_exit_blocks,
    get_exit_block_ranges,
    get_distinct_nodes,
    partition_edges,
)
from roadtick.toolkit.ranking import with_share
from roadtick.toolkit.tasks import runs_in_tasks
from roadtick.workspace import materialise

# Per-block computation is vectorised, so blocks can be large.
EDGES_PER_BLOCK = 500_000

_CONVERGENCE_CHECK_INTERVAL = 4
_EXTRAPOLATION_STEPS = 12
_RIDGE_PENALTY = 1e-14


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Compute a ``score`` per ``node``. Scores sum to 1; ``tolerance`` is the relative error."""
    transitions = with_share(edges, "weight", ["src"], among=edges)
    transitions = transitions.select(
        "src", "dst", (damping * col("share")).alias("share")
    )
    blocks = partition_edges(transitions, edges_per_block)
    steps = Supersteps(
        blocks,
        "node string, received double, unsent double, first_exit long, last_exit long",
    )

    propagate = partial(_propagate_block_mass, negligible=tolerance**2)
    active_nodes = get_exit_block_ranges(blocks).withColumn("unsent", lit(1.0))
    max_residual = math.inf
    while max_residual > tolerance / 2:
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            messages = active_nodes.select(
                "node", "unsent", explode_exit_blocks().alias("block")
            )
            updates = steps.run(messages.withColumn("shard", lit(0)), propagate)
            active_nodes = updates.where("unsent > 0")
        weights, max_residual = _fit_extrapolation_weights(steps)

    # Totals are cumulative, so mass received in a step also gets the weights of all later steps.
    step_weight = get(lit(np.cumsum(weights[::-1])[::-1].tolist()), col("step") - 1)
    initial_mass = get_distinct_nodes(blocks).withColumn("received", lit(1.0))
    received = initial_mass.union(
        steps.results().select("node", col("received") * step_weight)
    )
    totals = materialise(
        received.groupBy("node").agg(F.sum("received").alias("mass")), "masses"
    )
    total_mass = totals.agg(F.sum("mass")).scalar()
    return totals.select("node", (col("mass") / total_mass).alias("score"))


def _fit_extrapolation_weights(steps: Supersteps) -> tuple[np.ndarray, float]:
    """Fit per-step weights that sum to 1 and minimise the combined residual.

    Return the weights and the maximum absolute residual of any node after extrapolation.
    """
    recent_steps = range(
        max(steps.count - _EXTRAPOLATION_STEPS, 0) + 1, steps.count + 1
    )
    cols = [f"after_{step}" for step in recent_steps]
    residuals = (
        steps.results()
        .where((col("step") >= recent_steps[0]) & (col("unsent") > 0))
        .groupBy("node")
        .agg(
            *(
                expr(f"sum(if(step = {n}, unsent, 0)) AS after_{n}")
                for n in recent_steps
            )
        )
    )
    dot_products = ", ".join(f"zeroifnull(sum({a} * {b}))" for a in cols for b in cols)
    gram = np.reshape(
        residuals.selectExpr(f"array({dot_products})").first()[0], (len(cols), -1)
    )

    weights = np.zeros(steps.count)
    norms = np.sqrt(gram.diagonal())
    if not norms[-1]:
        return np.append(weights[1:], 1), 0.0
    cosines = gram / np.outer(norms, norms) + _RIDGE_PENALTY * np.eye(len(cols))
    raw_weights = np.linalg.solve(cosines, norms[-1] / norms) * norms[-1] / norms
    weights[-len(cols) :] = raw_weights / raw_weights.sum()
    residual = sum(
        col(name) * weight for name, weight in zip(cols, weights[-len(cols) :].tolist())
    )
    return weights, residuals.agg(F.max(F.abs(residual))).first()[0]


@runs_in_tasks
def _propagate_block_mass(
    masses: pd.DataFrame, edges: pd.DataFrame, *, negligible: float
) -> pd.DataFrame:
    """Propagate mass within a block, continuing from nodes whose outgoing edges are all local."""
    nodes = pd.Index(dict.fromkeys([*edges["src"], *edges["dst"]]), name="node")
    src = nodes.get_indexer(edges["src"])
    dst = nodes.get_indexer(edges["dst"])
    edge_weights = edges["share"].to_numpy()
    exit_ranges = np.full((len(nodes), 2), np.nan)
    exit_ranges[dst] = edges[["first_exit", "last_exit"]]
    is_local = (exit_ranges == edges["block"].iloc[0]).all(axis=1)

    outgoing, received, residual = np.zeros((3, len(nodes)))
    np.add.at(outgoing, nodes.get_indexer(masses["node"]), masses["unsent"].to_numpy())
    while outgoing.any():
        incoming = np.bincount(dst, outgoing[src] * edge_weights, len(nodes))
        received += incoming
        residual += incoming
        outgoing = np.where(is_local & (residual > negligible), residual, 0.0)
        residual -= outgoing

    residual[np.isnan(exit_ranges[:, 0])] = 0
    results = pd.DataFrame(
        exit_ranges, nodes, ["first_exit", "last_exit"]
    ).reset_index()
    return results.assign(received=received, unsent=residual)[received > 0]
