"""Graph partitioning into blocks of neighbouring edges, and block-centric supersteps.

Road networks have a diameter of thousands of links, so algorithms that advance one hop per Spark
job are far too slow. With blocks, each task traverses its edges locally and Spark only shuffles
cross-block messages (Tian et al., "From 'Think Like a Vertex' to 'Think Like a Graph'", 2013).
"""

import itertools
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    sequence,
    when,
)

from roadtick.graphs.components import (
    contract_edges,
    find_local_roots,
    replace_with_roots,
)
from roadtick.toolkit.joins import join_lookup
from roadtick.toolkit.ranking import with_global_row_number
from roadtick.toolkit.tasks import repartition_and_group
from roadtick.workspace import (
    ScratchTables,
    materialise,
    new_folder_path,
    materialise_to_parquet,
)

# Pure Python traverses this many edges in about the time Spark takes to launch a superstep.
EDGES_PER_BLOCK = 100_000
MIN_BLOCKS = 4

# Contraction stops once there are at most this many edges between neighbourhoods per block.
_BOUNDARIES_PER_BLOCK = 4


def partition_edges(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Add each edge's ``block`` and the range of blocks with outgoing edges from its ``dst``.

    That range, ``first_exit`` to ``last_exit``, is null for a sink node and spans several blocks
    for a hub. Nodes are contracted into successively larger neighbourhoods, then the edges are
    sorted by neighbourhood and split, at neighbourhood boundaries where possible. Each block has
    fewer than ``3 * edges_per_block`` edges, and even a small graph is split into several blocks.
    """
    with ScratchTables(edges.sparkSession) as scratch:
        edges = scratch.materialise(edges, "edges")
        num_edges = edges.count()
        block_size = max(min(edges_per_block, num_edges // MIN_BLOCKS), 1)

        labelled, levels = edges, ["src"]
        for roots in _iter_contraction_levels(
            edges, max(num_edges // block_size, 1), block_size, scratch
        ):
            level = f"_level_{len(levels)}"
            labelled = replace_with_roots(
                labelled.withColumn(level, col(levels[0])), level, roots
            )
            levels.insert(0, level)
        numbered = with_global_row_number(labelled, *levels, "dst")

    is_small = count("*") <= 2 * block_size
    starts = numbered.groupBy(levels[0]).agg(
        when(is_small, F.min("place")).alias("_start")
    )
    block_id = floor((coalesce("_start", "place") - 1) / block_size).alias("block")
    partitioned = join_lookup(numbered, starts, levels[0]).select(
        *edges.columns, block_id
    )
    exit_ranges = get_exit_block_ranges(partitioned).withColumnRenamed("node", "dst")
    return materialise(join_lookup(partitioned, exit_ranges, "dst", "left"), "blocks")


def _iter_contraction_levels(
    edges: DataFrame, num_blocks: int, block_size: int, scratch: ScratchTables
) -> Iterator[DataFrame]:
    """Yield a mapping per contraction level from each previous-level ``node`` to its ``root``.

    Edges are range-partitioned by node ID, so one level is enough if neighbours have similar IDs.
    """
    cut_edges = edges.select("src", "dst")
    for salt in itertools.count():
        roots = find_local_roots(
            cut_edges.repartitionByRange(num_blocks, "src", "dst"), salt, 2 * block_size
        )
        roots = scratch.materialise(roots, "neighbourhoods")
        yield roots
        endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias(
            "dst"
        )
        cut_edges = contract_edges(cut_edges, roots).select(*endpoints).distinct()
        cut_edges = scratch.materialise(cut_edges, "borders")
        if cut_edges.count() <= _BOUNDARIES_PER_BLOCK * num_blocks:
            return


def get_exit_block_ranges(blocks: DataFrame) -> DataFrame:
    """Return the ``first_exit`` and ``last_exit`` block of each ``node`` with outgoing edges."""
    by_node = blocks.groupBy(col("src").alias("node"))
    return by_node.agg(
        F.min("block").alias("first_exit"), F.max("block").alias("last_exit")
    )


def explode_exit_blocks() -> Column:
    """Generate one row per block from ``first_exit`` to ``last_exit``."""
    return explode(sequence("first_exit", "last_exit"))


def get_distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a ``node`` column."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


class Supersteps:
    """Superstep runner for ``blocks``. Each step writes only its own results, using ``schema``."""

    def __init__(self, blocks: DataFrame, schema: str):
        self._blocks = blocks
        self._schema = schema
        self._folder = new_folder_path(blocks.sparkSession, "steps")
        self.count = 0

    def run(
        self,
        rows: DataFrame,
        func: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    ) -> DataFrame:
        """Cogroup ``rows`` with their block's edges by ``block`` and ``shard``, and apply ``func``.

        Blocks with no matching rows are not shuffled.
        """
        keys = ["block", "shard"]
        edges = join_lookup(self._blocks, rows.select(*keys).distinct(), "block")
        # Both sides derive from ``rows``, so re-alias the columns to avoid ambiguous references.
        edges = edges.select(*(col(name).alias(name) for name in edges.columns))
        cogrouped = repartition_and_group(rows, *keys).cogroup(
            repartition_and_group(edges, *keys)
        )
        results = cogrouped.applyInPandas(func, self._schema)
        self.count += 1
        return materialise_to_parquet(results, f"{self._folder}/step={self.count}")

    def results(self) -> DataFrame:
        """Read the results of all completed supersteps, with a 1-based ``step`` column."""
        reader = self._blocks.sparkSession.read.schema(f"{self._schema}, step int")
        return reader.parquet(self._folder)
