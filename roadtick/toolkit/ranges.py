"""Single-pass aggregation over many overlapping time periods, using only equi-joins.

Spark runs a range join on ``time BETWEEN start AND end`` as a nested loop join, which duplicates
each row for every period that contains it. This module instead divides time into a hierarchy of
aligned tiles, so that a period of any length is covered exactly by at most a few hundred of them.
Rows are pre-aggregated per required tile before they are joined to the periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    call_function,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    unix_micros,
)

from roadtick.functions.clock import MICROS_PER_SECOND, in_span, time_span, window_index
from roadtick.toolkit.joins import broadcast_if_small
from roadtick.workspace import materialise

# Each tile has 64 children on the level below, and seven levels cover all four-digit years.
_BITS_PER_LEVEL = 6
_FAN_OUT = 2**_BITS_PER_LEVEL
_LEVELS = 7

_BOUNDS = ("start_time", "end_time")


class PeriodTileIndex:
    """A materialised mapping of periods to tiles, reusable for aggregating several tables.

    A period runs from ``start_time`` to ``end_time``, both inclusive and in whole seconds. The
    remaining columns form its key.
    """

    def __init__(self, periods: DataFrame):
        self._period_id = [name for name in periods.columns if name not in _BOUNDS]
        self._tiles = materialise(_decompose_into_tiles(periods), "period-tiles")

    def aggregate(
        self,
        df: DataFrame,
        by: Sequence[str],
        aggregates: Sequence[Column],
        merges: Sequence[Column],
        only: Column | bool = True,
    ) -> DataFrame:
        """Aggregate the rows whose ``time`` falls in each period, grouped by the ``by`` columns.

        ``aggregates`` compute partial results per tile, and ``merges`` combine them. ``only``
        filters the periods, and the scan is limited to their time range. Empty periods are omitted.
        """
        tiles = self._tiles.filter(lit(only))
        tile_stats = tiles.agg(count("*"), collect_set("_level"), *time_span(*_BOUNDS))
        tile_count, levels, *time_range = tile_stats.first()
        tiles = broadcast_if_small(tiles.select(*self._period_id, "_tile"), tile_count)
        partials = (
            df.filter(in_span("time", *time_range))
            .withColumn("_slot", _leaf_tile_number("time"))
            .withColumn("_level", explode(lit(levels).cast("array<int>")))
            .withColumn(
                "_tile", _tile_id(_ancestor_tile_number(col("_slot"), col("_level")))
            )
            .join(tiles.select("_tile"), "_tile", "left_semi")
            .groupBy("_tile", *by)
            .agg(*aggregates)
        )
        return partials.join(tiles, "_tile").groupBy(*self._period_id, *by).agg(*merges)


def _decompose_into_tiles(periods: DataFrame) -> DataFrame:
    """Return the tiles fully contained in each period whose parent tile is not."""
    start = _leaf_tile_number("start_time")
    stop = _leaf_tile_number("end_time") + 1
    level = col("_level")
    tile_number = col("_number")

    def tile_bounds(at_level: Column) -> tuple[Column, Column]:
        return (
            -_ancestor_tile_number(-col("_start"), at_level),
            _ancestor_tile_number(col("_stop"), at_level) - 1,
        )

    first, last = tile_bounds(level)
    boundary_tiles = array_union(
        sequence(first, first + _FAN_OUT - 1), sequence(last - _FAN_OUT + 1, last)
    )
    return (
        periods.withColumns({"_start": start, "_stop": stop})
        .withColumn("_level", explode(lit(list(range(_LEVELS)))))
        .withColumn("_number", explode(boundary_tiles))
        .filter(tile_number.between(first, last))
        .filter(
            ~_ancestor_tile_number(tile_number, lit(1)).between(*tile_bounds(level + 1))
        )
        .select(*periods.columns, "_level", _tile_id(tile_number).alias("_tile"))
    )


def _leaf_tile_number(time: str) -> Column:
    """Map a timestamp to its leaf tile: one per exact second and one per interval in between."""
    return 2 * window_index(time, 1) + (
        unix_micros(time) % MICROS_PER_SECOND != 0
    ).cast("long")


def _ancestor_tile_number(tile_number: Column, levels_up: Column) -> Column:
    return call_function("shiftright", tile_number, levels_up * _BITS_PER_LEVEL)


def _tile_id(tile_number: Column) -> Column:
    return tile_number * _LEVELS + col("_level")
