"""Convert trajectory observations to position events."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, isnan, when

from roadtick.functions.clock import event_time
from roadtick.schemas import EVENT, conform_to_schema
from roadtick.toolkit.joins import join_lookup

# Vehicles are sampled every five seconds, and a run lasts one hour.
TICK_SECONDS = 5
HORIZON_SECONDS = 3600

# Sentinel link value used until a vehicle enters the network.
WAITING = "waiting at origin node"

# Maps each event field to its source trajectory column.
_EVENT_COLUMNS = {
    "name": "name",
    "origin": "orig",
    "destination": "dest",
    "time": "time",
    "link": "link",
    "position": "x",
    "spacing": "s",
    "speed": "v",
}


@dataclass(frozen=True)
class TickGrid:
    """The seconds of a run at which events are sent: 0, ``step``, ... ``horizon`` (exclusive)."""

    step: int = TICK_SECONDS
    horizon: int = HORIZON_SECONDS

    def __post_init__(self):
        if self.step < 1:
            raise ValueError(f"The step must be at least one second, not {self.step}.")

    def spans(self, t: Column) -> Column:
        """Return whether ``t`` is in the range ``[0, horizon)``."""
        return (t >= 0) & (t < self.horizon)

    def contains(self, t: Column) -> Column:
        """Return whether ``t`` falls exactly on a tick."""
        return self.spans(t) & (t % self.step == 0)


def filter_to_ticks(trajectories: DataFrame, grid: TickGrid = TickGrid()) -> DataFrame:
    """Keep observations that fall exactly on a tick; others are dropped rather than rounded."""
    return trajectories.filter(grid.contains(col("t")))


def drop_waiting(
    trajectories: DataFrame, excluded: Sequence[str] = (WAITING,)
) -> DataFrame:
    """Drop observations whose link exactly matches an ``excluded`` value; null links are kept."""
    return trajectories.filter(col("link").isNull() | ~col("link").isin(*excluded))


def with_event_time(trajectories: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``time``: the run's ``started_at`` plus ``t``. Runs missing from ``runs`` are dropped."""
    joined = join_lookup(trajectories, runs.select("run_id", "started_at"), "run_id")
    return with_clock(joined, col("started_at")).drop("started_at")


def with_clock(trajectories: DataFrame, started_at: Column) -> DataFrame:
    """Add ``time``: ``started_at`` plus ``t`` truncated to whole seconds."""
    return trajectories.withColumn(
        "time", event_time(started_at, col("t").try_cast("int"))
    )


def to_position_events(timed_trajectories: DataFrame) -> DataFrame:
    """Select and rename the eight event fields, keeping the readings at full precision."""
    return timed_trajectories.select(
        *(col(column).alias(name) for name, column in _EVENT_COLUMNS.items())
    )


def sendable(trajectories: DataFrame, grid: TickGrid = TickGrid()) -> DataFrame:
    """Return the observations to replay: those on a tick, excluding waiting vehicles."""
    return drop_waiting(filter_to_ticks(trajectories, grid))


def replay_events(
    trajectories: DataFrame, runs: DataFrame, grid: TickGrid = TickGrid()
) -> DataFrame:
    """Return the events produced by replaying each run from its ``started_at``."""
    return to_position_events(with_event_time(sendable(trajectories, grid), runs))


def union_batches(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Conform the batches to the event schema and union them, keeping duplicates."""
    events = conform_to_schema(first, EVENT)
    for batch in others:
        events = events.unionByName(conform_to_schema(batch, EVENT))
    return events


def audit_replay(
    trajectories: DataFrame, runs: DataFrame, grid: TickGrid = TickGrid()
) -> DataFrame:
    """Count each run's sendable observations, and its dropped observations by reason."""
    t = col("t")
    statuses = ("no_time", "outside_horizon", "off_tick", "waiting", "sendable")
    status = (
        when(t.isNull() | isnan(t), "no_time")
        .when(~grid.spans(t), "outside_horizon")
        .when(~grid.contains(t), "off_tick")
        .when(col("link") == WAITING, "waiting")
        .otherwise("sendable")
    )
    classified = trajectories.select("run_id", status.alias("fate"))
    return (
        classified.unionByName(runs.select("run_id"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            bool_or(col("fate").isNull()).alias("replayed"),
            count("fate").alias("total_rows"),
            *(count_if(col("fate") == name).alias(name) for name in statuses),
        )
    )
