"""Predicates and aggregates for sensor readings, which may be null, NaN, infinite or negative."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, nanvl, when

# A vehicle below this speed, in metres per second, is considered stationary.
STATIONARY_SPEED_THRESHOLD = 1.0

# A road below this fraction of its free-flow speed is considered congested.
CONGESTED_RATIO = 0.5


def is_finite(column: str) -> Column:
    """Check whether the value is finite. Spark orders NaN above infinity, so NaN is excluded."""
    return (col(column) > -math.inf) & (col(column) < math.inf)


def is_valid_reading(column: str) -> Column:
    """Check whether the value is finite and non-negative; producers use -1 for "not applicable"."""
    return (col(column) >= 0) & (col(column) < math.inf)


def is_positive(column: str) -> Column:
    """Check whether the value is finite and greater than zero."""
    return (col(column) > 0) & (col(column) < math.inf)


def is_stationary(speed_col: str = "speed") -> Column:
    """Check whether the speed is below the stationary threshold."""
    return col(speed_col) < STATIONARY_SPEED_THRESHOLD


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    condition = lit(True)
    for column in columns:
        condition &= col(column).isNotNull()
    return condition


def null_if_invalid(column: str) -> Column:
    """Replace invalid readings with null."""
    return when(is_valid_reading(column), col(column))


def nan_to_null(value: Column | str) -> Column:
    """Convert to double and replace NaN with null, since ``max`` ranks NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def fraction_where(condition: Column) -> Column:
    """Compute the fraction of rows that match ``condition``, ignoring rows where it is null."""
    return avg(condition.cast("int"))


def weighted_mean_speed(condition: Column | bool = True) -> Column:
    """Aggregate link statistics into a mean speed weighted by vehicle count."""
    vehicle_count = when(lit(condition), col("vcount"))
    return F.sum(vehicle_count * col("vspeed")) / F.sum(vehicle_count)
