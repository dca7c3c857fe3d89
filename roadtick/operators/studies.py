"""Before-and-after studies of how road changes affect link speeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    least,
    sqrt,
    try_divide,
    var_samp,
    when,
)

from roadtick.functions.clock import Period
from roadtick.operators.fixes import select_fixes

_MIN_VEHICLES = 10
_Z_SCORE_THRESHOLD = 3

# Prevents rounding error from appearing significant when all speeds on a link are equal.
_MIN_CHANGE = 1e-6


def compare_period_speeds(
    history: DataFrame, before: Period, after: Period
) -> DataFrame:
    """Compute each link's vehicle count and mean speed in both periods and classify the change.

    A vehicle's fixes are not independent, so they are averaged to one sample per link and period.
    ``verdict`` is ``too_few`` if either sample is too small, ``slower`` or ``faster`` if the change
    exceeds three standard errors, and ``unclear`` otherwise.
    """
    periods = {"before": before, "after": after}
    per_vehicle = (
        select_fixes(history.filter(before.contains() | after.contains()))
        .groupBy("link", "name")
        .agg(
            *(
                avg(when(period.contains(), col("speed"))).alias(name)
                for name, period in periods.items()
            )
        )
    )
    change_variance = sum(try_divide(var_samp(name), count(name)) for name in periods)
    per_link = per_vehicle.groupBy("link").agg(
        *(count(name).alias(f"vehicles_{name}") for name in periods),
        *(avg(name).alias(f"speed_{name}") for name in periods),
        sqrt(change_variance).alias("standard_error"),
    )

    speed_change = col("speed_after") - col("speed_before")
    margin = _Z_SCORE_THRESHOLD * col("standard_error") + _MIN_CHANGE
    verdict = (
        when(least("vehicles_before", "vehicles_after") < _MIN_VEHICLES, "too_few")
        .when(speed_change < -margin, "slower")
        .when(speed_change > margin, "faster")
        .otherwise("unclear")
    )
    return per_link.withColumn("verdict", verdict)
