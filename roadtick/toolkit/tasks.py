"""Helpers for running Python code on Spark executors."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData


def runs_in_tasks(function: Callable) -> Callable:
    """Register ``function``'s module to be pickled by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition by ``keys`` with an explicit partition count, then group by them.

    Spark would otherwise coalesce small but compute-intensive groups into a few tasks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys).groupBy(*keys)
