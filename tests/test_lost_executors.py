"""Tests that multi-step jobs can recompute any data lost when executors fail."""

import pytest
from pyspark.sql import DataFrameWriter

from roadtick.plans import ingest, ingest_sql, live, live_sql, network, network_sql
from tests.comparing import assert_matches_sql


def simulate_executor_loss(spark) -> None:
    """Remove all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def simulate_executor_loss_after_writes(spark, monkeypatch) -> None:
    """Simulate executor loss after every Parquet write for the rest of the test."""
    original_write = DataFrameWriter.parquet

    def write_and_simulate_loss(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_simulate_loss)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (network.congestion_clusters, network_sql.CONGESTION_CLUSTERS),
        (network.trip_detours, network_sql.TRIP_DETOURS),
        (ingest.quarantine_bad_messages, ingest_sql.QUARANTINE_BAD_MESSAGES),
        (live.running_link_stats, live_sql.RUNNING_LINK_STATS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_jobs_recover_from_executor_loss_after_every_write(
    spark, awkward_dir, monkeypatch, job, sql
):
    simulate_executor_loss_after_writes(spark, monkeypatch)
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql)
