"""Tests for Spark session configuration and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from roadtick.session import configure
from roadtick.sources.folders import ManagedFolders
from roadtick.workspace import ScratchTables, materialise, get_shared_folder


def mock_cluster_session(checkpoint_dir: str | None) -> SimpleNamespace:
    """Return a mock SparkSession on YARN with the given checkpoint directory."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        get_shared_folder(mock_cluster_session("hdfs:///shared/")) == "hdfs:///shared"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(None))


def test_materialise_writes_to_shared_folder(spark):
    materialised_df = materialise(spark.range(10), "numbers")
    assert materialised_df.count() == 10
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialised_df.inputFiles()
    )


def test_configure_enforces_utc_and_preserves_other_settings(spark, settings):
    settings("spark.sql.session.timeZone", "Europe/Paris")
    settings("spark.sql.parquet.outputTimestampType", "INT96")
    configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    with ScratchTables(spark) as scratch:
        tables = [scratch.materialise(spark.range(3), "numbers") for _ in range(2)]
        first_file, second_file = (
            Path(table.inputFiles()[0].removeprefix("file:")) for table in tables
        )
        scratch.release(tables[0], spark.range(1))
        assert not first_file.parent.exists() and second_file.exists()
    assert not second_file.parent.exists()


def test_managed_folders_rejects_existing_and_removes_only_claimed_paths(
    spark, tmp_path
):
    (tmp_path / "theirs").mkdir()
    managed_folders = ManagedFolders(spark)
    with pytest.raises(FileExistsError):
        managed_folders.claim(f"{tmp_path}/theirs")
    Path(managed_folders.claim(f"{tmp_path}/mine")).mkdir()
    for name in ("theirs", "mine", ""):
        managed_folders.remove(f"{tmp_path}/{name}")
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]
