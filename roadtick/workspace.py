"""Materialise intermediate data in shared storage so that it survives executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from roadtick.session import is_local
from roadtick.sources.folders import ManagedFolders, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session may do without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadtick-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/roadtick/{purpose}-{uuid.uuid4().hex}"


def materialise_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a new Parquet ``folder`` and return a DataFrame that reads from it."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared folder and return a DataFrame that reads the stored copy.

    This truncates the lineage and gives Spark accurate size statistics for join planning.
    """
    return materialise_to_parquet(rows, new_folder_path(rows.sparkSession, purpose))


class ScratchTables:
    """Context manager for temporary tables, which are deleted on exit or when released."""

    def __init__(self, spark: SparkSession):
        self._folders = ManagedFolders(spark)
        self._tables: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        for folder in self._folders:
            self._folders.remove(folder)

    def materialise(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialise ``rows`` as a temporary table.

        Nothing used after the ``with`` block exits may depend on the returned DataFrame.
        """
        folder = self._folders.claim(new_folder_path(rows.sparkSession, purpose))
        table = materialise_to_parquet(rows, folder)
        self._tables[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables, ignoring any that this instance did not create."""
        for table in tables:
            if table in self._tables:
                self._folders.remove(self._tables.pop(table))
