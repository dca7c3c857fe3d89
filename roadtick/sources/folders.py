"""File system utilities built on the Hadoop FileSystem API, supporting any path Spark can read."""

import re
import time
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the paths in ``folder`` that match a glob ``pattern``, in descending order.

    A missing folder yields no paths. Paths are converted lazily, as each one requires JVM calls.
    """
    path, file_system = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return (
        status.getPath().toString()
        for status in reversed(file_system.globStatus(path) or ())
    )


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a file."""
    path, file_system = _resolve(spark, location)
    return file_system.isFile(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    path, file_system = _resolve(spark, location)
    return file_system.getContentSummary(path).getLength()


def create(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    path, file_system = _resolve(spark, folder)
    file_system.mkdirs(path)


def set_increasing_mtimes(spark: SparkSession, files: Iterable[str]) -> None:
    """Set increasing modification times so that a file stream reads ``files`` in order."""
    for mtime_ms, file in enumerate(files, start=int(time.time() * 1000)):
        path, file_system = _resolve(spark, file)
        file_system.setTimes(path, mtime_ms, -1)
        if file_system.getFileStatus(path).getModificationTime() != mtime_ms:
            raise OSError(
                f"The file system cannot set the modification time of {file}."
            )


class ManagedFolders:
    """Tracks the folders that its owner creates and restricts deletion to them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: set[str] = set()

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._folders))

    def claim(self, folder: str) -> str:
        """Register ``folder`` as managed and return it. It must not exist yet."""
        path, file_system = _resolve(self._spark, folder)
        if file_system.exists(path):
            raise FileExistsError(folder)
        self._folders.add(file_system.makeQualified(path).toString())
        return folder

    def remove(self, folder: str) -> None:
        """Delete ``folder`` recursively if it or its parent is managed; otherwise do nothing."""
        path, file_system = _resolve(self._spark, folder)
        qualified_path = file_system.makeQualified(path).toString()
        if (
            qualified_path in self._folders
            or qualified_path.rpartition("/")[0] in self._folders
        ):
            file_system.delete(path, True)
            self._folders.discard(qualified_path)

    def remove_if_empty(self, folder: str) -> None:
        """Delete a managed folder only if it is empty, as other writers may share it."""
        if not any(glob_paths(self._spark, folder, "*")):
            self.remove(folder)


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
