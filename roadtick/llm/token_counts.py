"""Find document boundaries in flat, unindexed token files by scanning for separators.

Each file contains only fixed-width token ids, with an end-of-document id after each document.
Tasks scan blocks of the files for that id independently. A prefix scan over per-block summaries
then gives each block the number of preceding documents and the start offset of the current one.
"""

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    zip_with,
)

from roadtick.workspace import materialise

BLOCK_TOKENS = 2**22

_BLOCKS_PER_TASK = 16


def token_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of files matching these paths, directories or globs."""
    return spark.read.format("binaryFile").load(list(paths)).select("path", "length")


def document_lengths(
    files: DataFrame,
    end_id: int,
    token_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``path``, ``document``, ``start``, ``n_tokens`` and ``terminated`` for each document.

    ``files`` has the ``token_files`` schema, and ``token_type`` is the NumPy dtype of the ids.
    ``document`` and ``start`` are the zero-based document index and token offset within the file.
    ``n_tokens`` excludes the separator, so consecutive separators produce an empty document. Tokens
    after a file's last separator form a document with ``terminated`` set to false; a truncated
    final token is ignored. Empty files and rows with nulls are skipped, and paths are deduplicated.
    """
    num_tokens = call_function(
        "div", F.max("length"), lit(np.dtype(token_type).itemsize)
    )
    sizes_df = (
        files.select("path", "length")
        .dropna()
        .groupBy("path")
        .agg(num_tokens.alias("tokens"))
    )
    sizes_df = sizes_df.filter(col("tokens") > 0)
    block_starts = sequence(lit(0), col("tokens") - 1, lit(block_tokens))
    blocks_df = sizes_df.select("path", "tokens", explode(block_starts).alias("first"))

    num_blocks = blocks_df.count()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    scan_blocks = partial(
        _search, end_id=end_id, token_type=token_type, block_tokens=block_tokens
    )
    partitioned_df = blocks_df.repartition(
        max(num_blocks // _BLOCKS_PER_TASK, parallelism), "path", "first"
    )
    separators_df = partitioned_df.mapInArrow(
        scan_blocks,
        "path string, tokens long, first long, found long, last long, ends array<long>",
    )
    separators_df = materialise(separators_df, "separators")

    preceding = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = separators_df.select(
        "path",
        "first",
        coalesce(F.sum("found").over(preceding), lit(0)).alias("found_before"),
        coalesce(F.max("last").over(preceding), lit(-1)).alias("end_before"),
    )
    prev_ends = F.slice(array_prepend("ends", col("end_before")), 1, size("ends"))
    spans = zip_with(
        prev_ends,
        "ends",
        lambda prev, end: struct((prev + 1).alias("start"), end.alias("end")),
    )
    documents_df = separators_df.join(offsets_df, ["path", "first"]).select(
        "path", "tokens", "found_before", posexplode(spans).alias("place", "span")
    )
    return documents_df.select(
        "path",
        (col("found_before") + col("place")).alias("document"),
        "span.start",
        (col("span.end") - col("span.start")).alias("n_tokens"),
        (col("span.end") < col("tokens")).alias("terminated"),
    )


def _search(
    batches: Iterator[pa.RecordBatch], end_id: int, token_type: str, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document end offsets (``ends``), their count and the last offset.

    Blocks in which no document ends are skipped.
    """
    itemsize = np.dtype(token_type).itemsize
    for block in (block for batch in batches for block in batch.to_pylist()):
        start = block["first"]
        stop = min(block["first"] + block_tokens, block["tokens"])
        ids = np.frombuffer(
            _read(block["path"], start * itemsize, stop * itemsize), token_type
        )
        ends = np.flatnonzero(ids == end_id) + start
        if stop == block["tokens"] and ids[-1] != end_id:
            ends = np.append(ends, stop)
        if len(ends):
            summary = {"found": len(ends), "last": ends[-1], "ends": ends}
            yield pa.RecordBatch.from_pylist([block | summary])


def _read(path: str, start: int, stop: int) -> bytes:
    """Read a byte range with PyArrow, since Spark's ``binaryFile`` source has no range reads."""
    uri = path if path.startswith("/") else quote(path, safe="/:@")
    file_system, file_path = FileSystem.from_uri(uri)
    with file_system.open_input_file(file_path) as file:
        content = file.read_at(stop - start, start)
    if len(content) != stop - start:
        raise OSError(f"{path} is shorter than it was listed.")
    return content
