"""Helpers for processing text with NumPy in Spark tasks and aggregating per-partition results."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

SLICE_BYTES = 2**20

# Per-row overhead, which keeps slices bounded even when the texts are empty.
_ROW_BYTES = 64


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over slices of whole texts, each at most ``max_bytes`` excluding its first text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES)
    starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def map_texts(
    text: Column | str,
    make_mapper: Callable[[], Callable[[list[bytes]], pa.Array]],
    return_type: str,
) -> Column:
    """Map UTF-8 encoded texts to a ``return_type`` column with an Arrow UDF, one slice at a time.

    Each task calls ``make_mapper`` once to build the function that maps texts to output values.
    """

    @arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for texts in batches:
            for chunk in iter_slices(texts):
                yield mapper(texts[chunk].to_pylist())

    return map_batches(encode_utf8(text))


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the resulting matrices of this ``shape``.

    The sum is aggregated in a shuffle, so the driver receives one matrix regardless of task count.
    """
    column_names = [f"column_{i}" for i in range(shape[1])]

    def emit_nonzero_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = partition_fn(batches)
        indices = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            [indices, *matrix[indices].T.astype(np.float64)], ["row", *column_names]
        )

    schema = ", ".join(["row long", *(f"{name} double" for name in column_names)])
    partials_df = df.mapInArrow(emit_nonzero_rows, schema)
    indices, *columns = partials_df.groupBy("row").sum(*column_names).toArrow().columns
    total = np.zeros(shape)
    total[indices.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in columns]
    )
    return total


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
