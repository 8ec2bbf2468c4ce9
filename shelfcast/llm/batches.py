"""Helpers for processing Arrow batches with NumPy in Spark tasks, in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shelfcast.llm.corpus import sanitize_text

CHUNK_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 64


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence of sizes into slices that exceed the budget by at most one element."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // budget)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch of non-null texts into chunks of about `CHUNK_BYTES`."""
    sizes = pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES
    return (texts[chunk_slice] for chunk_slice in slice_by_size(sizes, CHUNK_BYTES))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and each value's offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Compute one value per text with a chunked Arrow UDF. Nulls are passed as empty strings."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    return arrow_udf(process_batch, return_type)(sanitize_text(text))


def aggregate_counts(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate all rows into an array of counts with the given shape.

    ``accumulate`` adds one batch to its partition's array in place. Spark sums the partial counts
    element-wise, so the size of the result does not depend on the number of partitions.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            accumulate(counts, batch)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.flat[nonzero_indices]}
        )

    partial_counts_df = df.mapInArrow(count_partition, "cell bigint, count bigint")
    summed = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    total_counts = np.zeros(shape, np.int64)
    total_counts.flat[summed["cell"].to_numpy()] = summed["count"].to_numpy()
    return total_counts
