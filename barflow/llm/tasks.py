"""Helpers for running NumPy code on size-limited blocks of whole texts inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from barflow.llm.columns import to_utf8

Block = list[bytes]

MEGABYTE = 1 << 20

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 128
_SLICE_LENGTH = 1 << 14


def limit_arrow_batch_size(
    spark: SparkSession, batch_bytes: int = 2 * MEGABYTE
) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default allows batches of tens of megabytes, with several copies held off-heap. The
    setting is not restored afterwards because DataFrames are evaluated lazily.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, batch_bytes)


def iter_blocks(batches: Iterable[pa.Array], block_bytes: int) -> Iterator[Block]:
    """Rebatch texts, yielding each block once it reaches ``block_bytes``. Texts are never split."""
    block, size = [], 0
    for batch in batches:
        for value in batch:
            block.append(value.as_py())
            size += len(block[-1]) + _ROW_BYTES
            if size >= block_bytes:
                yield block
                block, size = [], 0
    if block:
        yield block


def map_texts(
    text_col: Column | str,
    func: Callable[[Block], pa.Array],
    result_type: str,
    block_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``func`` to blocks of UTF-8 texts, one result per row. Nulls are treated as empty."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_blocks(batches, block_bytes))
        # Python workers are reused and would otherwise hold this memory during later stages.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimiser doesn't re-evaluate it at every reference.
    return arrow_udf(process_batches, result_type).asNondeterministic()(
        to_utf8(text_col)
    )


def sum_over_partitions(
    texts: DataFrame,
    func: Callable[[Iterator[Block]], np.ndarray],
    length: int,
    block_bytes: int = MEGABYTE,
    condense: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Apply ``func`` to each partition of the ``text`` column and sum the resulting vectors.

    Vectors are shuffled as short sparse slices, and each slice is summed incrementally. Only the
    total is collected to the driver, regardless of the partition count. ``condense`` can convert
    the sums to a smaller dtype before collection.
    """

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = func(iter_blocks((batch.column(0) for batch in batches), block_bytes))
        indices = np.flatnonzero(vector)
        starts = np.arange(0, length, _SLICE_LENGTH)
        offsets = np.searchsorted(indices, np.append(starts, length))
        local_indices = (indices % _SLICE_LENGTH).astype(np.int16)
        arrays = [pa.ListArray.from_arrays(offsets, local_indices)]
        arrays.append(
            pa.ListArray.from_arrays(offsets, vector[indices].astype(np.float32))
        )
        batch = pa.record_batch([starts, *arrays], ["start", "places", "values"])
        yield batch.filter(np.diff(offsets) > 0)

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, indices, values in zip(
                batch["start"].to_pylist(), *batch.columns[1:]
            ):
                if start not in sums:
                    sums[start] = np.zeros(min(_SLICE_LENGTH, length - start))
                sums[start][indices.values.to_numpy()] += values.values.to_numpy()
        for start, values in sums.items():
            yield pa.record_batch(
                {"start": [start], "values": [condense(values).tobytes()]}
            )

    slices = texts.select(to_utf8("text")).mapInArrow(
        compute_slices, "start long, places array<short>, values array<float>"
    )
    sums = slices.repartition("start").mapInArrow(
        sum_slices, "start long, values binary"
    )
    total = np.repeat(condense(np.zeros(1)), length)
    for start, values in sums.collect():
        total[start : start + _SLICE_LENGTH] = np.frombuffer(values, total.dtype)
    return total


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.fromiter(lengths, np.int64).cumsum()])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
