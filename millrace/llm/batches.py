"""Helpers for running numpy code on text in Spark tasks, using size-limited Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
ROW_BYTES = 512

VECTOR_ENTRY_SCHEMA = "place int, value bigint"

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at two slices, unless a limit is already configured.

    Spark's default is 64 MB, and each task holds several times that in off-heap memory. The
    setting is read at query execution time, so it is left set on the session.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, str(2 * SLICE_BYTES))


def release_memory() -> None:
    """Release unused memory to the OS, so reused Python workers don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def slice_by_bytes(*columns: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes across the columns. Texts are never split."""
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
    )
    sizes += ROW_BYTES
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of complete texts, producing one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, limit=limit):
                yield func(texts[row_slice])
        release_memory()

    return F.arrow_udf(process_batches, return_type)(sanitize_text(text))


def rebatch_by_text_size(
    batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], limit=limit):
            yield batch[row_slice]
    release_memory()


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_vector_entries(vector: np.ndarray) -> pa.RecordBatch:
    """Convert a task's partial sum of integer vectors to sparse ``VECTOR_ENTRY_SCHEMA`` rows."""
    indices = np.flatnonzero(vector)
    values = vector.ravel()[indices].astype(np.int64)
    return pa.record_batch({"place": indices.astype(np.int32), "value": values})


def sum_vectors(entries_df: DataFrame, *shape: int) -> np.ndarray:
    """Aggregate the partial sums by index in Spark and collect them into a dense array.

    Integer addition is order-independent, so the result does not depend on task scheduling.
    """
    sums = entries_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape, np.int64)
    total.flat[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
