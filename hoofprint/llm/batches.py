"""Helpers for applying vectorised Python functions to a column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_SIZE = 1 << 20
# Spark's default batch sizes suit narrow rows. With full texts, a task spends much of its time resizing buffers.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_SIZE),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(
            _sizes(field)
            for field in values.flatten()
            if not pa.types.is_primitive(field.type)
        )
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `SLICE_SIZE` bytes or list elements in `column`. Rows are never split."""
    for batch in batches:
        slice_ids = lengths_to_offsets(_sizes(batch[column]))[:-1] // SLICE_SIZE
        for start, end in pairwise([*run_starts(slice_ids), len(batch)]):
            yield batch[start:end]


def map_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace `column` with the columns in `output_ddl`. `func` returns one array or list per output column."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    output_schema = arrow_schema(output_ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column):
            passthrough = batch.drop_columns(column)
            outputs = [
                pa.array(values, field.type)
                for values, field in zip(
                    func(batch[column]), output_schema, strict=True
                )
            ]
            yield pa.record_batch(
                [*passthrough.columns, *outputs],
                names=[*passthrough.schema.names, *output_schema.names],
            )

    return df.mapInArrow(
        map_batches, StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lists_of(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
