"""Helpers for running NumPy code on a DataFrame's text column in batches bounded by byte size."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatwise.llm.frames import text_or_empty
from heatwise.session import add_optimizer_barrier

BATCH_BYTES = 4 << 20


def valid_utf8_text() -> Column:
    """Return the full text with invalid UTF-8 sequences replaced by U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def with_text_annotations(
    docs: DataFrame, annotate_fn: Callable[[pa.Array], Sequence], schema_ddl: str
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl``. ``annotate_fn`` maps texts to one sequence per column."""
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_batch_slices(texts):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(annotate_fn(texts[row_slice]), fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    temp_col = f"_{uuid.uuid4().int}"
    annotated_df = add_optimizer_barrier(
        docs.withColumn(temp_col, annotate_udf(valid_utf8_text())), temp_col
    )
    return annotated_df.withColumns(
        {name: F.col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of texts that start in the same ``BATCH_BYTES`` block. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy()
    _, batch_starts = np.unique(
        sizes_to_offsets(sizes)[:-1] // BATCH_BYTES, return_index=True
    )
    return (
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(texts)])
    )


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between consecutive ``offsets``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    values = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )
    return values.cast(pa.binary())
