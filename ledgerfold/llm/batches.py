"""Add columns computed in Python from Arrow batches, processed in slices of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerfold.functions.sql import identifier

# Intermediate arrays use many times the memory of the input text, so Spark's batches are sliced further.
_MAX_SLICE_BYTES = 2 << 20

# Spark's 64 MB default is too large because every task holds several copies of a batch off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * _MAX_SLICE_BYTES


def whole_text(column: str = "text") -> Column:
    """Sanitize a text column for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return expr(f"coalesce(make_valid_utf8(CAST({identifier(column)} AS string)), '')")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def add_arrow_columns(
    df: DataFrame, schema: str, compute: Callable[..., Sequence], *inputs: Column
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, replacing existing columns with the same names.

    `compute` takes one Arrow array per input and returns one array or list per output column. The first
    input must be a non-null string or binary column; its byte size determines how batches are sliced. Only
    the inputs are sent to Python, and no shuffle is needed.

    Sets a small Arrow batch size on the session if none is configured. This does not affect results.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                columns = zip(compute(*batch_slice.flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    passthrough_cols = [
        identifier(name)
        for name in df.columns
        if name.lower() not in output_schema.names
    ]
    # Wrapping the UDF in a generator (inline) evaluates it once, even if a later filter uses one of its outputs.
    return df.select(
        *passthrough_cols,
        inline(F.array(arrow_udf(process_batches, output_schema)(input_struct))),
    )


def vectorize(row_fn: Callable[..., tuple]) -> Callable[..., Sequence]:
    """Wrap a row-wise function as a `compute` callback for `add_arrow_columns`."""
    return lambda *arrays: list(
        zip(*map(row_fn, *(array.to_pylist() for array in arrays)))
    )


def iter_slices(batch: pa.StructArray) -> Iterator[pa.StructArray]:
    """Split a batch into consecutive slices, bounded by the byte size of the first field."""
    sizes = pc.binary_length(batch.field(0)).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // _MAX_SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
