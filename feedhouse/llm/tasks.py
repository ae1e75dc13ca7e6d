"""Helpers for running vectorised text operations in Spark tasks on size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from feedhouse.operators.partitioning import repartition_small_scan

SLICE_BYTES = 1 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_for_udf(documents: DataFrame) -> DataFrame:
    """Repartition small inputs across the available cores and limit the Arrow batch size.

    Spark's default 64 MB batch is held in several copies by both the JVM and the Python worker in
    every task. The session's limit is lowered to a few slices unless it is already configured.
    """
    conf = documents.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONF, 4 * SLICE_BYTES)
    return repartition_small_scan(documents)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about ``SLICE_BYTES`` each, without splitting rows."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // SLICE_BYTES
    for start, stop in pairwise(
        np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
    ):
        yield slice(start, stop)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of all rows' bytes, and the row offsets including the end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the buffer of ``values`` as a binary array, with row ``offsets`` given in elements."""
    offsets = offsets.astype(np.int64, copy=False)
    byte_offsets = offsets * values.itemsize if values.itemsize > 1 else offsets
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def make_text_udf(
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]], schema_ddl: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that maps a text column to a struct described by ``schema_ddl``.

    ``func`` receives slices of texts cleaned by :func:`sanitize_text` and returns one array per field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_slices(texts):
                columns = [
                    (column if isinstance(column, pa.Array) else pa.array(column)).cast(
                        field.type
                    )
                    for column, field in zip(
                        func(texts[rows]), arrow_fields, strict=True
                    )
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    return lambda text: map_slices(sanitize_text(text))


def once_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily calls ``factory(*args)`` once per Python worker.

    ``args`` is broadcast, so the caller must limit its size. A worker reuses the object, including
    any cache it holds, across tasks, and releases it when it moves on to other work.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["data"])
        return broadcast.value["built"]

    return get_or_create
