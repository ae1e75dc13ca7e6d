"""Retain a stream's rows in Spark's state store, for results that any new row can invalidate."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedhouse.functions.arrays import to_list_array
from feedhouse.operators.issues import JSON_OPTIONS

NUM_BUCKETS = 512
RECORDS_PER_FRAME = 10_000
_PACKED_SLICE_SCHEMA = (
    "bucket int, slice int, groups array<bigint>, ids array<bigint>, records array<string>, "
    "touched array<bigint>"
)
_STATE_RECORD_SCHEMA = pa.schema(
    {"group": pa.int64(), "id": pa.int64(), "record": pa.large_string()}
)


def with_history(
    stream_df: DataFrame,
    group_column: str,
    id_column: str,
    slices: int = 1,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Emit the full row history of every group that appears in a micro-batch.

    Rows are deduplicated by the bigint ``id_column``, regardless of arrival order or replays.
    Each state key costs one function call, so groups are hashed into ``buckets`` and only the
    buckets of affected groups are read. Each bucket is sharded across ``slices`` state keys, all of
    which are processed when it receives a row. Neither count may change for an existing checkpoint.
    """
    records_df = stream_df.select(
        pmod(xxhash64(group_column), lit(buckets)).cast("int").alias("bucket"),
        pmod(xxhash64(id_column), lit(slices)).cast("int").alias("slice"),
        xxhash64(group_column).alias("group"),
        col(id_column).cast("bigint").alias("id"),
        to_json(struct("*"), JSON_OPTIONS).alias("record"),
    )
    history_df = (
        records_df.mapInArrow(
            partial(_pack_slices, slices=slices), _PACKED_SLICE_SCHEMA
        )
        .groupBy("bucket", "slice")
        .applyInPandasWithState(
            _remember,
            "record string",
            "rows binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return history_df.select(
        inline(array(from_json("record", stream_df.schema, JSON_OPTIONS)))
    )


def _pack_slices(
    batches: Iterator[pa.RecordBatch], slices: int
) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row per slice of every affected bucket.

    Each row holds the slice's new records and, in ``touched``, the bucket's affected groups.
    """
    for batch in filter(len, batches):
        rows = pa.table(batch).sort_by(
            [("bucket", "ascending"), ("slice", "ascending")]
        )
        affected_buckets = (
            rows.group_by("bucket").aggregate([("group", "distinct")]).sort_by("bucket")
        )
        row_bucket_indices = np.searchsorted(
            affected_buckets["bucket"].to_numpy(), rows["bucket"].to_numpy()
        )
        n_keys = len(affected_buckets) * slices
        slice_sizes = np.bincount(
            row_bucket_indices * slices + rows["slice"].to_numpy(), minlength=n_keys
        )
        key_bucket_indices, slice_ids = np.divmod(
            np.arange(n_keys, dtype=np.int32), slices
        )
        key_columns = {
            "bucket": affected_buckets["bucket"].take(key_bucket_indices),
            "slice": slice_ids,
        }
        list_columns = {
            f"{name}s": to_list_array(rows[name], slice_sizes)
            for name in _STATE_RECORD_SCHEMA.names
        }
        affected_groups = {
            "touched": affected_buckets["group_distinct"].take(key_bucket_indices)
        }
        yield from pa.table(key_columns | list_columns | affected_groups).to_batches()


def _remember(
    _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    packed_pdf = pd.concat(pdf_iter)

    def flatten_column(name: str, data_type: pa.DataType) -> pa.Array:
        return pa.array(
            [v for row in packed_pdf[name] for v in row], data_type, from_pandas=True
        )

    stored_rows = (
        pa.ipc.open_stream(state.get[0]).read_all()
        if state.exists
        else _STATE_RECORD_SCHEMA.empty_table()
    )
    new_rows = pa.table(
        [
            flatten_column(f"{field.name}s", field.type)
            for field in _STATE_RECORD_SCHEMA
        ],
        schema=_STATE_RECORD_SCHEMA,
    )
    merged_rows = pa.concat_tables([stored_rows, new_rows])
    indexed_rows = merged_rows.append_column("at", [np.arange(len(merged_rows))])
    first_occurrences = indexed_rows.group_by(
        ["group", "id"], use_threads=False
    ).aggregate([("at", "min")])
    merged_rows = merged_rows.take(first_occurrences["at_min"])
    if len(merged_rows) > len(stored_rows):
        state.update((_compress_rows(merged_rows),))

    records = merged_rows["record"].filter(
        pc.is_in(merged_rows["group"], flatten_column("touched", pa.int64()))
    )
    for offset in range(0, len(records), RECORDS_PER_FRAME):
        yield pd.DataFrame(
            {"record": records.slice(offset, RECORDS_PER_FRAME).to_numpy()}
        )


def _compress_rows(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()
