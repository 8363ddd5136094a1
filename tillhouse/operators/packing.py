"""Shuffle large DataFrames in columnar chunks to reduce shuffle size.

Spark's row format repeats every string and pads every number. Tasks therefore pack rows with the same target
partition into a chunk: a single row of dictionary-encoded arrays. The chunks are shuffled and then unpacked with
built-in functions, so Spark preserves the output partitioning and does not shuffle the rows again.

Rows that are only written afterwards do not need this, so their chunks can be compressed as Parquet instead.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType, StructType

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum rows per chunk, chosen so that an index into a chunk fits in a SMALLINT.
CHUNK_ROWS = 2**15
# Approximate number of bytes that a task buffers before packing.
BUFFER_BYTES = 32 << 20

_PACKABLE_TYPES = {
    "boolean",
    "int",
    "bigint",
    "double",
    "decimal",
    "string",
    "date",
    "timestamp_ntz",
}


def can_pack(rows: DataFrame) -> bool:
    return all(
        name.isidentifier() and dtype.partition("(")[0] in _PACKABLE_TYPES
        for name, dtype in rows.dtypes
    )


def packed_shuffle(rows: DataFrame, task: str, tasks: int) -> DataFrame:
    """Repartition `rows` into `tasks` partitions by the partition ID column `task`, which becomes the last column.

    Spark cannot push filters or column pruning through the packed chunks, so drop unneeded rows and columns first.
    """
    names = [name for name in rows.columns if name != task]
    chunk_schema = StructType().add(task, "integer").add("_last_place", "integer")
    for name in names:
        values_type = ArrayType(rows.schema[name].dataType)
        chunk_schema.add(
            name,
            StructType()
            .add("values", values_type)
            .add("places", ArrayType(ShortType())),
        )

    def decode_row(index: Column) -> Column:
        def decode_value(column: Column) -> Column:
            return F.get(
                column["values"], F.coalesce(F.get(column["places"], index), index)
            )

        return F.struct(*(decode_value(F.col(name)).alias(name) for name in names))

    chunks = rows.mapInArrow(
        partial(_pack_batches, task, names), chunk_schema
    ).repartitionById(tasks, task)
    return chunks.select(
        F.inline(F.transform(F.sequence(F.lit(0), "_last_place"), decode_row)), task
    )


def compressed_shuffle(rows: DataFrame, task: str, tasks: int) -> DataFrame:
    """Repartition like `packed_shuffle` with a smaller shuffle. A downstream window or aggregation will reshuffle."""
    rows = rows.select(*rows.drop(task).columns, task)
    chunk_schema = StructType().add(task, "integer").add("_parcel", "binary")
    chunks = rows.mapInArrow(
        partial(_compress_batches, task), chunk_schema
    ).repartitionById(tasks, task)
    return chunks.mapInArrow(_decompress_batches, rows.schema.toNullable())


def _pack_batches(
    task: str, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for partition_id, rows in _split_by_task(task, batches):
        header = {
            task: pa.array([partition_id], pa.int32()),
            "_last_place": pa.array([len(rows) - 1], pa.int32()),
        }
        yield pa.record_batch(
            header | {name: _dictionary_encode(rows[name]) for name in names}
        )


def _compress_batches(
    task: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for partition_id, rows in _split_by_task(task, batches):
        sink = pa.BufferOutputStream()
        string_cols = [field.name for field in rows.schema if field.type == pa.string()]
        options = {
            "compression": "zstd",
            "use_dictionary": string_cols,
            "write_statistics": False,
            "store_schema": False,
        }
        pq.write_table(pa.table(rows), sink, **options)
        yield pa.record_batch(
            {
                task: pa.array([partition_id], pa.int32()),
                "_parcel": [sink.getvalue().to_pybytes()],
            }
        )


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in batch["_parcel"]:
            yield from pq.ParquetFile(chunk.as_buffer()).iter_batches(use_threads=False)


def _split_by_task(
    task: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the target partition ID and the rows of each chunk."""
    for batch in _coalesce_batches(batches):
        partition_ids = batch[task].to_numpy()
        order = np.argsort(partition_ids, kind="stable")
        unique_ids, starts = np.unique(partition_ids[order], return_index=True)
        for partition_id, (start, end) in zip(
            unique_ids, pairwise([*starts, len(order)]), strict=True
        ):
            for offset in range(start, end, CHUNK_ROWS):
                yield partition_id, batch.take(
                    order[offset : min(offset + CHUNK_ROWS, end)]
                )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _dictionary_encode(column: pa.Array) -> pa.StructArray:
    """Encode `column` as distinct values and per-row indices, falling back to plain values if that saves no space."""
    values = column
    indices = pa.nulls(1, pa.list_(pa.int16()))
    # Skip booleans, which are smaller than an index, and doubles, because 0.0 and -0.0 compare equal.
    if column.type not in (pa.bool_(), pa.float64()) and len(
        distinct := column.unique()
    ) < 0.8 * len(column):
        values = distinct.sort()
        indices = _as_list(pc.index_in(column, values).cast(pa.int16()))
    return pa.StructArray.from_arrays([_as_list(values), indices], ["values", "places"])


def _as_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
