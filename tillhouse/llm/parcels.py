"""Shuffle one small integer record per word of a corpus.

As Spark rows, these records would take many times the space of the text. Each task therefore packs the records
for the same bucket into one compressed row, a packed block, and Spark shuffles the blocks.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.arrays import find_run_offsets

PACKED_BLOCK_SCHEMA = "bucket long, data binary"
RECORDS_PER_BUCKET = 1 << 20
RECORDS_PER_CHUNK = 1 << 19

Records = list[np.ndarray]


@dataclass(frozen=True)
class Buckets:
    """Hash partitioner. With more than `fan_out` buckets, the shuffle runs in several stages to keep blocks large."""

    count: int
    fan_out: int = 512

    @classmethod
    def holding(cls, spark: SparkSession, num_records: int) -> "Buckets":
        return cls(
            max(
                spark.sparkContext.defaultParallelism,
                -(-num_records // RECORDS_PER_BUCKET),
            )
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bucket id of each 64-bit hash, using only its upper 32 bits."""
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.count) >> np.uint64(32)
        ).view(np.int64)

    def parcels(
        self, bucket_ids: np.ndarray, records: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Pack int64 columns into `PACKED_BLOCK_SCHEMA` rows, preserving record order. Sorted columns compress best."""
        return _pack_by_bucket(bucket_ids, records, self._strides()[0])

    def gather(self, blocks: DataFrame) -> DataFrame:
        """Shuffle all blocks of a bucket into one partition, sorted by bucket for `unpack_buckets`."""
        return (
            self._relayed(blocks).repartition("bucket").sortWithinPartitions("bucket")
        )

    def spread(self, blocks: DataFrame) -> DataFrame:
        """Like `gather`, but split skewed buckets across several partitions."""
        return _rebalance_by_bucket(self._relayed(blocks))

    def _strides(self) -> list[int]:
        """Return the number of adjacent buckets that share a block in each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.count:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _relayed(self, blocks: DataFrame) -> DataFrame:
        blocks = blocks.select("bucket", "data")
        for stride in self._strides()[1:]:
            blocks = _rebalance_by_bucket(blocks).mapInArrow(
                partial(_forward_to_buckets, stride), PACKED_BLOCK_SCHEMA
            )
        return blocks


def unpack_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Records]]]:
    """Yield each bucket in a partition, with its records in chunks of about `RECORDS_PER_CHUNK`."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["data"], strict=True)
    )
    for bucket_id, blocks in groupby(rows, itemgetter(0)):
        yield bucket_id, rechunk_records(
            _unpack(data.as_buffer()) for _, data in blocks
        )


def concat_records(chunks: Iterable[Records]) -> Records:
    return [
        np.concatenate(column_chunks) for column_chunks in zip(*chunks, strict=True)
    ]


def rechunk_records(blocks: Iterator[Records]) -> Iterator[Records]:
    """Combine consecutive blocks into chunks of about `RECORDS_PER_CHUNK` records."""
    for first_block in blocks:
        chunk = [first_block]
        num_records = len(first_block[0])
        while num_records < RECORDS_PER_CHUNK and (block := next(blocks, None)):
            chunk.append(block)
            num_records += len(block[0])
        chunk = concat_records(chunk)
        yield chunk


def _rebalance_by_bucket(blocks: DataFrame) -> DataFrame:
    return blocks.hint("rebalance", "bucket").sortWithinPartitions("bucket")


def _forward_to_buckets(
    stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, chunks in unpack_buckets(batches):
        for *records, bucket_ids in chunks:
            yield _pack_by_bucket(bucket_ids, records, stride)


def _pack_by_bucket(
    bucket_ids: np.ndarray, records: Sequence[np.ndarray], stride: int
) -> pa.RecordBatch:
    if stride > 1:
        bucket_ids, records = bucket_ids // stride, [*records, bucket_ids]
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order]
    offsets = find_run_offsets(bucket_ids)
    compressor = zstandard.ZstdCompressor(level=1)
    data = [
        _pack([column[order[start:end]] for column in records], compressor)
        for start, end in pairwise(offsets)
    ]
    return pa.record_batch(
        {"bucket": bucket_ids[offsets[:-1]], "data": pa.array(data, pa.binary())}
    )


def _pack(records: Records, compressor: zstandard.ZstdCompressor) -> bytes:
    """Varint-encode columns as offsets from their minimum, or deltas if sorted. Compress each byte plane separately."""
    header, planes = [len(records), len(records[0])], []
    for column in records:
        min_value = column.min()
        is_sorted = bool((column[1:] >= column[:-1]).all())
        header += [min_value, is_sorted]
        remaining = (
            np.diff(column, prepend=min_value) if is_sorted else column - min_value
        ).view(np.uint64)
        while len(remaining):
            has_more = remaining > 127
            planes.append(
                remaining.astype(np.uint8) | has_more.view(np.uint8) * np.uint8(128)
            )
            remaining = remaining.compress(has_more) >> np.uint64(7)
    stream = compressor.compressobj()
    compressed_planes = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in (np.array(header, "<i8").view(np.uint8), *planes)
    ]
    return b"".join([*compressed_planes, stream.flush()])


def _unpack(block: pa.Buffer) -> Records:
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(block), np.uint8
    )
    num_columns, num_records = data[:16].view("<i8")
    position = 16 * (num_columns + 1)
    records = []
    for min_value, is_sorted in data[16:position].view("<i8").reshape(-1, 2):
        planes, length = [], num_records
        while length:
            plane = data[position : position + length]
            planes.append((plane & 127, np.flatnonzero(plane > 127)))
            position = position + length
            length = len(planes[-1][1])
        column = np.empty(0, np.int64)
        for low_bits, continuation_indices in reversed(planes):
            high_bits = column << 7
            column = low_bits.astype(np.int64)
            column[continuation_indices] |= high_bits
        records.append((np.cumsum(column) if is_sorted else column) + min_value)
    return records
