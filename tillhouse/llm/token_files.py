"""Read and write a corpus as Huffman-coded token ids, sorted by ascending document id.

A folder contains `code_lengths.bin` (one byte per token id), the `.huff` files, and `frames`, a Parquet index that is
written last. The index stores each frame's location and its token offset in the corpus. A frame holds whole documents:

    document count, token count, block size, payload bytes    4 integers
    document ids, then document lengths                       2 integers per document
    checkpoints                                               the bit offset of each block of tokens
    Huffman-coded payload                                     most significant bit first

Integers are 64-bit little-endian. Each block can be decoded independently from its checkpoint.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.files import prepare_output_dir, published
from tillhouse.llm.frames import checkpoint_df, select_document_texts
from tillhouse.llm.huffman import HuffmanCode, compute_code_lengths
from tillhouse.llm.tokenizing import TextEncoder
from tillhouse.llm.words import to_binary_array, flatten_binary, slice_batches
from tillhouse.sources.files import Directory
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.task_files import open_file

_IDS_PER_FRAME = 1 << 20
_IDS_PER_READER = 1 << 24
_FRAME_INDEX_SCHEMA = "file string, offset long, first_doc_id long, n_tokens long"


@scratch_scope()
def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    max_bits: int = 20,
    block: int = 256,
    ids_per_file: int = 1 << 24,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids to `folder`, which must be empty.

    The corpus shares one Huffman code, optimal for its token frequencies with codewords of at most `max_bits` bits.
    A null or empty text is encoded as just `end_id`, and a very long one gets its own frame. Documents are first
    deduplicated with `deduplicate_by_id`, other columns are ignored, and empty input produces no frames.
    """
    spark = documents.sparkSession
    folder = prepare_output_dir(spark, folder)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    alphabet = max(TextEncoder(definition).vocabulary_size, end_id + 1)
    id_type = np.min_scalar_type(alphabet - 1)
    texts = select_document_texts(documents).withColumn(
        "text", F.make_valid_utf8("text")
    )
    tokenized = checkpoint_df(
        texts.mapInArrow(
            partial(_tokenize, definition, end_id, id_type), "doc_id long, ids binary"
        )
    )

    partial_counts = tokenized.select("ids").mapInArrow(
        partial(_count_token_ids, alphabet, id_type), "id long, times long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(alphabet, np.int64)
    counts[totals["id"].to_numpy()] = totals["times"].to_numpy()
    code = HuffmanCode(compute_code_lengths(counts, max_bits))
    with published(f"{folder}/code_lengths.bin") as file:
        file.write(code.lengths.tobytes())

    num_files = max(
        spark.sparkContext.defaultParallelism, -(-int(counts.sum()) // ids_per_file)
    )
    sorted_docs = tokenized.repartitionByRange(
        num_files, "doc_id"
    ).sortWithinPartitions("doc_id")
    frames = checkpoint_df(
        sorted_docs.mapInArrow(
            partial(_write_file, folder, code, block, id_type), _FRAME_INDEX_SCHEMA
        )
    )
    _with_start_offsets(frames).write.parquet(f"{folder}/frames")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (token offset in the corpus) and `ids` (packed little-endian uint32)."""
    folder = Directory(spark, folder).address
    frames = spark.read.parquet(f"{folder}/frames")
    num_readers = (frames.agg(F.sum("n_tokens")).first()[0] or 0) // _IDS_PER_READER
    frames = frames.repartitionByRange(
        max(num_readers, spark.sparkContext.defaultParallelism), "start"
    )
    return frames.mapInArrow(
        partial(_read_documents, folder), "doc_id long, start long, ids binary"
    )


def read_token_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Read the token `ids` in each range [`start`, `end`), across documents, decoding only the blocks needed.

    Ranges are deduplicated, and those that contain no tokens of the corpus are dropped.
    """
    spark = ranges.sparkSession
    folder = Directory(spark, folder).address

    def explode_range_bins(df: DataFrame, start: str, end: str) -> DataFrame:
        bins = F.sequence(
            F.expr(f"greatest({start}, 0) div {_IDS_PER_FRAME}"),
            F.expr(f"({end} - 1) div {_IDS_PER_FRAME}"),
        )
        return df.withColumn("zone", F.explode(bins))

    frames = spark.read.parquet(f"{folder}/frames").withColumnRenamed(
        "start", "frame_start"
    )
    ranges = (
        ranges.select(F.col("start").cast("long"), F.col("end").cast("long"))
        .where("start < end")
        .distinct()
    )
    segments = (
        explode_range_bins(ranges, "start", "end")
        .join(
            explode_range_bins(frames, "frame_start", "frame_start + n_tokens"), "zone"
        )
        .where("start < frame_start + n_tokens AND frame_start < end")
        .where(f"zone = greatest(start, frame_start) div {_IDS_PER_FRAME}")
        .mapInArrow(
            partial(_read_range_segments, folder),
            "start long, end long, frame_start long, ids array<int>",
        )
    )
    sorted_segments = F.array_sort(F.collect_list(F.struct("frame_start", "ids")))
    return segments.groupBy("start", "end").agg(
        F.flatten(sorted_segments["ids"]).alias("ids")
    )


def _tokenize(
    definition: str, end_id: int, id_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in slice_batches(batches):
        encoder = encoder or TextEncoder(definition)
        token_ids, offsets = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids.astype(id_type), offsets[1:], end_id)
        token_ids = to_binary_array(
            token_ids, (offsets + np.arange(len(offsets))) * id_type.itemsize
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": token_ids.cast(pa.binary())}
        )


def _count_token_ids(
    alphabet: int, id_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(alphabet, np.int64)
    for batch in slice_batches(batches, column="ids"):
        counts += np.bincount(
            np.frombuffer(flatten_binary(batch["ids"])[0], id_type), minlength=alphabet
        )
    yield pa.record_batch({"id": np.flatnonzero(counts), "times": counts[counts > 0]})


def _write_file(
    folder: str,
    code: HuffmanCode,
    block: int,
    id_type: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    frames = slice_batches(batches, _IDS_PER_FRAME * id_type.itemsize, "ids")
    index = []
    if (first_frame := next(frames, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08d}.huff"
    with published(f"{folder}/{file_name}") as file:
        for frame in chain([first_frame], frames):
            data, offsets = flatten_binary(frame["ids"])
            token_ids, doc_ids = (
                np.frombuffer(data, id_type),
                frame["doc_id"].to_numpy(),
            )
            payload, checkpoints = code.encode(token_ids, block)
            index.append(
                {
                    "file": file_name,
                    "offset": file.tell(),
                    "first_doc_id": doc_ids[0],
                    "n_tokens": len(token_ids),
                }
            )
            header = [len(doc_ids), len(token_ids), block, len(payload)]
            metadata = np.concatenate(
                [header, doc_ids, np.diff(offsets) // id_type.itemsize, checkpoints]
            )
            file.write(metadata.astype("<i8").tobytes() + payload)
    yield pa.RecordBatch.from_pylist(index)


def _with_start_offsets(frames: DataFrame) -> DataFrame:
    """Add each frame's token offset in the corpus. The unpartitioned window processes only one row per file."""
    files = frames.groupBy("file").agg(F.sum("n_tokens").alias("in_file"))
    files = files.select(
        "file",
        (F.sum("in_file").over(Window.orderBy("file")) - F.col("in_file")).alias(
            "before"
        ),
    )
    offset_in_file = F.sum("n_tokens").over(
        Window.partitionBy("file").orderBy("offset")
    ) - F.col("n_tokens")
    return (
        frames.join(files, "file")
        .withColumn("start", F.col("before") + offset_in_file)
        .drop("before")
    )


@dataclass(frozen=True)
class _Frame:
    file: pa.NativeFile
    doc_ids: np.ndarray
    lengths: np.ndarray
    block: int
    checkpoints: np.ndarray
    code_offset: int

    @classmethod
    def at(cls, file: pa.NativeFile, offset: int) -> "_Frame":
        num_docs, num_tokens, block, payload_size = np.frombuffer(
            file.read_at(32, offset), "<i8"
        ).tolist()
        metadata_size = 8 * (2 * num_docs + -(-num_tokens // block))
        metadata = np.frombuffer(file.read_at(metadata_size, offset + 32), "<i8")
        doc_ids, lengths, checkpoints = np.split(metadata, [num_docs, 2 * num_docs])
        return cls(
            file,
            doc_ids,
            lengths,
            block,
            np.append(checkpoints, 8 * payload_size),
            offset + 32 + metadata_size,
        )

    def ids(self, code: HuffmanCode, start: int, end: int) -> np.ndarray:
        checkpoints = self.checkpoints[start // self.block : -(-end // self.block) + 1]
        start_byte = int(checkpoints[0]) // 8
        end_byte = -(-int(checkpoints[-1]) // 8)
        payload = self.file.read_at(
            end_byte - start_byte, self.code_offset + start_byte
        )
        return code.decode(payload, checkpoints[:-1] - 8 * start_byte, self.block)[
            start % self.block :
        ][: end - start]


def _open_frames(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[dict, _Frame, HuffmanCode]]:
    with open_file(f"{folder}/code_lengths.bin") as file:
        code = HuffmanCode(np.frombuffer(file.read(), np.uint8))
    for row in (row for batch in batches for row in batch.to_pylist()):
        with open_file(f"{folder}/{row['file']}") as file:
            yield row, _Frame.at(file, row["offset"]), code


def _read_documents(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, frame, code in _open_frames(folder, batches):
        offsets = lengths_to_offsets(frame.lengths)
        token_ids = to_binary_array(
            frame.ids(code, 0, row["n_tokens"]).astype("<u4"), 4 * offsets
        ).cast(pa.binary())
        yield pa.record_batch(
            {
                "doc_id": frame.doc_ids,
                "start": row["start"] + offsets[:-1],
                "ids": token_ids,
            }
        )


def _read_range_segments(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, frame, code in _open_frames(folder, batches):
        start, end = np.clip(
            np.array([row["start"], row["end"]]) - row["frame_start"],
            0,
            row["n_tokens"],
        )
        token_ids = pa.array([frame.ids(code, start, end).astype(np.int32)])
        yield pa.record_batch(
            {name: [row[name]] for name in ("start", "end", "frame_start")}
            | {"ids": token_ids}
        )
