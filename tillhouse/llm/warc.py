"""Read and write deduplicated WARC 1.1 archives that store each payload once and later captures as revisit records.

Only headers are shuffled to find duplicates. Each record is a separate gzip member, as crawl tools expect.
"""

import gzip
import io
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.files import prepare_output_dir, published
from tillhouse.llm.frames import deduplicate_by_id, step_settings, checkpoint_df
from tillhouse.llm.words import slice_batches
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.task_files import open_file

# Standard WARC profile for a revisit whose payload digest matches an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 8 << 20


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Map each duplicate page of at least `min_bytes` to its original, the lowest-id page with the same payload.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    eligible_df = pages.where(F.octet_length("payload") >= min_bytes)
    headers_df = checkpoint_df(
        eligible_df.select(
            "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    first_captures_df = headers_df.groupBy("digest").agg(
        F.min("page_id").alias("page_id"), F.count("*").alias("captures")
    )
    originals_df = headers_df.join(
        first_captures_df.where("captures > 1"), "page_id", "left_semi"
    )
    originals_df = originals_df.select(
        "digest",
        F.col("page_id").alias("original_id"),
        F.col("url").alias("original_url"),
    )
    captures_df = headers_df.select("page_id", "digest").join(originals_df, "digest")
    return captures_df.where("page_id != original_id").drop("digest")


@scratch_scope()
def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> int:
    """Write one record per row of `pages` (page_id, url, html) to the empty `folder` and return the record count.

    Among identical payloads of at least `min_bytes`, the lowest id is written as a response and the rest as
    revisits. Headers are generated, with `captured_at` (default: now) as the date and the id as `WARC-Page-ID`.

    Null html becomes an empty payload, and payload size is unlimited. A missing url becomes `urn:page:<id>`, and
    invalid URI characters are percent-encoded. Pages are deduplicated with `deduplicate_by_id` and extra columns
    are ignored. Empty input produces no files.
    """
    spark = pages.sparkSession
    folder = prepare_output_dir(spark, folder)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = deduplicate_by_id(pages, "page_id")
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    records_df = pages.join(
        checkpoint_df(find_revisits(pages, min_bytes)), "page_id", "left"
    ).withColumns(
        {
            "sha1": F.unhex(F.sha1("payload")),
            "length": F.octet_length("payload"),
            "payload": F.when(F.col("original_id").isNull(), F.col("payload")),
        }
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_files, folder, date, file_bytes)
    # Sort so that a retried task writes identical files.
    counts_df = records_df.sortWithinPartitions("page_id").mapInArrow(
        write_partition, "records long"
    )
    with step_settings(spark):
        return counts_df.agg(F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from the `.warc.gz` files in `folder`. Each file is streamed by one task.

    The columns are `page_id`, `record_type`, `record_id`, `url`, `payload_digest` (without the algorithm prefix),
    `refers_to_record` and `payload` (null for a revisit). A truncated file raises an error.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(str(folder))
    )
    return files_df.select("path").mapInArrow(
        _read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records_df: DataFrame, columns: tuple[str, ...] = ("payload",)
) -> DataFrame:
    """Populate each revisit's `columns` from the referenced response, and add that response's page id as `refers_to`.

    These columns are null if the response is missing from `records_df`.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses_df = records_df.where(~is_revisit)
    originals_df = responses_df.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    revisits_df = (
        records_df.where(is_revisit)
        .drop(*columns)
        .join(originals_df, "refers_to_record", "left")
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)


def _write_files(
    folder: str, date: str, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_page_record(page, date)
        for batch in slice_batches(batches, column="payload")
        for page in batch.to_pylist()
    )
    for file_index, first_record in zip(count(), records):
        filename = (
            f"part-{TaskContext.get().partitionId():06d}-{file_index:03d}.warc.gz"
        )
        num_written = 0
        with published(f"{folder}/{filename}") as file:
            file.write(_build_warcinfo_record(filename, date))
            for record in chain([first_record], records):
                file.write(record)
                num_written += 1
                if file.tell() >= size:
                    break
        yield pa.record_batch({"records": [num_written]})


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    return _build_record(
        "warcinfo",
        filename,
        date,
        fields,
        b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n",
    )


def _build_page_record(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Page-ID": page["page_id"],
        "WARC-Target-URI": _make_target_uri(page["url"], page["page_id"]),
        "WARC-Payload-Digest": f"sha1:{b32encode(page['sha1']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": page["length"]},
    )
    if page["original_id"] is None:
        return _build_record(
            "response", page["page_id"], date, fields, http_headers + page["payload"]
        )
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(page["original_id"], date),
        "WARC-Refers-To-Target-URI": _make_target_uri(
            page["original_url"], page["original_id"]
        ),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return _build_record("revisit", page["page_id"], date, fields, http_headers)


def _build_record(
    record_type: str, record_key: int | str, date: str, fields: dict, block: bytes
) -> bytes:
    required_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(record_key, date),
        "WARC-Date": date,
    }
    warc_headers = _format_headers(
        "WARC/1.1", required_fields | fields | {"Content-Length": len(block)}
    )
    return gzip.compress(warc_headers + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def _format_headers(first_line: str, fields: dict) -> bytes:
    return "\r\n".join(
        [first_line, *(f"{name}: {value}" for name, value in fields.items()), "", ""]
    ).encode()


def _make_record_id(record_key: int | str, date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{date}/{record_key}').urn}>"


def _make_target_uri(url: str | None, page_id: int) -> str:
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else f"urn:page:{page_id}"


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for fields, block in _parse_records(path):
            if (record_type := fields["warc-type"]) not in ("response", "revisit"):
                continue
            rows.append(
                {
                    "page_id": (
                        int(fields["warc-page-id"])
                        if "warc-page-id" in fields
                        else None
                    ),
                    "record_type": record_type,
                    "record_id": fields["warc-record-id"],
                    "url": fields.get("warc-target-uri"),
                    "payload_digest": fields.get("warc-payload-digest", "").rpartition(
                        ":"
                    )[2]
                    or None,
                    "refers_to_record": fields.get("warc-refers-to"),
                    "payload": (
                        block.partition(b"\r\n\r\n")[2]
                        if record_type == "response"
                        else None
                    ),
                }
            )
            buffered_bytes += len(block) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (keyed by lowercase name) and content block."""
    with open_file(path) as file, io.BufferedReader(
        pa.CompressedInputStream(file, "gzip"), 1 << 20
    ) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(
                    f"{path} has {version[:20]!r} where a record should start"
                )
            fields = {}
            while line := stream.readline().strip():
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            block = stream.read(int(fields.get("content-length", 0)))
            if stream.read(4) != b"\r\n\r\n":
                raise ValueError(f"{path} has a record that is cut short")
            yield fields, block
