"""The landing zone: one directory of CSV files with headers per feed, read as a Structured Streaming source.

Each file is read once, so a source system must deliver each chunk as a new file. It should write the file under a
name that starts with a dot or an underscore, which Spark ignores, and rename it when it is complete. Modifying a
file after ingestion is an error; use `tillhouse.sources.growing` for files that are appended to in place.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillhouse.functions.numbers import total
from tillhouse.operators.compaction import compact_fragmented_partitions
from tillhouse.operators.relational import lookup_join, union_all
from tillhouse.session import apply_session_defaults
from tillhouse.sources.feeds import ARRIVAL_COLUMNS, Feed, MissingColumnError, ddl
from tillhouse.sources.files import Directory
from tillhouse.sources.table import Snapshot, Table

log = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, and backslashes are literal characters.
_CSV_OPTIONS = {"escape": '"', "pathGlobFilter": "*.{csv,csv.gz}"}
# Line ending auto-detection also normalizes line breaks inside quoted fields. An explicit separator preserves them,
# but leaves a trailing carriage return on the last field of each CRLF record.
_MULTI_LINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}
# By default Spark skips files a week older than the newest, which can drop copies with a preserved modification time.
_STREAM_OPTIONS = {"maxFileAge": "36500d"}
# Generated row numbers start at this offset so that they take precedence over any backfilled row.
GENERATED_ROW_NO_OFFSET = 2**62
_ROWS_PER_BATCH = 2**36
# Interval at which a running stream re-lists its directories to detect unsupported and modified files.
_AUDIT_SECONDS = 900


class UnsupportedFileError(ValueError):
    """A feed's directory contains something other than CSV files."""


class ChangedFileError(ValueError):
    """A file was modified after it was ingested."""


@dataclass(frozen=True)
class Delivery:
    """The rows of one feed in one micro-batch. An interrupted batch is replayed on restart.

    `rows_dropped` counts the rows in `rows_read` that have no parseable event time.
    """

    feed: Feed
    rows: DataFrame
    stream_id: str
    batch_id: int
    rows_read: int
    rows_dropped: int

    @property
    def counts(self) -> dict[str, int]:
        return {"rows_read": self.rows_read, "rows_dropped": self.rows_dropped}

    @property
    def progress(self) -> dict:
        """Progress metadata committed with these rows, used to detect a replayed batch."""
        return {
            "stream_id": self.stream_id,
            "batch_id": self.batch_id,
            "rows_read": self.rows_read,
        }

    def is_known_to(self, snapshot: Snapshot) -> bool:
        """Return whether an interrupted attempt already committed this batch to `snapshot`."""
        committed = snapshot.progress
        if committed.get("stream_id") != self.stream_id:
            return False
        if (
            committed["batch_id"] == self.batch_id
            and committed.get("rows_read", self.rows_read) != self.rows_read
        ):
            raise ChangedFileError(
                f"files of feed {self.feed.name} have changed since they were stored"
            )
        return committed["batch_id"] >= self.batch_id

    def is_new_to(self, snapshot: Snapshot) -> bool:
        """Return whether this batch has rows with a valid event time and is not yet committed to `snapshot`."""
        return not self.is_known_to(snapshot) and self.rows_read > self.rows_dropped


def has_time_column_header(feed: Feed) -> Column:
    """Check whether the time column holds its own name, ignoring case, separators and surrounding punctuation."""
    name_pattern = feed.time_column.replace("_", "[_ ]?")
    return (
        F.col(feed.time_column).rlike(rf"(?i)\A\W*{name_pattern}\W*\z").eqNullSafe(True)
    )


def trigger(every_seconds: float | None) -> dict:
    """Return options for a processing-time trigger, or for an available-now trigger if no interval is given."""
    return (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )


class Landing:
    """Reader for the files under `<root>/<feed name>/`, uncompressed (`.csv`) or gzipped (`.csv.gz`).

    With `stamped=True`, every row starts with its `row_no` and `landed_at`. Otherwise files contain only the source
    columns, and the arrival columns are generated from the file's modification time and the row's position in it.

    A file whose quoted fields may span lines must be read by a single task. If no field does, `multi_line=False`
    lets Spark split large uncompressed files. Each file may use LF or CRLF line endings. Line breaks inside quotes
    are preserved, except for a lone carriage return at the very end of a CRLF record's last field.

    Each micro-batch reads whole files, limited per feed by `files_per_batch` if set, otherwise by `bytes_per_batch`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        stamped: bool = True,
        multi_line: bool = True,
        bytes_per_batch: int = 64 << 30,
        files_per_batch: int | None = None,
    ):
        self.spark = apply_session_defaults(spark)
        self._root = str(root).rstrip("/")
        self._stamped = stamped
        self._multi_line = multi_line
        limit = (
            ("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else ("maxBytesPerTrigger", bytes_per_batch)
        )
        self._batch_limit = limit

    def folder(self, feed: Feed) -> str:
        return f"{self._root}/{feed.name}"

    def count_files(self, feed: Feed) -> int:
        """Count the feed's files. Raises `UnsupportedFileError` for any file that would not be ingested."""
        if not Directory(self.spark, self.folder(feed)).exists():
            return 0
        is_unsupported = ~F.col("path").rlike(rf"/{feed.name}/[^/]*\.csv(\.gz)?\z")
        listing = self._listing(feed)
        file_count, invalid_path = listing.select(
            F.count("*"), F.min(F.when(is_unsupported, F.col("path")))
        ).first()
        if invalid_path:
            accepted = ".csv files, plain or as .csv.gz, directly in its folder"
            raise UnsupportedFileError(
                f"feed {feed.name} accepts only {accepted}, not {invalid_path}"
            )
        # Zero-byte files have no row in the listing. A stream would mark them as processed and miss later writes.
        if file_count < len(listing.inputFiles()):
            raise UnsupportedFileError(
                f"{self.folder(feed)} has an empty file; complete or remove it"
            )
        return file_count

    def read(self, feed: Feed) -> DataFrame:
        """Batch-read the source columns from all of the feed's files."""
        records = _strip_carriage_returns(self._records(self.spark.read, feed), feed)
        return records.where(~F.col("_is_header")).select(*feed.columns)

    def stream(self, feed: Feed) -> DataFrame:
        """Return all rows of a feed as a streaming DataFrame, without the validation done by `follow`.

        `row_no` is null if `stamped=False` or the value is unparseable. `is_garbled` flags malformed arrival columns.
        A missing or unparseable `landed_at` falls back to the file's modification time.
        """
        records = self._arriving_records(feed).where(~F.col("_is_header"))
        if not self._stamped:
            records = records.withColumns(dict.fromkeys(ARRIVAL_COLUMNS, F.lit(None)))
        return _cast_arrival_columns(records).select(
            "row_no",
            F.coalesce("landed_at", F.col("_file_time").cast("timestamp_ntz")).alias(
                "landed_at"
            ),
            ((F.isnull("row_no") | F.isnull("landed_at")) & F.lit(self._stamped)).alias(
                "is_garbled"
            ),
            *feed.columns,
        )

    def follow(
        self,
        feeds: Sequence[Feed],
        checkpoint: str,
        handler: Callable[[list[Delivery]], None],
        every_seconds: float | None = None,
    ) -> StreamingQuery:
        """Start a single streaming query over `feeds` that passes each micro-batch of new files to `handler`.

        Without `every_seconds` the query processes all available files and stops. Progress is committed to
        `checkpoint` after `handler` returns, so `handler` must be idempotent. A file whose header lacks the time
        column fails the query until the file is corrected or removed. The size of every ingested file is also
        tracked in `checkpoint`, and a later size change raises `ChangedFileError`.
        """
        files_read, next_audit = (
            Table(self.spark, f"{checkpoint}/files_read"),
            time.monotonic(),
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            nonlocal next_audit
            if every_seconds and time.monotonic() >= next_audit:
                for feed in feeds:
                    self.count_files(feed)
                self._refuse_changed_files(feeds, files_read.latest())
                next_audit = time.monotonic() + _AUDIT_SECONDS
            # The batch is unpersisted after a few reads, and compressing the cache would cost more than parsing it.
            batch.sparkSession.conf.set(
                "spark.sql.inMemoryColumnarStorage.compressed", "false"
            )
            batch.persist()
            try:
                handler([self._receive(batch, feed, batch_id) for feed in feeds])
                compact_fragmented_partitions(
                    files_read.append(
                        batch.select("_feed", "_file", "_file_size").distinct()
                    )
                )
            finally:
                batch.unpersist()

        records = union_all(map(self._arriving_records, feeds))
        self._refuse_changed_files(feeds, files_read.latest())
        writer = records.writeStream.foreachBatch(process_batch).trigger(
            **trigger(every_seconds)
        )
        return writer.option("checkpointLocation", checkpoint).start()

    def consume(
        self, feed: Feed, checkpoint: str, handler: Callable[[list[Delivery]], None]
    ) -> None:
        """Run `follow` on one feed and block until all available files are processed."""
        if self.count_files(feed):
            self.follow([feed], checkpoint, handler).awaitTermination()

    def _listing(self, feed: Feed) -> DataFrame:
        return self.spark.read.format("binaryFile").load(
            self.folder(feed), recursiveFileLookup=True
        )

    def _refuse_changed_files(
        self, feeds: Sequence[Feed], files_read: Snapshot
    ) -> None:
        if not files_read.exists:
            return
        listings = (
            self._listing(feed).select(
                F.lit(feed.name), "_metadata.file_name", "length"
            )
            for feed in feeds
        )
        current_files = union_all(
            listing.toDF("_feed", "_file", "length") for listing in listings
        )
        if (
            mismatch := current_files.join(files_read.read(), ["_feed", "_file"])
            .where("length != _file_size")
            .first()
        ):
            feed, file, current_size, ingested_size = mismatch
            reason = (
                f"had {ingested_size} bytes when it was read and has {current_size} now"
            )
            raise ChangedFileError(
                f"{self._root}/{feed}/{file} {reason}; restore it, and put new rows in a new file"
            )

    def _arriving_records(self, feed: Feed) -> DataFrame:
        Directory(self.spark, self.folder(feed)).create()
        reader = self.spark.readStream.option(*self._batch_limit).options(
            **_STREAM_OPTIONS
        )
        return self._records(reader, feed)

    def _records(
        self, reader: DataFrameReader | DataStreamReader, feed: Feed
    ) -> DataFrame:
        """Read CSV records as strings, mapping columns by position. Header rows are retained for validation."""
        columns = [*(ARRIVAL_COLUMNS if self._stamped else ()), *feed.columns]
        # A file with CR-only line endings would otherwise be treated as a single header row.
        is_header = has_time_column_header(feed) & ~F.col(columns[-1]).rlike(
            r"\r."
        ).eqNullSafe(True)
        if self._stamped:
            is_header = F.col("row_no").try_cast("bigint").isNull() & is_header
        reader = reader.options(
            **_CSV_OPTIONS, **(_MULTI_LINE_OPTIONS if self._multi_line else {})
        )
        records = reader.csv(
            self.folder(feed), schema=ddl(dict.fromkeys(columns, "STRING"))
        )
        is_blank = F.col(columns[0]).eqNullSafe("\r") & F.isnull(feed.time_column)
        return records.where(~is_blank).withColumns(
            {
                "_feed": F.lit(feed.name),
                "_is_header": is_header,
                "_file": F.col("_metadata.file_name"),
                "_file_size": F.col("_metadata.file_size"),
                "_file_time": F.col("_metadata.file_modification_time"),
                "_split": F.col("_metadata.file_block_start"),
            }
        )

    def _receive(self, batch: DataFrame, feed: Feed, batch_id: int) -> Delivery:
        """Validate and count one feed's rows in a micro-batch."""
        records = batch.where(F.col("_feed") == feed.name)
        records = (
            _cast_arrival_columns(records)
            if self._stamped
            else _generate_arrival_columns(records, batch_id)
        )
        stats = _compute_validation_stats(records, feed).first()
        if stats.headless:
            reason = f"lacks the time column {feed.time_column} in its header"
            raise MissingColumnError(f"{self.folder(feed)}/{stats.headless} {reason}")
        if stats.unstamped:
            reason = "has rows without a readable row_no and landed_at"
            raise MissingColumnError(f"{self.folder(feed)}/{stats.unstamped} {reason}")
        if stats.crlf_files:
            records = _strip_carriage_returns(records, feed)
        log.info(
            "%s batch %d: %d rows, %d without a time",
            feed.name,
            batch_id,
            stats.rows_read,
            stats.rows_dropped,
        )
        return Delivery(
            feed=feed,
            rows=records.where(~F.col("_is_header")).select(
                *ARRIVAL_COLUMNS, *feed.columns
            ),
            stream_id=self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id=batch_id,
            rows_read=stats.rows_read,
            rows_dropped=stats.rows_dropped,
        )


def _compute_validation_stats(records: DataFrame, feed: Feed) -> DataFrame:
    """Compute a one-row summary in a single pass: the first file to fail each check, plus CRLF file and row counts."""
    is_header = F.col("_is_header")
    has_arrival_columns = F.col("row_no").isNotNull() & F.col("landed_at").isNotNull()
    file_stats = records.groupBy("_file").agg(
        F.bool_or(is_header).alias("has_header"),
        F.bool_and(is_header | has_arrival_columns).alias("is_stamped"),
        F.bool_or(_is_crlf_header(feed)).alias("is_crlf"),
        F.count_if(~is_header).alias("rows_read"),
        F.count(feed.event_time()).alias("rows_timed"),
    )
    return file_stats.select(
        F.min(F.when(~F.col("has_header"), F.col("_file"))).alias("headless"),
        F.min(F.when(~F.col("is_stamped"), F.col("_file"))).alias("unstamped"),
        F.count_if("is_crlf").alias("crlf_files"),
        total("rows_read").alias("rows_read"),
        (total("rows_read") - total("rows_timed")).alias("rows_dropped"),
    )


def _is_crlf_header(feed: Feed) -> Column:
    return F.col("_is_header") & F.col(feed.columns[-1]).endswith("\r")


def _strip_carriage_returns(records: DataFrame, feed: Feed) -> DataFrame:
    """Strip the trailing carriage return from each record in files whose header ends in CRLF."""
    last_column = feed.columns[-1]
    crlf_files = records.where(_is_crlf_header(feed)).select("_file").distinct()
    stripped = F.nullif(F.regexp_replace(last_column, r"\r\z", ""), F.lit(""))
    flagged_records = lookup_join(
        records, crlf_files.withColumn("_is_crlf", F.lit(True)), ["_file"]
    )
    return flagged_records.withColumn(
        last_column, F.when(F.col("_is_crlf"), stripped).otherwise(F.col(last_column))
    )


def _cast_arrival_columns(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            name: F.col(name).try_cast(data_type)
            for name, data_type in ARRIVAL_COLUMNS.items()
        }
    )


def _generate_arrival_columns(records: DataFrame, batch_id: int) -> DataFrame:
    """Generate `row_no` in batch, file and line order, and set `landed_at` to the file's modification time.

    A task reads each file split sequentially, so its IDs are consecutive and `row_no` is deterministic on retry.
    """
    split_key = ["_file_time", "_file", "_split"]
    records = records.withColumn("_id", F.monotonically_increasing_id())
    split_stats = records.groupBy(split_key).agg(
        F.min("_id").alias("first_id"), F.count("*").alias("size")
    )
    # The unpartitioned window only processes one row per file split in the batch.
    preceding_row_count = F.sum("size").over(Window.orderBy(split_key)) - F.col("size")
    offsets = split_stats.select(
        *split_key, (preceding_row_count - F.col("first_id")).alias("_offset")
    )
    return lookup_join(records, offsets, split_key).withColumns(
        {
            "row_no": F.col("_offset")
            + F.col("_id")
            + (GENERATED_ROW_NO_OFFSET + batch_id * _ROWS_PER_BATCH),
            "landed_at": F.col("_file_time").cast("timestamp_ntz"),
        }
    )
