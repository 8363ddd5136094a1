"""Bronze ingestion: append new landing files to the raw tables with exactly-once semantics."""

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import DATE_PARTITION_COLUMNS, partition_date
from tillhouse.model.bronze import to_raw, get_invalid_timestamp_rows
from tillhouse.operators.day_plan import (
    TASK_COLUMN,
    DayPlan,
    is_large_row_count,
    mark_partitioned,
)
from tillhouse.operators.relational import union_all
from tillhouse.plans.lake import Lake, raw_table, untimed_table
from tillhouse.plans.steps import (
    Outcome,
    run_post_load_maintenance,
    run_jobs_concurrently,
)
from tillhouse.quality.numbers import refuse_junk_numbers
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.growing import GrowingFiles
from tillhouse.sources.landing import GENERATED_ROW_NO_OFFSET, Delivery, Landing
from tillhouse.sources.table import Changes, Table

DeliveryListener = Callable[[Delivery], None]


class LostCheckpointError(RuntimeError):
    """The checkpoint of the stream that wrote a raw table is missing, so processed files cannot be identified."""


def repartition_raw_rows(table: Table, raw_df: DataFrame) -> DataFrame:
    """Repartition `raw_df` for writing to the date-partitioned `table`, so each task avoids a small file per day.

    If on-time rows are already clustered by day, as when each file covers one contiguous time range, only the
    remaining rows are shuffled.
    """
    is_on_time = (
        F.datediff("landed_at", partition_date()).between(0, 1).eqNullSafe(True)
    )
    row_partitions_df = raw_df.select(
        is_on_time, partition_date(), F.spark_partition_id()
    ).toDF("is_prompt", "day", "task")
    partition_rollup = (
        row_partitions_df.groupBy(row_partitions_df.columns)
        .count()
        .rollup("is_prompt", "day")
    )
    # Collects at most two rows per calendar day. Rows with a null day are the rollup totals.
    stats = partition_rollup.agg(
        F.sum("count").alias("size"), F.count_distinct("task").alias("tasks")
    ).collect()
    on_time_counts = Counter(
        {row.day: row.size for row in stats if row.day and row.is_prompt}
    )
    late_counts = Counter(
        {row.day: row.size for row in stats if row.day and not row.is_prompt}
    )
    file_count = sum(row.tasks for row in stats if row.is_prompt and row.day)
    task_count = sum(row.tasks for row in stats if row.is_prompt and not row.day)
    if not 0 < file_count <= 2 * (task_count + len(on_time_counts)):
        return (
            _shuffle_by_day(raw_df, on_time_counts + late_counts)
            if is_large_row_count(on_time_counts.total() + late_counts.total())
            else raw_df
        )
    late_df = raw_df.where(~is_on_time)
    late_df = (
        _shuffle_by_day(late_df, late_counts).drop(TASK_COLUMN)
        if is_large_row_count(late_counts.total())
        else table.balanced(late_df)
    )
    return mark_partitioned(raw_df.where(is_on_time).union(late_df))


def _shuffle_by_day(raw_df: DataFrame, row_counts: dict[date, int]) -> DataFrame:
    """Shuffle `raw_df` into write tasks by day. Duplicates from different input partitions may not be co-located."""
    plan = DayPlan("_date", ["row_no", F.spark_partition_id()], row_counts)
    return plan.deal(
        raw_df.withColumn("_date", partition_date()), only_to_write=True
    ).drop("_date")


def store_delivery(lake: Lake, delivery: Delivery, *, strict: bool = False) -> None:
    """Idempotently append a delivery to the raw table, routing rows with invalid timestamps to a separate table."""
    feed = delivery.feed
    raw_snapshot = lake.table(raw_table(feed)).latest()
    untimed_snapshot = lake.table(untimed_table(feed)).latest()
    if raw_snapshot.progress.get("stream_id", delivery.stream_id) != delivery.stream_id:
        raise LostCheckpointError(
            f"{raw_snapshot.table.path} belongs to stream {raw_snapshot.progress['stream_id']}"
        )
    if delivery.is_new_to(raw_snapshot):
        raw_df = to_raw(delivery.rows, feed)
        if strict:
            refuse_junk_numbers(raw_df, feed)
        partitioned_df = repartition_raw_rows(raw_snapshot.table, raw_df)
        run_post_load_maintenance(
            raw_snapshot.commit(
                "append",
                partitioned_df,
                progress=delivery.progress,
                metrics=delivery.counts,
            )
        )
    if delivery.rows_dropped and not delivery.is_known_to(untimed_snapshot):
        run_post_load_maintenance(
            untimed_snapshot.commit(
                "append",
                get_invalid_timestamp_rows(delivery.rows, feed),
                progress=delivery.progress,
            )
        )


def _make_delivery_handler(
    lake: Lake, strict: bool, on_stored: DeliveryListener | None
) -> Callable[[list[Delivery]], None]:
    def handle_batch(deliveries: list[Delivery]) -> None:
        (delivery,) = deliveries
        store_delivery(lake, delivery, strict=strict)
        if on_stored:
            on_stored(delivery)

    return handle_batch


def start_ingest(
    lake: Lake,
    landing: Landing,
    feed: Feed,
    *,
    every_seconds: float | None = None,
    strict: bool = False,
    on_stored: DeliveryListener | None = None,
) -> StreamingQuery:
    """Start the stream from a feed's landing folder to its raw table.

    `strict` rejects a batch with invalid values in a numeric column. `on_stored` is called for each
    batch once its rows are committed; if it raises, the stream stops and replays that batch on restart.
    """
    return landing.follow(
        [feed],
        lake.checkpoint(raw_table(feed)),
        _make_delivery_handler(lake, strict, on_stored),
        every_seconds,
    )


def ingest(
    lake: Lake,
    landing: Landing | GrowingFiles,
    feeds: Sequence[Feed] = FEEDS,
    *,
    strict: bool = False,
    on_stored: DeliveryListener | None = None,
) -> list[Outcome]:
    """Ingest the available data for all feeds concurrently. A failing feed does not block the others."""

    def ingest_feed(feed: Feed) -> Outcome:
        counts = Counter(rows_read=0, rows_dropped=0)

        def update_counts(delivery: Delivery) -> None:
            counts.update(delivery.counts)
            if on_stored:
                on_stored(delivery)

        table_name = raw_table(feed)
        landing.consume(
            feed,
            lake.checkpoint(table_name),
            _make_delivery_handler(lake, strict, update_counts),
        )
        return Outcome(
            table_name,
            lake.table(table_name).latest(),
            skipped=not counts["rows_read"],
            counts=dict(counts),
        )

    return run_jobs_concurrently(
        lake.spark, {raw_table(feed): partial(ingest_feed, feed) for feed in feeds}
    )


def ingest_report(results: Sequence[Outcome]) -> DataFrame:
    """Report rows read, rows dropped and the resulting raw table size for each feed of a successful `ingest`."""
    return union_all(
        result.snapshot.read().select(
            F.lit(result.table.removeprefix("bronze_")).alias("feed"),
            *(
                F.lit(count).cast("bigint").alias(name)
                for name, count in result.counts.items()
            ),
            F.count("*").alias("table_rows"),
            F.lit(len(result.snapshot.days)).cast("bigint").alias("table_days"),
        )
        for result in results
    )


def raw_partition_report(lake: Lake, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Report the row count, distinct row count and latest landing time per feed and date partition."""
    raw_df = union_all(
        lake.table(raw_table(feed)).read().withColumn("feed", F.lit(feed.name))
        for feed in feeds
    )
    return raw_df.groupBy("feed", *DATE_PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("row_no").alias("distinct_rows"),
        F.max("landed_at").alias("last_landed_at"),
    )


def appended_records_report(feed: Feed, changes: Changes) -> DataFrame:
    """Report the count, record number range and text length of records appended from a growing file, per day."""
    lengths = (
        F.coalesce(F.length(name), F.lit(0))
        for name in feed.columns
        if name != feed.time_column
    )
    record_no = (F.col("row_no") - GENERATED_ROW_NO_OFFSET).alias("record_no")
    text_length = sum(lengths).alias("text_length")
    net_changes_df = (
        changes.signed_rows()
        .groupBy(*DATE_PARTITION_COLUMNS, record_no, text_length)
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        net_changes_df.where("weight > 0")
        .groupBy(F.lit(feed.name).alias("feed"), *DATE_PARTITION_COLUMNS)
        .agg(
            F.sum("weight").alias("row_count"),
            F.min("record_no").alias("first_record_no"),
            F.max("record_no").alias("last_record_no"),
            F.sum("text_length").alias("text_length"),
        )
    )
