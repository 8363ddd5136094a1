"""Backlog and late-data reports for consumers that track their progress with a high-water mark."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import MIN_DATE, midnight
from tillhouse.model.bronze import to_raw
from tillhouse.operators.relational import latest_per_key, lookup_join, union_all
from tillhouse.sources.archive import Archive
from tillhouse.sources.feeds import FEEDS, SALES_FEEDS, Feed


def consumer_backlog_report(
    ledger: DataFrame, rows_by_feed: dict[Feed, DataFrame]
) -> DataFrame:
    """Report the unread rows and the resume position for each consumer and feed in the ledger.

    The latest checkpoint applies even if an earlier one has a higher watermark, because that is how a reload is requested.
    """
    checkpoints = ledger.where(F.col("feed").isin([feed.name for feed in rows_by_feed]))
    latest_checkpoints = latest_per_key(
        checkpoints, ["consumer", "feed"], ["saved_at", "read_through"]
    )
    landed_rows = union_all(
        rows.select(F.lit(feed.name).alias("feed"), "landed_at", "row_no")
        for feed, rows in rows_by_feed.items()
    )
    # With one watermark per consumer and feed, this set does not grow with the data. One scan of a feed covers them all.
    watermarks = latest_checkpoints.select(
        F.collect_set(F.struct("feed", "read_through"))
    ).scalar()
    feed_watermarks = F.filter(
        "marks", lambda watermark: watermark.feed == F.col("feed")
    )
    backlog = (
        landed_rows.withColumn("marks", watermarks)
        .withColumn("read_through", F.explode(feed_watermarks["read_through"]))
        .where(F.isnull("read_through") | (F.col("landed_at") > F.col("read_through")))
        .groupBy("feed", "read_through")
        .agg(
            F.count("*").alias("rows"),
            F.min("row_no").alias("first_new_row_no"),
            F.max("landed_at").alias("newest"),
        )
    )
    return lookup_join(latest_checkpoints, backlog, ["feed", "read_through"]).select(
        "consumer",
        "feed",
        "read_through",
        F.col("rows").isNotNull().alias("has_updates"),
        F.coalesce("rows", F.lit(0)).alias("new_rows"),
        "first_new_row_no",
        F.coalesce("newest", "read_through").alias("next_read_through"),
    )


def late_rows_by_load(raw_tables: dict[Feed, DataFrame]) -> DataFrame:
    """Count the late-arriving rows that an event-time high-water mark would drop, per daily load and feed.

    The high-water mark is the maximum event time across all feeds in earlier daily loads.
    """
    load_date = F.col("landed_at").cast("date").alias("load_date")
    events = union_all(
        raw.select(
            load_date,
            F.lit(feed.name).alias("feed"),
            F.col(feed.time_column).alias("event_time"),
        )
        for feed, raw in raw_tables.items()
    )
    # One row per calendar day, so the unpartitioned window and the broadcast are both small.
    prior_loads_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = F.coalesce(F.max("newest").over(prior_loads_window), midnight(MIN_DATE))
    loads = events.groupBy("load_date").agg(F.max("event_time").alias("newest"))
    is_late = F.col("event_time") <= F.col("high_water_mark")
    return (
        events.join(
            F.broadcast(loads.select("load_date", watermark.alias("high_water_mark"))),
            "load_date",
        )
        .groupBy("load_date", "feed", "high_water_mark")
        .agg(
            F.count_if(~is_late).alias("accepted_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.min(F.when(is_late, F.col("event_time"))).alias("oldest_late"),
        )
    )


def changed_sources(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report which feeds have new data for each consumer in the archive's ledger."""
    archive = Archive(spark, archive_dir)
    return consumer_backlog_report(
        archive.table("load_ledger"), {feed: archive.feed(feed) for feed in FEEDS}
    )


def late_data_policy(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report how many sales rows a high-water mark would skip in each load."""
    archive = Archive(spark, archive_dir)
    return late_rows_by_load(
        {feed: to_raw(archive.feed(feed), feed) for feed in SALES_FEEDS}
    )
