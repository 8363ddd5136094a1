"""Streaming feed health metrics: hourly volume, invalid row counts and arrival delay for each feed.

Rows are counted on arrival, and later rows never correct those counts. Unlike the flows that load the lake, this
query can therefore keep its state in Spark's state store: one row per feed and hour.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.conditions import all_of
from tillhouse.model.bronze import normalize_raw_values
from tillhouse.model.silver import CLEANING_RULES, map_columns
from tillhouse.operators.compaction import compact_fragmented_partitions
from tillhouse.operators.merge import upsert
from tillhouse.operators.relational import union_all
from tillhouse.plans.lake import FEED_HEALTH, Lake
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.landing import Landing, trigger


def hourly_health(streams: dict[Feed, DataFrame]) -> DataFrame:
    """Aggregate row count, invalid row count and maximum event-to-arrival delay per feed and arrival hour.

    There is no watermark, so late-arriving rows are always counted. State grows by about 35,000 rows per year.
    """
    return (
        union_all(_to_arrival_metrics(rows, feed) for feed, rows in streams.items())
        .groupBy("feed", "landed_hour")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("is_valid")).alias("invalid_rows"),
            F.max("delay_days").alias("max_delay_days"),
        )
    )


def start_health_monitor(
    lake: Lake, landing: Landing, *, every_seconds: float | None = None
) -> StreamingQuery:
    """Start the query that maintains `FEED_HEALTH`. Each micro-batch upserts the hourly metrics that changed."""
    table = lake.table(FEED_HEALTH)

    def upsert_batch(hourly_metrics: DataFrame, _batch_id: int) -> None:
        compact_fragmented_partitions(
            upsert(table, hourly_metrics, ["feed", "landed_hour"])
        )

    health = hourly_health({feed: landing.stream(feed) for feed in FEEDS})
    writer = (
        health.writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .trigger(**trigger(every_seconds))
    )
    return writer.option("checkpointLocation", lake.checkpoint(FEED_HEALTH)).start()


def _to_arrival_metrics(rows: DataFrame, feed: Feed) -> DataFrame:
    rules = CLEANING_RULES[feed.name]
    hour_parts = [
        *(extract("landed_at") for extract in (F.year, F.month, F.day, F.hour)),
        F.lit(0),
        F.lit(0),
    ]
    return map_columns(
        normalize_raw_values(rows, feed), rules, carry=["landed_at", "is_garbled"]
    ).select(
        F.lit(feed.name).alias("feed"),
        F.make_timestamp_ntz(*hour_parts).alias("landed_hour"),
        all_of([*rules.conditions().values(), ~F.col("is_garbled")])
        .eqNullSafe(True)
        .alias("is_valid"),
        F.datediff("landed_at", rules.time_column).alias("delay_days"),
    )
