"""Bronze tables: source rows with a parsed event time and date partition columns, otherwise unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import DATE_PARTITION_COLUMNS, date_parts
from tillhouse.sources.feeds import ARRIVAL_COLUMNS, Feed, require_columns


def raw_schema(feed: Feed) -> str:
    return feed.layout(
        **{feed.time_column: "TIMESTAMP_NTZ"},
        **dict.fromkeys(DATE_PARTITION_COLUMNS, "INT"),
    )


def normalize_raw_values(source_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the event time and convert empty strings to null, since CSV cannot distinguish empty from missing."""
    return source_df.replace("", None, list(feed.columns)).withColumn(
        feed.time_column, feed.event_time()
    )


def to_raw(source_df: DataFrame, feed: Feed) -> DataFrame:
    """Convert source rows to the raw schema. Rows without a valid event time cannot be partitioned and are dropped."""
    expected_columns = [*ARRIVAL_COLUMNS, *feed.columns]
    require_columns(source_df, expected_columns, f"feed {feed.name}")
    return (
        normalize_raw_values(
            source_df.drop(*set(source_df.columns).difference(expected_columns)), feed
        )
        .where(F.col(feed.time_column).isNotNull())
        .withColumns(date_parts(feed.time_column))
    )


def get_invalid_timestamp_rows(source_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that `to_raw` drops, with the event time left as an unparsed string."""
    return source_df.replace("", None, list(feed.columns)).where(
        feed.event_time().isNull()
    )
