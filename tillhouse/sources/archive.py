"""The feed archive: a directory with one Parquet table per feed, containing all raw rows as delivered."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import midnight
from tillhouse.session import apply_session_defaults
from tillhouse.sources.feeds import ARRIVAL_COLUMNS, Feed, require_columns


class Archive:
    """Reader for the archive tables, optionally filtered to rows with `since <= landed_at < until`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        since: date | None = None,
        until: date | None = None,
    ):
        self.spark = apply_session_defaults(spark)
        self._folder = str(path).rstrip("/")
        self._since = since
        self._until = until

    def feed(self, feed: Feed) -> DataFrame:
        """Read a feed with its approved schema. Columns added after a file was written are null for that file."""
        return self._in_period(
            self.spark.read.schema(feed.layout()).parquet(
                self._path(feed.archive_table)
            )
        )

    def checked_feed(self, feed: Feed) -> DataFrame:
        """Validate and read a feed, so that a missing time column fails the load instead of dropping every row."""
        name = feed.archive_table
        require_columns(
            self.table(name), [*ARRIVAL_COLUMNS, feed.time_column], self._path(name)
        )
        return self.feed(feed)

    def table(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self._in_period(self.spark.read.parquet(self._path(name)))

    def split(self, cutoffs: Sequence[date]) -> list["Archive"]:
        """Split the archive by landing time. Each cutoff is an exclusive end date; the last part has the remainder."""
        periods = pairwise([self._since, *cutoffs, self._until])
        return [
            Archive(self.spark, self._folder, since=since, until=until)
            for since, until in periods
        ]

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def _in_period(self, df: DataFrame) -> DataFrame:
        if self._since:
            df = df.where(F.col("landed_at") >= midnight(self._since))
        if self._until:
            df = df.where(F.col("landed_at") < midnight(self._until))
        return df
