"""The lake catalog: table names, storage locations and consistent multi-table snapshots for readers."""

from pyspark.sql import SparkSession

from tillhouse.model.bronze import raw_schema
from tillhouse.model.facts import CUSTOMER_VERSION_COLUMNS
from tillhouse.model.silver import CLEANING_RULES
from tillhouse.session import apply_session_defaults
from tillhouse.sources.feeds import FEEDS, ONLINE, POS, SHIPMENTS, WAREHOUSE, Feed
from tillhouse.sources.files import Journal
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.sources.table import (
    COMPACTION_WRITE_THRESHOLD,
    KEY_BUCKETS,
    Snapshot,
    Table,
)


def raw_table(feed: Feed) -> str:
    return f"bronze_{feed.name}"


def untimed_table(feed: Feed) -> str:
    """Return the table name for rows that have no raw table partition because their timestamp cannot be parsed."""
    return f"bronze_{feed.name}_untimed"


def quality_table(feed: Feed, subject: str) -> str:
    """Return the name of a feed's data quality table. `subject` is one of `FEED_QUALITY_SUBJECTS`."""
    return f"quality_{feed.name}_{subject}"


def clean_table(feed: Feed) -> str:
    return f"silver_{feed.name}"


DIM_PRODUCT = "gold_dim_product"
DIM_CUSTOMER = "gold_dim_customer"
DIM_DATE = "gold_dim_date"
FACT_SALES = "gold_fact_sales"
FACT_INVENTORY = "gold_fact_inventory"
FACT_SHIPMENTS = "gold_fact_shipments"
KPI_SUMMARY = "gold_kpi_summary"

CALENDAR = "gold_dim_date_continuous"
DASHBOARD = "mart_dashboard"
DAILY_REVENUE = "mart_daily_revenue"
ORDER_STATUS = "mart_order_status"
STOCK_LEVELS = "mart_stock_levels"
FEED_HEALTH = "quality_feed_health"
QUARANTINE = "quality_quarantine"
FEED_QUALITY_SUBJECTS = ("quarantine", "conformance", "faults")

RAW_TABLES = tuple(map(raw_table, FEEDS))
CLEAN_TABLES = tuple(map(clean_table, FEEDS))
DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER, DIM_DATE)
FACTS = (FACT_SALES, FACT_INVENTORY, FACT_SHIPMENTS)
STAR_TABLES = (*DIMENSIONS, *FACTS, KPI_SUMMARY)
OTHER_TABLES = (
    CALENDAR,
    DASHBOARD,
    DAILY_REVENUE,
    ORDER_STATUS,
    STOCK_LEVELS,
    FEED_HEALTH,
    QUARANTINE,
)
QUALITY_TABLES = tuple(
    quality_table(feed, subject) for subject in FEED_QUALITY_SUBJECTS for feed in FEEDS
)
TABLES = (
    *RAW_TABLES,
    *map(untimed_table, FEEDS),
    *CLEAN_TABLES,
    *STAR_TABLES,
    *OTHER_TABLES,
    *QUALITY_TABLES,
)

_DAILY_TABLES = {*RAW_TABLES, *CLEAN_TABLES, *FACTS, ORDER_STATUS}
_BUCKETING = {
    DIM_PRODUCT: {"bucketed_by": ["product_id"]},
    DIM_CUSTOMER: {"bucketed_by": ["customer_id"], "kept_apart": "is_current"},
    STOCK_LEVELS: {"bucketed_by": ["product_id"]},
    **{
        quality_table(feed, "quarantine"): {"bucketed_by": ["subject"]}
        for feed in FEEDS
    },
}
_INDEXES = {
    clean_table(ONLINE): [("customer_id",), ("invoice_id",)],
    clean_table(POS): [("customer_id",)],
    clean_table(WAREHOUSE): [("log_id",)],
    clean_table(SHIPMENTS): [("invoice_id",)],
    FACT_SALES: [("invoice_id",), CUSTOMER_VERSION_COLUMNS],
}
_SCHEMAS = {
    **{raw_table(feed): raw_schema(feed) for feed in FEEDS},
    **{untimed_table(feed): feed.layout() for feed in FEEDS},
    **{clean_table(feed): CLEANING_RULES[feed.name].ddl for feed in FEEDS},
}


class Lake:
    """Catalog of the tables under `root`. For example, `silver_pos` is stored at `<root>/silver/pos`.

    Without a root, the lake is temporary: it uses the shared checkpoint folder and lasts until the application ends.

    New dimensions and indexes use `key_buckets` buckets; choose about one per gigabyte of the largest. A
    partition is compacted after `crowded_writes` loads. A lake that is loaded only once need not be `indexed`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        *,
        key_buckets: int = KEY_BUCKETS,
        crowded_writes: int = COMPACTION_WRITE_THRESHOLD,
        indexed: bool = True,
    ):
        self.spark = apply_session_defaults(spark)
        self.root = str(root).rstrip("/") if root else create_scratch_dir(spark)
        self._releases = Journal(spark, f"{self.root}/gold/_releases")
        self._upkeep = {"buckets": key_buckets, "crowded_writes": crowded_writes}
        self._indexes = _INDEXES if indexed else {}

    def table(
        self, name: str, *, daily: bool = False, layout: str | None = None
    ) -> Table:
        """Return a table by name. The options are for custom tables; those in `TABLES` are preconfigured."""
        layer, _, entity = name.partition("_")
        return Table(
            self.spark,
            f"{self.root}/{layer}/{entity}",
            daily=daily or name in _DAILY_TABLES,
            layout=_SCHEMAS.get(name, layout),
            indexed_by=self._indexes.get(name, ()),
            **_BUCKETING.get(name, {}),
            **self._upkeep,
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which has the same lifetime as the stream's target tables."""
        return f"{self.root}/checkpoints/{stream_name}"

    def release(self, snapshots: dict[str, Snapshot]) -> None:
        """Publish these table versions to readers as one consistent release."""
        versions = {name: snapshot.version for name, snapshot in snapshots.items()}
        release_no = self._releases.last_number()
        if not release_no or self._releases.read(release_no) != versions:
            self._releases.write(release_no + 1, versions)

    def released(self) -> dict[str, Snapshot]:
        """Return the snapshots from the last complete star schema refresh, including its upstream clean tables."""
        release_no = self._releases.last_number()
        versions = self._releases.read(release_no) if release_no else {}
        return {
            name: self.table(name).at(version) for name, version in versions.items()
        }

    def published(self) -> dict[str, Snapshot]:
        """Return all readable snapshots: the released star schema and the latest version of every other table."""
        latest_snapshots = {
            name: self.table(name).latest()
            for name in TABLES
            if name not in STAR_TABLES
        }
        return {
            name: snapshot
            for name, snapshot in (self.released() | latest_snapshots).items()
            if snapshot.exists
        }

    def register_views(self) -> list[str]:
        """Register the published tables as temporary views. Each view is pinned to its version until the next call."""
        snapshots = self.published()
        for name, snapshot in snapshots.items():
            snapshot.read().createOrReplaceTempView(name)
        return list(snapshots)
