"""The four source feeds and their approved schemas."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import (
    DAY_FIRST_DATE,
    ISO_TIME,
    NAMED_MONTH_DATE,
    SLASHED_DATE,
    TimeFormat,
    parse_time,
)
from tillhouse.session import once_per_application

# Ingestion metadata on every row: its arrival sequence number within the feed and its landing timestamp.
ARRIVAL_COLUMNS = {"row_no": "BIGINT", "landed_at": "TIMESTAMP_NTZ"}


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


@dataclass(frozen=True)
class Feed:
    """A source system's CSV schema.

    `columns` is an allow-list in file order. Extra trailing fields are never stored, so a source that starts
    sending PII cannot leak it into the data lake.
    """

    name: str
    archive_table: str
    columns: tuple[str, ...]
    time_column: str
    time_formats: tuple[TimeFormat, ...] = (ISO_TIME,)

    def __post_init__(self) -> None:
        if self.time_column not in self.columns:
            raise MissingColumnError(
                f"feed {self.name} does not approve its time column {self.time_column}"
            )
        if not all(map(str.isidentifier, self.columns)):
            raise ValueError(
                f"the columns of feed {self.name} must be named with letters, digits and underscores"
            )

    @once_per_application
    def event_time(self) -> Column:
        """Parse the event time of a raw row, returning null if it is missing or malformed."""
        return parse_time(F.col(self.time_column), self.time_formats)

    def approving(self, *columns: str) -> "Feed":
        """Return a copy of this feed with `columns` appended to the allow-list."""
        return replace(self, columns=self.columns + columns)

    def layout(self, **type_overrides: str) -> str:
        """Return the feed's schema as DDL. Source columns are STRING unless listed in `type_overrides`."""
        return ddl(
            ARRIVAL_COLUMNS | dict.fromkeys(self.columns, "STRING") | type_overrides
        )


def ddl(column_types: dict[str, str]) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise `MissingColumnError` if `df` is missing any of `columns`."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{source} lacks {', '.join(missing)}; it has {', '.join(df.columns)}"
        )


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


ONLINE = Feed(
    name="online",
    archive_table="web_orders",
    columns=_split_names(
        "invoice_no stock_code description quantity invoice_date unit_price customer_id country city"
        " cost_price initial_stock_level delivery_date"
    ),
    time_column="invoice_date",
)
POS = Feed(
    name="pos",
    archive_table="pos_bills",
    columns=_split_names(
        "bill_no item_code product_name qty bill_date rate loyalty_id nation store_city buy_price"
        " stock_at_hand pay_mode cashier_id shop_tax_rate"
    ),
    time_column="bill_date",
    time_formats=(ISO_TIME, DAY_FIRST_DATE),
)
WAREHOUSE = Feed(
    name="warehouse",
    archive_table="warehouse_logs",
    columns=_split_names(
        "log_id warehouse_code sku_id item_name batch_no movement_type quantity_change event_date"
        " supplier_name country_of_origin package_weight_kg storage_temp_c bin_location"
    ),
    time_column="event_date",
    time_formats=(SLASHED_DATE, NAMED_MONTH_DATE),
)
SHIPMENTS = Feed(
    name="shipments",
    archive_table="shipments",
    columns=_split_names(
        "invoice_id order_timestamp ship_timestamp delivery_timestamp city country"
    ),
    time_column="ship_timestamp",
)

FEEDS = (ONLINE, POS, WAREHOUSE, SHIPMENTS)
SALES_FEEDS = (ONLINE, POS)
