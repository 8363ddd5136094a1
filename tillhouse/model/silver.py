"""Silver tables: typed, validated, conformed and deduplicated by business key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import all_of
from tillhouse.functions.keys import UNKNOWN
from tillhouse.functions.numbers import (
    AMOUNT_TYPE,
    NUMBER_TYPE,
    line_amount,
    number,
    whole_number,
)
from tillhouse.functions.text import (
    canonical,
    has_cancel_mark,
    fill_missing,
    without_cancel_mark,
)
from tillhouse.functions.times import DATE_PARTITION_COLUMNS, date_parts, parse_time
from tillhouse.operators.day_plan import (
    TASK_COLUMN,
    DayPlan,
    repartition_by_key,
    plan_across_days,
    plan_days,
)
from tillhouse.operators.relational import latest_per_key
from tillhouse.session import once_per_application
from tillhouse.sources.feeds import (
    ARRIVAL_COLUMNS,
    ONLINE,
    POS,
    SHIPMENTS,
    WAREHOUSE,
    Feed,
    ddl,
)


class ColumnMapping(NamedTuple):
    """The raw source column and the transformation that produce a silver column."""

    column: str
    rule: Callable[[Column], Column] = lambda value: value


@dataclass(frozen=True, eq=False)
class Cleaning:
    """Rules for transforming a feed's raw rows into its silver table, whose schema is `layout`.

    `derived` columns and `requirements` are expressions over the columns in `mapping`. A row's rejection reason is
    the name of the first requirement it fails. Valid rows are deduplicated by `key`, keeping the row with the
    highest `precedence`.
    """

    feed: Feed
    layout: dict[str, str]
    mapping: dict[str, ColumnMapping]
    time_column: str
    key: tuple[str, ...]
    precedence: tuple[str, ...]
    derived: dict[str, Callable[[], Column]] = field(default_factory=dict)
    requirements: dict[str, Callable[[], Column]] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ddl(self.layout | dict.fromkeys(DATE_PARTITION_COLUMNS, "INT"))

    @property
    def key_fixes_day(self) -> bool:
        """Whether all rows with the same key fall in the same date partition."""
        return self.time_column in self.key

    @property
    def sort_key(self) -> list[str]:
        """The key columns with the timestamp first, because Spark sorts fastest when the leading column rarely ties."""
        return sorted(self.key, key=lambda name: name != self.time_column)

    def conditions(self) -> dict[str, Column]:
        """Return the validation checks for a mapped row, keyed by rejection reason."""
        feed_checks = {
            reason: requirement() for reason, requirement in self.requirements.items()
        }
        return {"bad_time": F.col(self.time_column).isNotNull()} | feed_checks

    def corrected(self, **mapping: ColumnMapping) -> "Cleaning":
        """Return a copy of these rules with the given column mappings overridden."""
        return replace(self, mapping=self.mapping | mapping)

    def unused_columns(self, raw_df: DataFrame) -> list[str]:
        """Return the source columns of `raw_df` that no mapping reads."""
        known_columns = {
            *(source.column for source in self.mapping.values()),
            *ARRIVAL_COLUMNS,
            *DATE_PARTITION_COLUMNS,
        }
        return [name for name in raw_df.columns if name not in known_columns]

    def added_columns(self, raw_df: DataFrame) -> list[str]:
        """Return the source columns of `raw_df` added by approved schema changes since these rules were written."""
        return [
            name
            for name in self.unused_columns(raw_df)
            if name not in self.feed.columns
        ]


def _clean_description(text: Column) -> Column:
    return canonical(fill_missing(text, UNKNOWN))


def _clean_customer_id(text: Column) -> Column:
    return F.trim(fill_missing(text, UNKNOWN))


def _amount() -> Column:
    return line_amount(F.col("quantity"), F.col("unit_price"))


def _has_invoice() -> Column:
    return F.col("invoice_id") != ""


def _has_price() -> Column:
    return F.col("unit_price") > 0


LINE_KEY = ("invoice_id", "product_id", "quantity", "order_timestamp")

_SALES_SCHEMA = {
    "row_no": "BIGINT",
    "invoice_id": "STRING",
    "product_id": "STRING",
    "product_description": "STRING",
    "quantity": "INT",
    "order_timestamp": "TIMESTAMP_NTZ",
    "unit_price": NUMBER_TYPE,
    "customer_id": "STRING",
    "country": "STRING",
    "source_channel": "STRING",
    "total_amount": AMOUNT_TYPE,
    "cost_price": NUMBER_TYPE,
    "is_cancelled": "BOOLEAN",
    "city": "STRING",
}

ONLINE_CLEANING = Cleaning(
    feed=ONLINE,
    layout=_SALES_SCHEMA,
    mapping={
        "invoice_id": ColumnMapping("invoice_no", without_cancel_mark),
        "product_id": ColumnMapping("stock_code", canonical),
        "product_description": ColumnMapping("description", _clean_description),
        "quantity": ColumnMapping("quantity", whole_number),
        "order_timestamp": ColumnMapping("invoice_date"),
        "unit_price": ColumnMapping("unit_price", number),
        "customer_id": ColumnMapping("customer_id", _clean_customer_id),
        "country": ColumnMapping("country", F.trim),
        "cost_price": ColumnMapping("cost_price", number),
        "is_cancelled": ColumnMapping("invoice_no", has_cancel_mark),
    },
    # The city of an online sale comes from its shipment, not from the order address.
    derived={
        "source_channel": lambda: F.lit("Online"),
        "total_amount": _amount,
        "city": lambda: F.lit(UNKNOWN),
    },
    requirements={"missing_invoice": _has_invoice, "bad_price": _has_price},
    time_column="order_timestamp",
    key=LINE_KEY,
    precedence=("row_no",),
)

POS_CLEANING = Cleaning(
    feed=POS,
    layout=_SALES_SCHEMA,
    mapping={
        "invoice_id": ColumnMapping("bill_no", F.trim),
        "product_id": ColumnMapping("item_code", canonical),
        "product_description": ColumnMapping("product_name", _clean_description),
        "quantity": ColumnMapping("qty", whole_number),
        "order_timestamp": ColumnMapping("bill_date"),
        "unit_price": ColumnMapping("rate", number),
        "customer_id": ColumnMapping("loyalty_id", _clean_customer_id),
        "country": ColumnMapping("nation", F.trim),
        "cost_price": ColumnMapping("buy_price", number),
        "city": ColumnMapping("store_city", F.trim),
    },
    derived={
        "source_channel": lambda: F.lit("Store"),
        "total_amount": _amount,
        "is_cancelled": lambda: F.col("quantity") < 0,
    },
    requirements={
        "missing_invoice": _has_invoice,
        "bad_quantity": lambda: F.col("quantity").isNotNull(),
        "bad_price": _has_price,
    },
    time_column="order_timestamp",
    key=LINE_KEY,
    precedence=("row_no",),
)

WAREHOUSE_CLEANING = Cleaning(
    feed=WAREHOUSE,
    layout={
        "row_no": "BIGINT",
        "log_id": "STRING",
        "warehouse_id": "STRING",
        "product_id": "STRING",
        "product_name": "STRING",
        "batch_id": "STRING",
        "movement_type": "STRING",
        "qty_change": "INT",
        "log_timestamp": "TIMESTAMP_NTZ",
        "supplier": "STRING",
        "weight_kg": "DOUBLE",
    },
    mapping={
        "log_id": ColumnMapping("log_id"),
        "warehouse_id": ColumnMapping("warehouse_code"),
        "product_id": ColumnMapping("sku_id", canonical),
        "product_name": ColumnMapping("item_name", canonical),
        "batch_id": ColumnMapping("batch_no"),
        "movement_type": ColumnMapping("movement_type", canonical),
        "qty_change": ColumnMapping("quantity_change", whole_number),
        "log_timestamp": ColumnMapping("event_date"),
        "supplier": ColumnMapping("supplier_name"),
        "weight_kg": ColumnMapping(
            "package_weight_kg", lambda text: number(text).cast("double")
        ),
    },
    requirements={"missing_product": lambda: F.col("product_id").isNotNull()},
    time_column="log_timestamp",
    key=("log_id",),
    precedence=("log_timestamp", "row_no"),
)

SHIPMENTS_CLEANING = Cleaning(
    feed=SHIPMENTS,
    layout={
        "row_no": "BIGINT",
        "invoice_id": "STRING",
        "ship_timestamp": "TIMESTAMP_NTZ",
        "delivery_timestamp": "TIMESTAMP_NTZ",
        "city": "STRING",
        "country": "STRING",
    },
    mapping={
        "invoice_id": ColumnMapping("invoice_id", without_cancel_mark),
        "ship_timestamp": ColumnMapping("ship_timestamp"),
        "delivery_timestamp": ColumnMapping("delivery_timestamp", parse_time),
        "city": ColumnMapping("city", F.trim),
        "country": ColumnMapping("country", F.trim),
    },
    time_column="ship_timestamp",
    key=("invoice_id",),
    precedence=("ship_timestamp", "row_no"),
)

CLEANING_RULES = {
    rules.feed.name: rules
    for rules in (ONLINE_CLEANING, POS_CLEANING, WAREHOUSE_CLEANING, SHIPMENTS_CLEANING)
}


def map_columns(
    raw_df: DataFrame, rules: Cleaning, carry: Sequence[str] = ()
) -> DataFrame:
    """Apply the column mappings to every raw row, valid or not, and append the raw columns in `carry`."""
    return raw_df.select("row_no", *_mapped_columns(rules), *carry)


def plan_cleaning_partitions(raw_df: DataFrame, rules: Cleaning) -> DayPlan | None:
    """Return a partitioning plan for cleaning and writing `raw_df`, or None if its size or key skew rules one out."""
    build_plan = plan_days if rules.key_fixes_day else plan_across_days
    return build_plan(map_columns(raw_df, rules), rules.time_column, rules.sort_key)


def clean(
    raw_df: DataFrame,
    rules: Cleaning,
    carry: Sequence[str] = (),
    plan: DayPlan | None = None,
) -> DataFrame:
    """Map, validate and deduplicate `raw_df`. Columns in `carry` are passed through from the row kept for each key.

    Invalid rows rank last and are dropped after ranking: an earlier filter would be pushed down below the
    mapping and parse every field twice. Derived and partition columns are computed after the shuffle, so a raw
    row with missing partition values still lands in the right partition. With a `plan`, that shuffle also serves
    the date-partitioned write and the output keeps `TASK_COLUMN`, unless a key can move between dates.
    """
    mapped_df = map_columns(raw_df, rules, carry).withColumn(
        "_is_valid", _is_valid(rules)
    )
    if plan:
        mapped_df = (
            plan.deal(mapped_df)
            if rules.key_fixes_day
            else repartition_by_key(mapped_df, rules.sort_key, plan.size)
        )
    task_columns = [TASK_COLUMN] if plan else []
    deduped_df = latest_per_key(
        mapped_df, [*rules.sort_key, *task_columns], ["_is_valid", *rules.precedence]
    ).where("_is_valid")
    return deduped_df.select(
        *_table_columns(rules), *carry, *(task_columns if rules.key_fixes_day else [])
    )


def union_sales_channels(online_df: DataFrame, pos_df: DataFrame) -> DataFrame:
    """Union the silver online and POS sales lines, keeping only their common columns."""
    unshared_columns = set(online_df.columns).symmetric_difference(pos_df.columns)
    return online_df.drop(*unshared_columns).unionByName(pos_df.drop(*unshared_columns))


@once_per_application
def _mapped_columns(rules: Cleaning) -> list[Column]:
    return [
        source.rule(F.col(source.column)).alias(name)
        for name, source in rules.mapping.items()
    ]


@once_per_application
def _is_valid(rules: Cleaning) -> Column:
    return all_of(rules.conditions().values())


@once_per_application
def _table_columns(rules: Cleaning) -> list[Column]:
    computed = {name: derive() for name, derive in rules.derived.items()} | date_parts(
        rules.time_column
    )
    return [
        computed[name].alias(name) if name in computed else F.col(name)
        for name in (*rules.layout, *DATE_PARTITION_COLUMNS)
    ]
