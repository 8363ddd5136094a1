"""The product, customer and date dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN, customer_key, surrogate_key
from tillhouse.functions.times import (
    MIN_DATE,
    DATE_PARTITION_COLUMNS,
    date_key,
    midnight,
    partition_date,
)
from tillhouse.operators.day_plan import (
    is_large_row_count,
    repartition_by_key,
    find_hot_keys,
    get_task_columns,
)
from tillhouse.operators.history import Aggregations, build_agg_columns, versions
from tillhouse.operators.relational import latest_per_key, union_all

# Source systems for product names, highest priority first: warehouse, stores, web shop.
PRODUCT_SYSTEMS = ("WMS", "POS", "ERP")
ADDRESS_COLUMNS = ("city", "country")
CUSTOMER_VERSION_KEY = ("customer_id", "valid_from")
# Silver sales columns required to build the customer dimension.
OBSERVATION_COLUMNS = (
    "customer_id",
    "order_timestamp",
    *ADDRESS_COLUMNS,
    "source_channel",
    "row_no",
)

_SATURDAY, _SUNDAY = 5, 6


def get_sales_product_names(sales: DataFrame) -> DataFrame:
    """Return the silver sales lines that have a product ID, tagged with their source system."""
    source_system = F.when(F.col("source_channel") == "Online", "ERP").otherwise("POS")
    return sales.where(F.col("product_id").isNotNull()).withColumn(
        "source_system", source_system
    )


def get_warehouse_product_names(movements: DataFrame) -> DataFrame:
    """Rename the warehouse product name column to match the sales schema and add the source system."""
    renamed_df = movements.withColumnRenamed("product_name", "product_description")
    return renamed_df.withColumn("source_system", F.lit("WMS"))


def get_product_names(sales: DataFrame, movements: DataFrame) -> DataFrame:
    """Union the product names from all three source systems, without deduplicating."""
    return union_all(
        [get_sales_product_names(sales), get_warehouse_product_names(movements)]
    )


def product_dimension(names: DataFrame, **measures: Column) -> DataFrame:
    """Build one row per product, using the minimum description from its highest-priority source system.

    The output is also valid input, so new names can be ranked against an existing dimension.
    `measures` are additional sums per product, for reports that would otherwise scan their input twice.
    """
    source_priority = F.find_in_set("source_system", F.lit(",".join(PRODUCT_SYSTEMS)))
    preferred_name = F.min(
        F.struct(
            source_priority,
            F.isnull("product_description"),
            "product_description",
            "source_system",
        )
    )
    # A minimum over strings forces a sort-based aggregation, so reduce the input to its few distinct names first.
    distinct_names = names.groupBy(
        "product_id", "product_description", "source_system"
    ).agg(F.count("*"), *(F.sum(value).alias(name) for name, value in measures.items()))
    return (
        distinct_names.groupBy("product_id")
        .agg(
            preferred_name.alias("best"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select(
            surrogate_key("product_id").alias("product_key"),
            "product_id",
            "best.product_description",
            "best.source_system",
            *measures,
        )
    )


def customer_observations(
    sales: DataFrame, totals: Aggregations | None = None
) -> DataFrame:
    """Return one address per customer and order timestamp, preferring POS over online, then the highest `row_no`.

    All sales without a customer collapse into one observation of the unknown member. `totals` specifies
    additional columns of `sales` to aggregate.
    """
    observed_columns = {
        "valid_from": F.col("order_timestamp"),
        "city": F.col("city"),
        "country": F.col("country"),
        "source": F.when(F.col("source_channel") == "Online", "Online").otherwise(
            "POS"
        ),
    }
    is_known = F.col("customer_id") != UNKNOWN
    defaults = _unknown_member()
    task_columns = get_task_columns(sales)
    preferred_address = F.max(
        F.struct(F.col("source") == "POS", "row_no", *ADDRESS_COLUMNS, "source")
    )
    return (
        sales.withColumns(
            {
                name: F.when(is_known, value).otherwise(defaults[name])
                for name, value in observed_columns.items()
            }
        )
        .groupBy("valid_from", "customer_id", *task_columns)
        .agg(preferred_address.alias("winner"), *build_agg_columns(totals or {}))
        .select(
            *CUSTOMER_VERSION_KEY,
            "winner.city",
            "winner.country",
            "winner.source",
            *(totals or ()),
            *task_columns,
        )
    )


def build_address_versions(
    observations: DataFrame, totals: Aggregations | None = None
) -> DataFrame:
    """Build an SCD Type 2 version for each customer's first address and every change, including back to an earlier one."""
    return versions(observations, "customer_id", ADDRESS_COLUMNS, totals)


def to_customer_dimension_rows(history: DataFrame) -> DataFrame:
    """Project address versions onto the customer dimension schema."""
    key = customer_key(*CUSTOMER_VERSION_KEY).alias("customer_key")
    return history.select(
        key,
        "customer_id",
        *ADDRESS_COLUMNS,
        "source",
        "valid_from",
        "valid_to",
        "is_current",
    )


def build_customer_dimension(sales: DataFrame) -> DataFrame:
    """Build the full address history, including the unknown member even if no sale references it."""
    observations = customer_observations(sales.where(F.col("customer_id") != UNKNOWN))
    unknown_member = (
        sales.sparkSession.range(0, 1, numPartitions=1)
        .withColumns(_unknown_member())
        .drop("id")
    )
    return to_customer_dimension_rows(
        build_address_versions(observations.unionByName(unknown_member))
    )


def build_customer_dimension_partitioned(sales: DataFrame) -> DataFrame:
    """Build the customer dimension from persisted `sales`, shuffling large inputs only once, by customer.

    Hot customers, with too many sales for one task, fall back to the per-day windows of `build_customer_dimension`.
    """
    row_count = sales.count()
    customer_id = F.col("customer_id")
    if not is_large_row_count(row_count):
        return build_customer_dimension(sales)
    known_sales = sales.where(customer_id != UNKNOWN).select(*OBSERVATION_COLUMNS)
    is_hot = customer_id.isin(
        [
            hot_key
            for (hot_key,) in find_hot_keys(known_sales, ["customer_id"]).collect()
        ]
    )
    observations = customer_observations(
        repartition_by_key(known_sales.where(~is_hot), ["customer_id"], row_count)
    )
    return to_customer_dimension_rows(build_address_versions(observations)).union(
        build_customer_dimension(known_sales.where(is_hot))
    )


def get_latest_addresses(history: DataFrame) -> DataFrame:
    """Return each customer's latest address. Observations and the versions built from them give the same result."""
    return latest_per_key(history, ["customer_id"], ["valid_from"]).select(
        "customer_id", *ADDRESS_COLUMNS
    )


def build_date_dimension(sales: DataFrame) -> DataFrame:
    """Build one row per date with sales. Saturday is a trading day, so only Sunday counts as weekend."""
    sales_dates = (
        sales.select(*DATE_PARTITION_COLUMNS)
        .distinct()
        .select(partition_date().alias("full_date"))
    )
    return sales_dates.select(
        *_date_columns(), (F.weekday("full_date") == _SUNDAY).alias("is_weekend")
    )


def build_continuous_calendar(dates: DataFrame, *carry: str) -> DataFrame:
    """Build one row per day from the first to the last `full_date` in `dates`, with Saturday and Sunday as weekend.

    Columns in `carry` are passed through, and are null on days missing from `dates`.
    """
    # Expand each sales date to fill the gap before the next one. There is at most one row per calendar day, so the
    # unpartitioned window is small.
    next_sales_date = F.lead("sales_date").over(Window.orderBy("sales_date"))
    has_sales = F.col("full_date") == F.col("sales_date")
    return (
        dates.select(F.col("full_date").alias("sales_date"), *carry)
        .withColumn(
            "last_date", F.coalesce(F.date_sub(next_sales_date, 1), "sales_date")
        )
        .withColumn("full_date", F.explode(F.sequence("sales_date", "last_date")))
        .select(
            *_date_columns(),
            (F.weekday("full_date") + 1).alias("weekday_no"),
            (F.weekday("full_date") >= _SATURDAY).alias("is_weekend"),
            has_sales.alias("has_sales"),
            *(F.when(has_sales, F.col(name)).alias(name) for name in carry),
        )
    )


def _unknown_member() -> dict[str, Column]:
    """Return the observation columns of the unknown member, the placeholder for sales without a customer."""
    string_defaults = dict.fromkeys(("customer_id", *ADDRESS_COLUMNS), F.lit(UNKNOWN))
    return string_defaults | {
        "source": F.lit("SYSTEM"),
        "valid_from": midnight(MIN_DATE),
    }


def _date_columns() -> list[Column]:
    return [
        date_key("full_date").alias("date_key"),
        F.col("full_date"),
        F.day("full_date").alias("day"),
        F.month("full_date").alias("month"),
        F.year("full_date").alias("year"),
    ]
