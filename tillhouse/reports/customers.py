"""Customer value, retention and location reports, aggregated across each customer's address versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_match
from tillhouse.functions.keys import UNKNOWN
from tillhouse.functions.numbers import cast_decimals_to_double, safe_divide, total
from tillhouse.model.dimensions import OBSERVATION_COLUMNS
from tillhouse.operators.relational import lookup_join
from tillhouse.plans.star import open_star
from tillhouse.sources.scratch import keeping_only_result, materialize


def purchase_totals(sales: DataFrame) -> DataFrame:
    """Aggregate purchases per known customer across all versions and both channels. Revenue stays decimal."""
    single_channel = {
        channel: F.bool_and(F.col("source_channel") == channel)
        for channel in ("Online", "Store")
    }
    return (
        sales.where(F.col("customer_id") != UNKNOWN)
        .groupBy("customer_id")
        .agg(
            F.min("order_timestamp").alias("first_order"),
            F.max("order_timestamp").alias("last_order"),
            F.count_distinct("invoice_id").alias("orders"),
            total("total_amount").alias("revenue"),
            first_match(single_channel, otherwise="Both").alias("channels"),
        )
        .withColumn(
            "segment", F.when(F.col("orders") > 1, "Returning").otherwise("New")
        )
    )


def customer_profiles(sales: DataFrame, current_locations: DataFrame) -> DataFrame:
    """Join `purchase_totals` to each customer's current location."""
    return purchase_totals(sales).join(current_locations, "customer_id")


def loyalty_by_current_location(profiles: DataFrame) -> DataFrame:
    """Aggregate returning customers and their revenue by current country and city, ignoring case."""
    is_returning = F.col("segment") == "Returning"
    totals = profiles.groupBy(
        F.upper("country").alias("country"), F.upper("city").alias("city")
    ).agg(
        F.count("*").alias("customers"),
        F.count_if(is_returning).alias("returning_customers"),
        (F.count_if(is_returning) / F.count("*")).alias("returning_share"),
        total(F.when(is_returning, F.col("revenue"))).alias("returning_revenue"),
    )
    return cast_decimals_to_double(totals)


def sales_by_historical_and_current_country(version_sales: DataFrame) -> DataFrame:
    """Aggregate line counts and revenue by the customer's country at the time of sale and by their current country."""
    totals = materialize(
        version_sales.groupBy("customer_id", "country").agg(
            F.bool_or("is_current").alias("is_current"),
            F.sum("lines").alias("lines"),
            F.sum("revenue").alias("revenue"),
        )
    )
    current = totals.where("is_current").select(
        "customer_id", F.col("country").alias("now")
    )
    historical = totals.where(F.col("lines") > 0).withColumnRenamed("country", "then")
    unpivoted = lookup_join(historical, current, ["customer_id"]).unpivot(
        ["lines", "revenue"], ["then", "now"], "role", "country"
    )
    metrics = (
        total(F.when(F.col("role") == role, F.col(name))).alias(f"{name}_{role}")
        for role in ("then", "now")
        for name in ("lines", "revenue")
    )
    return cast_decimals_to_double(unpivoted.groupBy("country").agg(*metrics))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly retention, revenue and cumulative value per customer for each monthly acquisition cohort.

    An order is attributed to the month of its first line, so a later cancellation does not count as activity.
    """
    orders = sales.where(F.col("customer_id") != UNKNOWN).groupBy(
        "customer_id", "invoice_id"
    )
    first_month = F.min(F.make_date("year", "month", F.lit(1)))
    orders = orders.agg(
        first_month.alias("month"), total("total_amount").alias("spent")
    )
    monthly_spend = orders.groupBy("customer_id", "month").agg(
        F.sum("spent").alias("spent")
    )
    # The window partitions below are small: at most one row per month for each customer or cohort.
    activity = materialize(
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"), F.sum("spent").alias("spent"))
    )
    months = F.sequence("cohort_month", "last_month", F.expr("INTERVAL 1 MONTH"))
    month_spine = (
        activity.where("month = cohort_month")
        .withColumn("last_month", activity.select(F.max("month")).scalar())
        .select(
            "cohort_month",
            F.col("active_customers").alias("cohort_customers"),
            F.posexplode(months),
        )
        .withColumnsRenamed({"pos": "months_since", "col": "month"})
    )
    cumulative_spend = F.sum("spent").over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    metrics = month_spine.join(activity, ["cohort_month", "month"], "left").fillna(0)
    return metrics.select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        safe_divide(F.col("active_customers"), F.col("cohort_customers")).alias(
            "retention"
        ),
        F.col("spent").cast("double").alias("revenue"),
        safe_divide(cumulative_spend, F.col("cohort_customers")).alias(
            "value_per_customer"
        ),
    )


def _load_profiles(spark: SparkSession, path: str) -> DataFrame:
    star = open_star(spark, path).keeping(
        *OBSERVATION_COLUMNS, "invoice_id", "product_id", "total_amount"
    )
    return customer_profiles(star.lines(), star.homes())


@keeping_only_result
def customer_lifetime_value(spark: SparkSession, path: str) -> DataFrame:
    """Report each customer's order count, revenue, first and last purchase, and current location."""
    return cast_decimals_to_double(_load_profiles(spark, path))


@keeping_only_result
def returning_customers_by_home(spark: SparkSession, path: str) -> DataFrame:
    """Report returning customer counts by current location."""
    return loyalty_by_current_location(_load_profiles(spark, path))


@keeping_only_result
def revenue_by_country_then_and_now(spark: SparkSession, path: str) -> DataFrame:
    """Compare revenue by the customer's country at the time of sale with revenue by their current country."""
    return sales_by_historical_and_current_country(
        open_star(spark, path).version_sales()
    )


@keeping_only_result
def customer_cohort_retention(spark: SparkSession, path: str) -> DataFrame:
    """Report monthly retention and cumulative spend per customer for each monthly acquisition cohort."""
    return cohort_retention(open_star(spark, path).lines())
