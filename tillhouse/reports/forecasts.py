"""Product demand and customer spend forecasts, each reported alongside the actuals.

Both models are fitted in closed form using aggregations. The sums are exact, so results are deterministic
regardless of partitioning.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN
from tillhouse.functions.numbers import cast_decimals_to_double, safe_divide, total
from tillhouse.functions.times import partition_date
from tillhouse.model.facts import demanded_units
from tillhouse.plans.star import open_star
from tillhouse.sources.scratch import keeping_only_result, materialize

_WEEKS_PER_YEAR = 52
_GROWTH_WEEKS = 13
_BASELINE_WEEKS = 4


def weekly_demand_forecast(
    sales: DataFrame, start: date, weeks: int = 4, half_life_weeks: int = 26
) -> DataFrame:
    """Forecast weekly demand per product for `weeks` weeks from `start`, training only on earlier orders.

    Weekly sales of a single product are too noisy to estimate seasonality, so the forecast is top-down: the total
    forecast across all products, times the product's exponentially weighted share of demand. `baseline_units` is
    the simple average of the last four weeks, for comparison.
    """
    week, units = F.col("week"), F.col("units")
    weeks_from_start = F.floor(F.datediff(partition_date(), F.lit(start)) / 7).cast(
        "int"
    )
    demand = sales.groupBy("product_id", weeks_from_start.alias("week")).agg(
        F.sum(demanded_units()).alias("units")
    )
    demand = materialize(demand.where((units > 0) & (week < weeks)))
    history = demand.where(week < 0)

    weighted_units = F.sum(
        F.when(
            week < 0, units * F.pow(2, week / half_life_weeks).cast("decimal(10, 9)")
        )
    )
    products = demand.groupBy("product_id").agg(
        weighted_units.alias("faded_units"),
        (
            total(F.when(week.between(-_BASELINE_WEEKS, -1), units)) / _BASELINE_WEEKS
        ).alias("baseline_units"),
        F.array(
            *(total(F.when(week == week_offset, units)) for week_offset in range(weeks))
        ).alias("actuals"),
    )
    share = F.coalesce(
        safe_divide(F.col("faded_units"), history.select(weighted_units).scalar()),
        F.lit(0),
    )
    return (
        products.where(F.col("faded_units").isNotNull())
        .withColumns(
            {"share": share, "outlook": _forecast_total_units(history, weeks).scalar()}
        )
        .select("*", F.posexplode("actuals").alias("week", "actual_units"))
        .select(
            "product_id",
            F.date_add(F.lit(start), week * 7).alias("week_start"),
            "actual_units",
            "baseline_units",
            (F.col("outlook")[week] * F.col("share")).alias("forecast_units"),
        )
    )


def _forecast_total_units(history: DataFrame, weeks: int) -> DataFrame:
    """Forecast total units across all products, as a single array with one element per week.

    Each value is the centred three-week average from a year earlier, scaled by the last quarter's year-over-year
    growth. Falls back to the median weekly total when there is less than a year of history.
    """
    week, units = F.col("week"), F.col("units")
    # One row per calendar week, so the unpartitioned window is small.
    week_window = Window.orderBy("week")
    prior_year_window = week_window.rangeBetween(-_WEEKS_PER_YEAR, -_WEEKS_PER_YEAR)
    # Exclude the first week of history: it is usually partial and would inflate year-over-year growth.
    totals = (
        history.groupBy("week")
        .agg(F.sum(units).alias("units"))
        .withColumn("whole_week", F.when(F.row_number().over(week_window) > 1, units))
        .withColumn(
            "year_before",
            F.when(week >= -_GROWTH_WEEKS, F.max("whole_week").over(prior_year_window)),
        )
    )
    growth = F.coalesce(
        safe_divide(
            F.sum(F.when(F.col("year_before") > 0, units)), F.sum("year_before")
        ),
        F.lit(1),
    )

    def forecast_week(week_offset: int) -> Column:
        prior_year_avg = F.avg(
            F.when(
                F.abs(week + _WEEKS_PER_YEAR - week_offset) <= 1, F.col("whole_week")
            )
        )
        return F.coalesce(growth * prior_year_avg, F.median(units))

    return totals.select(F.array(*map(forecast_week, range(weeks))))


def customer_spend_forecast(
    sales: DataFrame,
    first: date,
    last: date,
    leaving_odds: float = 0.1,
    prior_orders: int = 20,
) -> DataFrame:
    """Forecast each known customer's spend from `first` to `last`, training only on earlier orders.

    Spend is the probability of being active, times order rate, times order value, based on the BG/NBD model
    (Fader, Hardie and Lee, 2005). `leaving_odds` is the odds of churning after any order, so inactivity penalises
    frequent buyers more. Order rate is shrunk towards the global mean with a prior weight of one order. Order
    value, which is mostly noise, is shrunk with a prior weight of `prior_orders`.
    """
    customers = materialize(_build_order_history_features(sales, first, last))
    orders = F.col("past_orders")
    revenue = F.col("past_revenue")
    global_stats = F.struct(
        F.min("days_silent").alias("days_silent"),
        safe_divide(F.sum("days_known"), F.sum(orders - 1) + 1).alias("days_per_order"),
        safe_divide(F.sum(revenue), F.sum(orders)).alias("order_value"),
    )
    exposure = F.col("days_known") + F.col("overall.days_per_order")
    # Ignore trailing days with no orders from anyone: they would falsely signal churn, especially for frequent buyers.
    p_no_orders = F.pow(
        1 - (F.col("days_silent") - F.col("overall.days_silent")) / exposure, orders
    )
    p_active = p_no_orders / (p_no_orders + leaving_odds)
    order_value = safe_divide(
        revenue + F.col("overall.order_value") * prior_orders, orders + prior_orders
    )
    predicted = (
        p_active
        * orders
        / exposure
        * ((last - first).days + 1)
        * F.greatest(order_value, F.lit(0))
    )
    return cast_decimals_to_double(
        customers.withColumn("overall", customers.select(global_stats).scalar()).select(
            "customer_id",
            orders,
            revenue,
            "actual_revenue",
            predicted.alias("predicted_revenue"),
        )
    )


def _build_order_history_features(
    sales: DataFrame, first: date, last: date
) -> DataFrame:
    """Compute order count, revenue, tenure and recency (in days) for each customer with orders before `first`."""
    order_date = partition_date()
    amount = F.col("total_amount")
    is_past = order_date < F.lit(first)
    orders = (
        sales.where(F.col("customer_id") != UNKNOWN)
        .groupBy("customer_id", "invoice_id")
        .agg(
            F.datediff(F.lit(first), F.min(F.when(is_past, order_date))).alias("age"),
            F.sum(F.when(is_past, amount)).alias("past"),
            F.sum(F.when(order_date.between(first, last), amount)).alias("actual"),
        )
    )
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count("age").alias("past_orders"),
            total("past").alias("past_revenue"),
            total("actual").alias("actual_revenue"),
            F.max("age").alias("days_known"),
            F.min("age").alias("days_silent"),
        )
        .where(F.col("past_orders") > 0)
    )


@keeping_only_result
def demand_forecast(
    spark: SparkSession, path: str, start: date = date(2025, 1, 4)
) -> DataFrame:
    """Forecast demand per product for the four weeks from `start`, for inventory planning."""
    return weekly_demand_forecast(open_star(spark, path).lines(), start)


@keeping_only_result
def projected_customer_value(
    spark: SparkSession,
    path: str,
    first: date = date(2024, 11, 1),
    last: date = date(2025, 1, 31),
) -> DataFrame:
    """Forecast each customer's spend for the quarter from `first` to `last`."""
    return customer_spend_forecast(open_star(spark, path).lines(), first, last)
