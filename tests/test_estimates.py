"""Check that sketches stay within their error bounds and models beat their baselines on holdout periods."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import run_sql, values
from tillhouse.definitions import expand_sql
from tillhouse.functions.times import date_parts, partition_date
from tillhouse.plans.star import ArchiveStar
from tillhouse.reports.clusters import cluster_customers
from tillhouse.reports.forecasts import customer_spend_forecast, weekly_demand_forecast
from tillhouse.sources.archive import Archive
from tillhouse.sources.scratch import materialize

NEW_YEAR = date(2025, 1, 4)
QUARTER = (date(2024, 11, 1), date(2025, 1, 31))


@pytest.fixture(scope="module")
def sales(spark, sample_dir):
    return materialize(ArchiveStar(Archive(spark, sample_dir)).lines())


@pytest.fixture(scope="module")
def lines(sample_dir) -> pd.DataFrame:
    """Return the same line items as `sales`, computed in DuckDB instead of Spark."""
    return run_sql(
        expand_sql("SELECT *, total_amount::DOUBLE AS amount FROM ${product_lines}"),
        sample_dir,
    ).to_pandas()


def test_frequent_customer_is_not_treated_as_churned_after_one_day_closure(spark):
    closure_date = QUARTER[0] - timedelta(days=1)
    purchase_date = F.date_sub(F.lit(closure_date), (F.col("id") % 92 + 1).cast("int"))
    purchase_columns = {
        "customer_id": F.lit("7"),
        "invoice_id": F.col("id"),
        "total_amount": F.lit(1),
    } | date_parts(purchase_date)
    forecast_df = customer_spend_forecast(
        spark.range(9200).withColumns(purchase_columns), *QUARTER
    )
    assert forecast_df.first().predicted_revenue == pytest.approx(9200, rel=0.15)


@pytest.mark.parametrize(
    ("forecast", "period", "hindsight"),
    [
        (weekly_demand_forecast, (NEW_YEAR,), "actual_units"),
        (customer_spend_forecast, QUARTER, "actual_revenue"),
    ],
)
def test_forecasts_are_independent_of_future_sales_and_partitioning(
    sales, forecast, period, hindsight
):
    history_df = sales.where(partition_date() < F.lit(period[0])).repartition(3)
    assert values(forecast(history_df, *period).drop(hindsight)) == values(
        forecast(sales, *period).drop(hindsight)
    )


def test_single_customer_forms_one_cluster(sales):
    clusters_df = cluster_customers(sales.withColumn("customer_id", F.lit("7")))
    assert values(clusters_df, "recency_days", "cluster_no") == [(0, 0)]
