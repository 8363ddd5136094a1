"""Monthly revenue reconciliation across layers, used to locate the source of a discrepancy."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import all_of
from tillhouse.functions.numbers import cast_decimals_to_double, total
from tillhouse.model.silver import (
    CLEANING_RULES,
    Cleaning,
    map_columns,
    plan_cleaning_partitions,
)
from tillhouse.operators.day_plan import TASK_COLUMN
from tillhouse.operators.relational import union_all
from tillhouse.plans.backfill import load_all_layers
from tillhouse.plans.lake import FACT_SALES, Lake, clean_table, raw_table
from tillhouse.sources.archive import Archive
from tillhouse.sources.feeds import SALES_FEEDS
from tillhouse.sources.scratch import keeping_only_result

log = logging.getLogger(__name__)

_PERIOD_KEYS = ("year", "month", "source_channel")
_AMOUNT_COLUMNS = [
    f"{kind}_amount"
    for kind in ("raw", "copy", "invalid", "superseded", "clean", "no_product", "fact")
]


@keeping_only_result
def revenue_trail(lake: Lake) -> DataFrame:
    """Return raw, clean and fact revenue by month and channel, with the amounts each step should have dropped.

    Each layer is aggregated from its own table, so `find_unreconciled_months` can detect a stale or corrupt layer.
    """
    amount = F.col("total_amount")
    clean_cols = [
        amount.alias("clean_amount"),
        F.when(F.isnull("product_id"), amount).alias("no_product_amount"),
    ]
    layer_dfs = [
        lake.table(FACT_SALES).read().select(*_PERIOD_KEYS, amount.alias("fact_amount"))
    ]
    for feed in SALES_FEEDS:
        layer_dfs.append(
            _aggregate_raw_amounts(
                lake.table(raw_table(feed)).read(), CLEANING_RULES[feed.name]
            )
        )
        layer_dfs.append(
            lake.table(clean_table(feed)).read().select(*_PERIOD_KEYS, *clean_cols)
        )
    return (
        union_all(layer_dfs)
        .groupBy(*_PERIOD_KEYS)
        .agg(*(total(name).alias(name) for name in _AMOUNT_COLUMNS))
    )


def find_unreconciled_months(layer_totals: DataFrame) -> DataFrame:
    """Return the `revenue_trail` rows where a layer does not reconcile with the previous layer."""
    clean_mismatch = (
        "raw_amount - copy_amount - invalid_amount - superseded_amount != clean_amount"
    )
    return layer_totals.where(
        f"{clean_mismatch} OR clean_amount - no_product_amount != fact_amount"
    )


def _aggregate_raw_amounts(raw_df: DataFrame, rules: Cleaning) -> DataFrame:
    """Sum the raw, duplicate, invalid and superseded amounts for each line key."""
    derived_cols = {
        name: rules.derived[name]() for name in ("source_channel", "total_amount")
    }
    df = map_columns(raw_df, rules, carry=["year", "month"]).withColumns(derived_cols)
    df = df.withColumn("is_valid", all_of(rules.conditions().values()).eqNullSafe(True))
    keys = [*rules.sort_key, *_PERIOD_KEYS]
    if plan := plan_cleaning_partitions(raw_df, rules):
        df = plan.deal(df.select(*keys, "row_no", "is_valid", "total_amount"))
        keys = [*keys, TASK_COLUMN]
    deduplicated = df.groupBy(*keys, "row_no", "is_valid", "total_amount").count()
    amount = F.col("total_amount")
    is_valid = F.col("is_valid")
    latest_valid_amount = F.max_by(amount, F.when(is_valid, F.col("row_no")))
    return deduplicated.groupBy(*keys).agg(
        F.sum(amount * F.col("count")).alias("raw_amount"),
        F.sum(amount * (F.col("count") - 1)).alias("copy_amount"),
        F.sum(F.when(~is_valid, amount)).alias("invalid_amount"),
        (F.sum(F.when(is_valid, amount)) - latest_valid_amount).alias(
            "superseded_amount"
        ),
    )


@keeping_only_result
def revenue_reconciliation(
    spark: SparkSession, archive_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load archived sales into all three layers, log unreconciled months, and return the totals per layer."""
    lake = Lake(spark, lake_dir, indexed=bool(lake_dir))
    load_all_layers(lake, Archive(spark, archive_dir), SALES_FEEDS, [FACT_SALES])
    layer_totals = revenue_trail(lake)
    for row in find_unreconciled_months(layer_totals).collect():
        log.warning("the figures do not balance: %s", row.asDict())
    return cast_decimals_to_double(layer_totals)
