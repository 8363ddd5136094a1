"""Lineage row counts for each table from the landing layer to the star schema."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.relational import union_all
from tillhouse.plans.backfill import load_all_layers
from tillhouse.plans.lake import (
    CLEAN_TABLES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_INVENTORY,
    FACT_SALES,
    RAW_TABLES,
    Lake,
)
from tillhouse.sources.archive import Archive
from tillhouse.sources.feeds import FEEDS, Feed

_GOLD_TABLES = (DIM_PRODUCT, DIM_CUSTOMER, FACT_SALES, FACT_INVENTORY)


def compute_row_counts(lake: Lake, landing_dfs: dict[Feed, DataFrame]) -> DataFrame:
    """Return the row count and layer total for each landing feed and each existing table.

    The gold total includes only fact tables, because dimensions just describe the records moving through the layers.
    """
    tables = {f"landing_{feed.name}": df for feed, df in landing_dfs.items()}
    for name in (*RAW_TABLES, *CLEAN_TABLES, *_GOLD_TABLES):
        snapshot = lake.table(name).latest()
        if snapshot.exists:
            tables[name] = snapshot.read()
    if not tables:
        raise FileNotFoundError(f"there is nothing to count in {lake.root}")
    count_dfs = []
    for name, df in tables.items():
        layer, _, entity = name.partition("_")
        count_dfs.append(df.select(F.lit(layer.title()), F.lit(entity), F.count("*")))
    counts = union_all(
        count_df.toDF("layer", "entity", "row_count") for count_df in count_dfs
    )
    non_dimension_count = F.when(F.col("entity").startswith("dim_"), 0).otherwise(
        F.col("row_count")
    )
    return counts.withColumn(
        "layer_total", F.sum(non_dimension_count).over(Window.partitionBy("layer"))
    )


def publish_row_counts(lake: Lake, landing_dfs: dict[Feed, DataFrame]) -> DataFrame:
    """Compute the row counts, write them as a new JSON report under `quality/lineage`, and return them."""
    counts = compute_row_counts(lake, landing_dfs)
    path = f"{lake.root}/quality/lineage/taken_at={datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    # The report has only one row per table, so write it as a single file.
    counts.repartition(1).write.json(path)
    return lake.spark.read.schema(counts.schema).json(path)


def lineage_counts(
    spark: SparkSession, archive_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load all three layers from the archive and publish their row counts."""
    lake = Lake(spark, lake_dir, indexed=bool(lake_dir))
    archive = Archive(spark, archive_dir)
    load_all_layers(lake, archive, tables=_GOLD_TABLES)
    return publish_row_counts(lake, {feed: archive.feed(feed) for feed in FEEDS})
