"""Incremental SCD Type 2 loads for a customer dimension migrated from a legacy system.

Its history cannot be rebuilt from the feeds, so it is only ever extended: sales after its high-water mark
expire current versions and insert new ones, while history before the mark is left unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import null_safe_equals, first_match
from tillhouse.functions.keys import UNKNOWN
from tillhouse.functions.times import MIN_DATE, midnight
from tillhouse.model.dimensions import (
    ADDRESS_COLUMNS,
    CUSTOMER_VERSION_KEY,
    build_address_versions,
    customer_observations,
    to_customer_dimension_rows,
)
from tillhouse.operators.merge import apply_actions
from tillhouse.operators.relational import latest_per_key, lookup_join
from tillhouse.plans.lake import DIM_CUSTOMER, Lake
from tillhouse.plans.star import ArchiveStar
from tillhouse.sources.archive import Archive
from tillhouse.sources.scratch import keeping_only_result, materialize, scratch_scope
from tillhouse.sources.table import Snapshot, Table


def read_legacy_customers(archive: Archive) -> DataFrame:
    """Read the legacy customer dimension using the star schema's column names."""
    return archive.table("legacy_customers").withColumnRenamed("source_name", "source")


def get_high_water_mark(dimension: DataFrame) -> DataFrame:
    """Return a single row with the `high_water_mark`, up to which the dimension is considered complete."""
    return dimension.select(
        F.coalesce(F.max("valid_from"), midnight(MIN_DATE)).alias("high_water_mark")
    )


def classify_changes(dimension: DataFrame, sales: DataFrame) -> DataFrame:
    """Derive address versions from `sales` after the high-water mark and assign each an SCD operation type.

    A customer's first version is INSERT_NEW if the dimension has no current version for that customer, and IGNORE
    if it matches the current version. All other versions are UPDATE_INSERT.
    """
    is_new = F.col("order_timestamp") > get_high_water_mark(dimension).scalar()
    changes = build_address_versions(
        customer_observations(sales.where(is_new & (F.col("customer_id") != UNKNOWN)))
    )
    current_versions = latest_per_key(
        dimension.where("is_current"), ["customer_id"], ["valid_from", "customer_key"]
    )
    current_versions = current_versions.select(
        "customer_id", F.struct("customer_key", *ADDRESS_COLUMNS).alias("standing")
    )
    is_first = F.col("is_first")
    op_type = first_match(
        {
            "INSERT_NEW": is_first & F.isnull("standing"),
            "IGNORE": is_first & null_safe_equals("standing", ADDRESS_COLUMNS),
        },
        otherwise="UPDATE_INSERT",
    )
    scd_columns = {
        "op_type": op_type,
        "old_customer_key": F.when(is_first, F.col("standing.customer_key")),
    }
    return (
        lookup_join(changes, current_versions, ["customer_id"])
        .withColumns(scd_columns)
        .drop("standing", "is_first")
    )


def build_merge_source(dimension: DataFrame, sales: DataFrame) -> DataFrame:
    """Build the merge source from `sales`: one INSERT per new version and one UPDATE per expired version.

    All current versions of a changed customer are expired, so a customer with several ends up with exactly one.
    """
    new_versions = materialize(
        to_customer_dimension_rows(
            classify_changes(dimension, sales).where(F.col("op_type") != "IGNORE")
        )
    )
    expirations = new_versions.groupBy("customer_id").agg(
        F.min("valid_from").alias("valid_to"), F.lit(False).alias("is_current")
    )
    expired = lookup_join(
        dimension.where("is_current").drop("valid_to", "is_current"),
        expirations,
        ["customer_id"],
        "inner",
    )
    inserts = new_versions.select(F.lit("INSERT").alias("merge_action"), "*")
    return inserts.unionByName(expired.withColumn("merge_action", F.lit("UPDATE")))


@scratch_scope()
def extend_dimension(table: Table, sales: DataFrame) -> Snapshot:
    """Apply sales after the stored dimension's high-water mark, expiring and inserting versions in one commit."""
    actions = build_merge_source(table.read(), sales)
    return apply_actions(
        table, actions, ["customer_key"], updates=["valid_to", "is_current"]
    )


def high_water_mark(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the timestamp after which sales are new to the legacy dimension."""
    return get_high_water_mark(read_legacy_customers(Archive(spark, archive_dir)))


def scd_op_types(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Classify customer changes since the legacy dimension's high-water mark as new, changed or ignored."""
    archive = Archive(spark, archive_dir)
    changes = classify_changes(
        read_legacy_customers(archive), ArchiveStar(archive).sales()
    )
    return changes.select(
        *CUSTOMER_VERSION_KEY, *ADDRESS_COLUMNS, "source", "op_type", "old_customer_key"
    )


@keeping_only_result
def scd_merge_source(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Preview the versions that the merge would expire and insert in the legacy dimension."""
    archive = Archive(spark, archive_dir)
    return build_merge_source(
        read_legacy_customers(archive), ArchiveStar(archive).sales()
    )


def scd_merge_conditional(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the legacy dimension after the merge. `legacy_key` is set only on pre-existing rows."""
    archive = Archive(spark, archive_dir)
    table = Lake(spark).table(DIM_CUSTOMER)
    legacy = table.overwrite(read_legacy_customers(archive)).read()
    merged = extend_dimension(table, ArchiveStar(archive).sales()).read()
    legacy_keys = legacy.select(
        "customer_key", F.col("customer_key").alias("legacy_key")
    )
    return legacy_keys.join(merged, "customer_key", "right")
