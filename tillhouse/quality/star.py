"""Star schema checks: referential integrity and consistency of the SCD Type 2 customer history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import null_safe_equals
from tillhouse.functions.keys import UNKNOWN
from tillhouse.functions.numbers import divide_and_round, total
from tillhouse.functions.times import DATE_PARTITION_COLUMNS
from tillhouse.model.dimensions import (
    ADDRESS_COLUMNS,
    OBSERVATION_COLUMNS,
    PRODUCT_SYSTEMS,
    get_product_names,
)
from tillhouse.model.facts import with_customer_version, with_product_and_date_keys
from tillhouse.operators.relational import lookup_join, union_all
from tillhouse.operators.timeline import with_adjacent_rows, with_position
from tillhouse.plans.legacy import read_legacy_customers
from tillhouse.plans.star import ArchiveStar, Star, open_star
from tillhouse.sources.archive import Archive
from tillhouse.sources.feeds import WAREHOUSE
from tillhouse.sources.scratch import keeping_only_result, materialize

# Dimensions referenced by each fact table. The join key for dimension x is the column x_key.
_DIMENSIONS_BY_FACT = {
    "sales": ["customer", "product", "date"],
    "inventory": ["product", "date"],
}


def unknown_customer_rate(sales: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of sales lines mapped to the unknown member."""
    unknown_count = F.count_if(F.col("customer_id") == UNKNOWN)
    counts = sales.select(
        F.count("*").alias("total_sales"), unknown_count.alias("unknown_sales")
    )
    percent = divide_and_round(F.col("unknown_sales") * 100, F.col("total_sales"))
    return counts.withColumn("unknown_percent", percent.cast("double"))


def catalogue_coverage(sales: DataFrame, movements: DataFrame) -> DataFrame:
    """Return product count and revenue, grouped by the set of source systems each product appears in."""
    source_flags = {
        f"in_{system.lower()}": F.bool_or(F.col("source_system") == system)
        for system in PRODUCT_SYSTEMS
    }
    return (
        get_product_names(sales, movements)
        .groupBy("product_id")
        .agg(
            F.sum("total_amount").alias("revenue"),
            *(flag.alias(name) for name, flag in source_flags.items()),
        )
        .groupBy(*source_flags)
        .agg(
            F.count("*").alias("products"),
            total("revenue").cast("double").alias("revenue"),
        )
    )


def get_dimensions(star: Star) -> dict[str, DataFrame]:
    return {
        "customer": star.customers(),
        "product": star.products(),
        "date": star.dates(),
    }


def find_orphan_keys(
    facts: dict[str, DataFrame], dim_states: dict[str, dict[str, DataFrame]]
) -> DataFrame:
    """Count the orphan fact rows and keys for each fact-to-dimension relationship.

    `facts` holds 'sales' and 'inventory'. `dim_states` maps a label to a `get_dimensions` result to check against.
    The facts are aggregated to a count per key once, and those counts are reused for every state.
    """
    dim_keys = union_all(
        df.select(F.lit(name), F.col(f"{name}_key").cast("bigint"), F.lit(state)).toDF(
            "dimension", "key", "state"
        )
        for state, dimensions in dim_states.items()
        for name, df in dimensions.items()
    )
    states_by_key = dim_keys.groupBy("key", "dimension").agg(
        F.collect_set("state").alias("known_in")
    )
    is_matched = F.array_contains("known_in", F.col("dim_state")).eqNullSafe(True)
    orphan_rows = F.when(~is_matched, F.col("fact_rows"))
    return (
        union_all(_explode_foreign_keys(name, df) for name, df in facts.items())
        .groupBy("key", "dimension", "fact")
        .agg(F.sum("fact_rows").alias("fact_rows"))
        .join(states_by_key, ["key", "dimension"], "left")
        .withColumn("dim_state", F.explode(F.lit(list(dim_states))))
        .groupBy("dim_state", F.concat_ws("_", "fact", "dimension").alias("check_name"))
        .agg(
            total("fact_rows").alias("fact_rows"),
            total(orphan_rows).alias("orphan_rows"),
            F.count(orphan_rows).alias("orphan_keys"),
        )
    )


def _explode_foreign_keys(fact: str, df: DataFrame) -> DataFrame:
    """Unpivot the foreign keys to one row per fact row and dimension.

    Each dimension also gets a padding row with a null count, so an empty fact table still appears in the checks.
    """
    dims = _DIMENSIONS_BY_FACT[fact]
    keys = df.select(
        F.lit(1).alias("fact_rows"), *(F.col(f"{dim}_key").alias(dim) for dim in dims)
    )
    padding = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(dims)).alias("dimension")
    )
    return union_all(
        [keys.unpivot("fact_rows", dims, "dimension", "key"), padding]
    ).withColumn("fact", F.lit(fact))


def address_histories(customers: DataFrame) -> DataFrame:
    """Return the numbered address versions of each customer with more than one version."""
    return (
        with_position(customers, "customer_id", "valid_from")
        .withColumnsRenamed({"position": "version_no", "key_rows": "versions"})
        .where(F.col("versions") > 1)
        .select(
            "customer_id",
            "version_no",
            "versions",
            *ADDRESS_COLUMNS,
            "valid_from",
            "valid_to",
            "is_current",
        )
    )


def find_history_violations(customers: DataFrame) -> DataFrame:
    """Return one row per customer version and violated SCD rule. The result is empty for a valid dimension."""
    versions = customers.select(
        "customer_id",
        "valid_from",
        "customer_key",
        *ADDRESS_COLUMNS,
        "valid_to",
        "is_current",
    )
    ordered = with_adjacent_rows(
        versions, "customer_id", ["valid_from", "customer_key"]
    )
    current_counts = versions.groupBy("customer_id").agg(
        F.count_if("is_current").alias("current_versions")
    )
    violated_rules = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in _history_rules().items())
    )
    return (
        lookup_join(
            ordered,
            current_counts.where(F.col("current_versions") != 1),
            ["customer_id"],
        )
        .select(
            "customer_key", "customer_id", F.explode(violated_rules).alias("rule_name")
        )
        .where(F.col("rule_name").isNotNull())
    )


def _history_rules() -> dict[str, Column]:
    """Return each rule's violation condition. `current_versions` is null when exactly one version is current."""
    valid_to = F.col("valid_to")
    next_start = F.col("next.valid_from")
    is_current = F.col("is_current")
    return {
        "gap": valid_to < next_start,
        "overlap": next_start.isNotNull()
        & (valid_to.isNull() | (valid_to > next_start)),
        "empty_interval": valid_to <= F.col("valid_from"),
        "flag_mismatch": is_current != valid_to.isNull(),
        "many_current": is_current & (F.col("current_versions") > 1),
        "no_current": next_start.isNull() & (F.col("current_versions") == 0),
        "no_change": F.col("previous").isNotNull()
        & null_safe_equals("previous", ADDRESS_COLUMNS),
    }


def find_integrity_violations(star: Star) -> DataFrame:
    """Return each failed integrity check of a stored star schema with its row count, or no rows if all pass.

    A stock movement on a day without sales is not a violation, even though the date dimension omits that day.
    """
    orphans = find_orphan_keys(
        {"sales": star.lines(), "inventory": star.inventory()},
        {"current": get_dimensions(star)},
    )
    orphans = orphans.where(
        (F.col("orphan_rows") > 0) & (F.col("check_name") != "inventory_date")
    )
    duplicate_keys = [
        df.groupBy(key)
        .count()
        .where(F.col("count") > 1)
        .groupBy(F.lit(f"repeated_{key}"))
        .sum("count")
        for key, df in (
            ("customer_key", star.customers()),
            ("product_key", star.products()),
        )
    ]
    violations = [
        orphans.select(F.concat(F.lit("orphan_"), "check_name"), "orphan_rows"),
        find_history_violations(star.customers())
        .groupBy(F.concat(F.lit("history_"), "rule_name"))
        .count(),
        *duplicate_keys,
    ]
    return union_all(df.toDF("fault", "rows") for df in violations)


def dq_unknown_rate(spark: SparkSession, path: str) -> DataFrame:
    """Report how many sales lines could not be matched to a known customer."""
    return unknown_customer_rate(open_star(spark, path).lines())


def dq_catalogue_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Report product coverage by source system, e.g. sold without a warehouse record, or stocked but never sold."""
    star = open_star(spark, path)
    return catalogue_coverage(star.sales(), star.clean(WAREHOUSE))


@keeping_only_result
def dq_orphan_keys(
    spark: SparkSession, archive_dir: str, stale_since: date = date(2024, 7, 1)
) -> DataFrame:
    """Report orphan keys against both current dimensions and dimensions last refreshed before `stale_since`."""
    columns = (
        *OBSERVATION_COLUMNS,
        "product_id",
        "product_description",
        *DATE_PARTITION_COLUMNS,
    )
    star = ArchiveStar(Archive(spark, archive_dir)).keeping(*columns)
    stale_star = ArchiveStar(Archive(spark, archive_dir, until=stale_since)).keeping(
        *columns
    )
    current_dims = get_dimensions(star)
    current_dims["customer"] = materialize(current_dims["customer"])
    sales = with_product_and_date_keys(
        with_customer_version(star.lines(), current_dims["customer"])
    )
    facts = {"sales": sales, "inventory": star.inventory()}
    return find_orphan_keys(
        facts, {"current": current_dims, "stale": get_dimensions(stale_star)}
    )


def dq_scd_versions(spark: SparkSession, path: str) -> DataFrame:
    """Report the ordered address history of each customer whose address has changed."""
    return address_histories(open_star(spark, path).customers())


def dq_scd_integrity(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report gaps, overlaps, incorrect current flags and redundant versions in the legacy customer dimension."""
    return find_history_violations(read_legacy_customers(Archive(spark, archive_dir)))
