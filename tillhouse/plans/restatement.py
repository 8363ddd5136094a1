"""Restate the full history, or a date range, after a cleaning rule is corrected."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN
from tillhouse.functions.numbers import cast_decimals_to_double, total
from tillhouse.functions.text import canonical
from tillhouse.functions.times import days_between
from tillhouse.model.dimensions import ADDRESS_COLUMNS, CUSTOMER_VERSION_KEY
from tillhouse.model.facts import CUSTOMER_VERSION_COLUMNS
from tillhouse.model.silver import (
    ONLINE_CLEANING,
    POS_CLEANING,
    SHIPMENTS_CLEANING,
    Cleaning,
    ColumnMapping,
)
from tillhouse.operators.relational import lookup_join, union_all
from tillhouse.plans.backfill import load_all_layers
from tillhouse.plans.gold import refresh_star
from tillhouse.plans.lake import Lake, clean_table, quality_table
from tillhouse.plans.silver import replay, replay_period
from tillhouse.plans.star import StoredStar
from tillhouse.plans.steps import (
    LoadError,
    Outcome,
    require_success,
    run_jobs_concurrently,
)
from tillhouse.quality.rejects import has_unjudged_rows, restate_quarantine
from tillhouse.sources.archive import Archive
from tillhouse.sources.table import Snapshot


def restate(lake: Lake, new_rules: Sequence[Cleaning]) -> list[Outcome]:
    """Reprocess the raw tables with `new_rules`, then rebuild their quarantine tables and the star schema.

    Readers see the old star schema until the new one is complete. Safe to retry after a failure. Subsequent loads
    must also use the new rules.
    """

    def rebuild_clean_table(rules: Cleaning) -> Outcome:
        return Outcome(clean_table(rules.feed), replay(lake, rules))

    results = run_jobs_concurrently(
        lake.spark,
        {
            clean_table(rules.feed): partial(rebuild_clean_table, rules)
            for rules in new_rules
        },
    )
    if any(result.error for result in results):
        return results
    quarantines = {
        quality_table(rules.feed, "quarantine"): rules for rules in new_rules
    }
    existing = (name for name in quarantines if lake.table(name).latest().exists)
    results += run_jobs_concurrently(
        lake.spark,
        {
            name: partial(restate_quarantine, lake, quarantines[name])
            for name in existing
        },
    )
    return results + refresh_star(lake, rebuild=True)


def restate_period(lake: Lake, rules: Cleaning, first: date, last: date) -> Snapshot:
    """Reprocess the days from `first` to `last` with the corrected `rules` and return the clean table's snapshot.

    If the feed has a quarantine table, rows in that range are revalidated and moved into or out of it; other rows
    keep their status. The quarantine table must be up to date. Safe to retry after a failure.
    """
    quarantine = quality_table(rules.feed, "quarantine")
    has_quarantine = lake.table(quarantine).latest().exists
    if has_quarantine and has_unjudged_rows(lake, rules.feed):
        raise LoadError(
            f"{quarantine} is behind the raw table; load the feed with its quarantine first"
        )
    replayed = replay_period(lake, rules, first, last)
    if has_quarantine:
        restate_quarantine(lake, rules, days_between(first, last))
    return replayed


def with_upper_case_places(rules: Cleaning) -> Cleaning:
    """Return `rules` with cities and countries normalized to upper case, so values differing only in case match."""

    def normalize_location(text: Column) -> Column:
        return F.when(canonical(text) == UNKNOWN.upper(), UNKNOWN).otherwise(
            canonical(text)
        )

    overrides = {
        name: ColumnMapping(source.column, normalize_location)
        for name, source in rules.mapping.items()
        if name in ADDRESS_COLUMNS
    }
    return rules.corrected(**overrides)


def sales_by_location(star: StoredStar) -> DataFrame:
    """Aggregate lines, customer versions, current-version lines and revenue by month, channel and city."""
    group_keys = ["year", "month", "source_channel", "city"]
    by_version = star.lines().groupBy(*group_keys, *CUSTOMER_VERSION_COLUMNS)
    by_version = by_version.agg(
        F.count("*").alias("lines"), F.sum("total_amount").alias("amount")
    )
    current_flags = (
        star.customers()
        .select(*CUSTOMER_VERSION_KEY, "is_current")
        .toDF(*CUSTOMER_VERSION_COLUMNS, "is_current")
    )
    return cast_decimals_to_double(
        lookup_join(by_version, current_flags, CUSTOMER_VERSION_COLUMNS)
        .groupBy(*group_keys)
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("customer_versions"),
            total(F.when(F.col("is_current"), F.col("lines"))).alias("current_lines"),
            F.sum("amount").alias("revenue"),
        )
    )


def restate_star_schema(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report sales by location before and after a full restatement that uppercases cities and countries."""
    lake = Lake(spark, indexed=False)
    load_all_layers(lake, Archive(spark, archive_dir))
    states = {"before": StoredStar(lake)}
    require_success(
        restate(
            lake,
            [
                *map(
                    with_upper_case_places,
                    (ONLINE_CLEANING, POS_CLEANING, SHIPMENTS_CLEANING),
                )
            ],
        )
    )
    states["after"] = StoredStar(lake)
    return union_all(
        sales_by_location(star).select(F.lit(state).alias("state"), "*")
        for state, star in states.items()
    )
