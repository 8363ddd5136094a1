"""Silver layer: upsert new raw rows into the clean tables, or rebuild a date range with corrected rules."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import days_between
from tillhouse.model.silver import (
    CLEANING_RULES,
    Cleaning,
    clean,
    plan_cleaning_partitions,
)
from tillhouse.operators.day_plan import TASK_COLUMN, DayPlan
from tillhouse.operators.merge import has_higher_precedence, upsert
from tillhouse.operators.relational import find_missing_ids, union_all
from tillhouse.plans.lake import Lake, clean_table, raw_table
from tillhouse.plans.steps import (
    Outcome,
    Step,
    run_post_load_maintenance,
    run_jobs_concurrently,
)
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.table import Changes, Snapshot, Table


class MissingRawRowsError(ValueError):
    """Raised when a clean table cannot be rebuilt because it contains rows that are missing from its raw table."""


def upsert_raw_rows(
    table: Table,
    raw: DataFrame,
    rules: Cleaning,
    progress: dict | None = None,
    *,
    pass_through: bool = False,
) -> Snapshot:
    """Clean `raw` and upsert it into `table`.

    An existing row is replaced only by one with higher precedence, so duplicate and out-of-order batches are safe.
    Keys that can move between date partitions are looked up in the table's index to prevent duplicates.
    """
    plan = plan_cleaning_partitions(raw, rules)
    passthrough_columns = _get_passthrough_columns(table, rules, raw, pass_through)
    cleaned = clean(raw, rules, passthrough_columns, plan)
    return upsert(
        table,
        cleaned if table.latest().folders else _apply_partition_plan(cleaned, plan),
        rules.sort_key,
        update_if=has_higher_precedence(rules.precedence),
        keys_fix_day=rules.key_fixes_day,
        source_days=plan.days if plan else (),
        source_on=lambda days: clean(raw, rules, passthrough_columns, plan.on(days)),
        progress=progress,
    )


def refresh_clean_table(
    lake: Lake, rules: Cleaning, *, pass_through: bool = False
) -> Outcome:
    """Upsert the raw rows appended since the clean table's last load.

    With `pass_through`, raw columns that no rule reads are also stored, unless their names collide with clean columns.
    Once the table has a pass-through column, every subsequent load populates it.
    """
    source = raw_table(rules.feed)
    target = clean_table(rules.feed)
    raw = lake.table(source).latest()
    if not raw.exists:
        return Outcome(target, lake.table(target).latest(), skipped=True)

    def upsert_changes(table: Table, progress: dict, changes: Changes) -> Snapshot:
        return upsert_raw_rows(
            table, changes.written_rows(), rules, progress, pass_through=pass_through
        )

    build = partial(
        _clean_raw_rows, lake.table(target), rules, pass_through=pass_through
    )
    return Step(target, (source,), build, upsert_changes).run(lake, {source: raw})


def refresh_clean_tables(
    lake: Lake, feeds: Sequence[Feed] = FEEDS, *, pass_through: bool = False
) -> list[Outcome]:
    """Refresh the clean tables concurrently. A failure in one table does not block the others."""
    refresh = partial(refresh_clean_table, lake, pass_through=pass_through)
    return run_jobs_concurrently(
        lake.spark,
        {
            clean_table(feed): partial(refresh, CLEANING_RULES[feed.name])
            for feed in feeds
        },
    )


def replay_period(lake: Lake, rules: Cleaning, first: date, last: date) -> Snapshot:
    """Rebuild the clean table's partitions for `first` through `last` from the raw table, leaving the rest unchanged."""
    if not rules.key_fixes_day:
        raise ValueError(
            f"a key of feed {rules.feed.name} can move between days, so no period stands alone"
        )
    return replay(lake, rules, days_between(first, last))


def replay(
    lake: Lake, rules: Cleaning, days: Collection[date] | None = None
) -> Snapshot:
    """Rebuild a clean table, or only `days`, from the raw table. Raise `MissingRawRowsError` if rows would be lost."""
    raw = lake.table(raw_table(rules.feed)).read(days)
    table = lake.table(clean_table(rules.feed))
    if missing_row := find_missing_ids(table.read(days), raw, "row_no").first():
        raise MissingRawRowsError(
            f"{raw_table(rules.feed)} lacks row {missing_row.row_no}, so a replay would lose it"
        )
    return run_post_load_maintenance(
        table.overwrite(_clean_raw_rows(table, rules, raw), days)
    )


def cleaning_report(results: Sequence[Outcome]) -> DataFrame:
    """Report inserted, updated and total row counts for each clean table after a successful refresh."""

    def build_report_row(result: Outcome) -> DataFrame:
        # An initial load has no merge metrics, so all of its rows count as inserts.
        inserted = 0 if result.skipped else result.counts.get("inserted", F.count("*"))
        return result.snapshot.read().select(
            F.lit(result.table).alias("table_name"),
            F.lit(result.skipped).alias("skipped"),
            F.lit(inserted).cast("bigint").alias("rows_inserted"),
            F.lit(result.counts.get("updated", 0)).cast("bigint").alias("rows_updated"),
            F.count("*").alias("table_rows"),
        )

    return union_all(map(build_report_row, results))


def _clean_raw_rows(
    table: Table, rules: Cleaning, raw: DataFrame, *, pass_through: bool = False
) -> DataFrame:
    plan = plan_cleaning_partitions(raw, rules)
    return _apply_partition_plan(
        clean(
            raw, rules, _get_passthrough_columns(table, rules, raw, pass_through), plan
        ),
        plan,
    )


def _apply_partition_plan(cleaned: DataFrame, plan: DayPlan | None) -> DataFrame:
    return (
        plan.deal(cleaned) if plan and TASK_COLUMN not in cleaned.columns else cleaned
    )


def _get_passthrough_columns(
    table: Table, rules: Cleaning, raw: DataFrame, pass_through: bool
) -> list[str]:
    always_included = {*rules.added_columns(raw), *table.latest().schema.names}
    unmapped_columns = (
        name for name in rules.unused_columns(raw) if name not in rules.layout
    )
    return [
        name for name in unmapped_columns if pass_through or name in always_included
    ]
