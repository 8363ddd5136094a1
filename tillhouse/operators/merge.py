"""MERGE operations for stored tables.

A merge first joins the source to the target to detect changed rows. It then rewrites only the folders that
contain an updated or deleted row, and appends the inserts. Everything is published in a single commit, together
with the caller's `progress` and the inserted, updated and deleted row counts.

Key comparisons are null-safe. If the source is small enough for Spark to broadcast, the target is filtered
during the scan and is not shuffled. New or heavily changed day partitions are cheaper to overwrite than to join,
and `stage_day_overwrite` stages them for the same commit.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import all_of, first_match
from tillhouse.functions.times import DATE_PARTITION_COLUMNS, partition_date
from tillhouse.operators.day_plan import (
    TASK_COLUMN,
    is_large_row_count,
    mark_partitioned,
    plan_days,
)
from tillhouse.operators.key_index import find_days_with_keys
from tillhouse.operators.relational import (
    anti_join,
    lookup_join,
    semi_join,
    split_by_key_bitmap,
    prefiltered_semi_join,
    union_all,
)
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import (
    Changes,
    Folder,
    Partition,
    Snapshot,
    Table,
    count_rows_by_day,
    collect_day_partitions,
)

# An existing day is fully recomputed if its potentially changed rows reach both this fraction and this row count.
WHOLE_DAY_SHARE, WHOLE_DAY_ROWS = 0.125, 100


class DuplicateKeyError(ValueError):
    """Raised when a merge source has duplicate keys, which would make the result nondeterministic."""


@dataclass(frozen=True)
class PartitionOverwrite:
    """Day partitions staged in `draft` for a merge, with the target folders they replace and changed row counts."""

    draft: Snapshot | None = None
    replaced: frozenset[Folder] = frozenset()
    counts: Counter = field(default_factory=Counter)


def new(name: str) -> Column:
    """Reference a source column in a merge condition."""
    return F.col(f"new.{name}")


def old(name: str) -> Column:
    """Reference a target column in a merge condition."""
    return F.col(f"old.{name}")


def has_higher_precedence(precedence: Sequence[str]) -> Column:
    """Return a merge condition that is true when the source row has higher `precedence` than the target row."""
    return F.struct(*map(new, precedence)) > F.struct(*map(old, precedence))


def require_unique(source: DataFrame, keys: Sequence[str]) -> None:
    duplicate = (
        source.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > 1)
        .drop("_rows")
        .first()
    )
    if duplicate:
        raise DuplicateKeyError(f"the source repeats the key {duplicate.asDict()}")


def stage_day_overwrite(
    base: Snapshot, wanted: DataFrame, keys: Sequence[str], days: Collection[date]
) -> PartitionOverwrite:
    """Stage `wanted` as the full contents of `days`. Unchanged days keep their existing folders."""
    staged = base.draft("merge", wanted)
    existing_days = base.days.intersection(days)
    changed_days = staged.days - existing_days
    counts = Counter(inserted=staged.read(changed_days).count())
    if existing_days:
        changes = Changes(
            staged,
            added=staged.folders_of(existing_days),
            removed=base.folders_of(existing_days),
        )
        for day, action, count in _count_changes_by_day(changes, keys).collect():
            changed_days.add(day)
            counts[action] += count
        # Different hashes prove a change, but equal hashes may be collisions, so compare the remaining days row by row.
        if unverified := changes.on(existing_days - changed_days):
            changed_days |= collect_day_partitions(
                unverified.delta(*staged.schema.names)
            )
    return PartitionOverwrite(
        replace(staged, folders=staged.folders_of(changed_days)),
        base.folders_of(changed_days),
        counts,
    )


@scratch_scope()
def upsert(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update_if: Column | bool = True,
    keys_fix_day: bool = False,
    source_days: Collection[date] = (),
    source_on: Callable[[set[date]], DataFrame] | None = None,
    progress: dict | None = None,
) -> Snapshot:
    """Insert new keys and fully replace matched rows where `update_if` is true. `source` must be unique on `keys`.

    Set `keys_fix_day` if the keys determine the day partition. Only the source's partitions are then scanned for
    matches, and any `source_days` missing from the table are written directly. Otherwise the scan is pruned using
    the table's index or buckets, if any. `source_on` returns the source rows for given days; pass it when that is
    cheaper than filtering `source`.
    """
    base = table.latest()
    if not base.folders:
        return base.commit("load", source, progress=progress)
    overwrite = None
    if keys_fix_day and (new_days := set(source_days) - base.days):
        if source_on:
            new_day_rows = source_on(new_days)
            source = source_on(set(source_days) - new_days)
        else:
            is_new_day = partition_date().isin(new_days).eqNullSafe(True)
            new_day_rows = source.where(is_new_day)
            source = source.where(~is_new_day)
        overwrite = stage_day_overwrite(base, new_day_rows, keys, new_days)
    source = materialize(source.drop(TASK_COLUMN))
    if keys_fix_day:
        target = _read_target_rows(base, collect_day_partitions(source))
    elif tuple(keys) in table.indexed_by:
        target = _read_target_rows(
            base, find_days_with_keys(base, source.select(*keys))
        )
    else:
        target = _read_target_rows(base, table.buckets_of(source.select(*keys)))
    action = first_match({"updated": F.lit(update_if)}, otherwise="ignored")
    matches = _select_merge_changes(
        _join_source_to_target(source, target, keys, "inner"), map(new, keys), action
    )
    changes = _label_source_rows(source, matches, keys).where(
        F.col("_action") != "ignored"
    )
    return _commit_changes(base, changes, keys, progress, overwrite)


def upsert_by_partition(
    table: Table, source: DataFrame, keys: Sequence[str]
) -> Snapshot:
    """Upsert an external source into a daily table, matching on `keys` plus year, month and day.

    Only the source's partitions are read, so an existing key that arrives with a different day is inserted as a
    second row. Raises `DuplicateKeyError` if the source has duplicate merge keys.
    """
    merge_keys = [*keys, *DATE_PARTITION_COLUMNS]
    require_unique(source, merge_keys)
    return upsert(table, source, merge_keys, keys_fix_day=True)


@scratch_scope()
def reconcile(
    table: Table,
    wanted: DataFrame,
    keys: Sequence[str],
    *,
    within: DataFrame,
    days: Collection[date] | None = None,
    whole: PartitionOverwrite | None = None,
    progress: dict | None = None,
) -> Snapshot:
    """Synchronize the target rows of the groups in `within` with `wanted`, leaving all other rows unchanged.

    This is an upsert that skips unchanged rows and deletes rows of those groups that are missing from `wanted`.
    Only the given `days`, or the groups' buckets, are scanned. Other day partitions staged for overwrite in
    `whole` are published in the same commit.
    """
    base = table.latest()
    target = union_all(
        [
            _read_target_rows(base, table.buckets_of(within) if days is None else days),
            wanted.limit(0),
        ]
    )
    joined = _join_source_to_target(
        wanted.withColumn("_is_wanted", F.lit(True)),
        prefiltered_semi_join(target, within),
        keys,
        "full",
    )
    action = first_match(
        {
            "inserted": old("write_id").isNull(),
            "deleted": new("_is_wanted").isNull(),
            "updated": ~_null_safe_match(wanted.columns),
        }
    )
    columns = (
        F.coalesce(new(name), old(name)).alias(name) if name in keys else new(name)
        for name in wanted.columns
    )
    return _commit_changes(
        base, _select_merge_changes(joined, columns, action), keys, progress, whole
    )


@scratch_scope()
def reconcile_days(
    table: Table,
    keys: Sequence[str],
    *,
    source: Callable[[set[date]], DataFrame],
    build: Callable[[DataFrame], DataFrame],
    within: DataFrame,
    days: set[date],
    progress: dict | None = None,
) -> Snapshot:
    """Run `reconcile` on a table whose day partitions are derived by applying `build` to those days' `source` rows.

    Any `days` missing from the table are built in full, so `within` need not list their groups. Days on which the
    groups in `within` account for a large fraction of the rows are also rebuilt in full.
    """
    base = table.latest()
    overwrite_days = (days - base.days) | _find_days_to_overwrite(base, within, days)
    overwrite = (
        stage_day_overwrite(base, build(source(overwrite_days)), keys, overwrite_days)
        if overwrite_days
        else None
    )
    days = days - overwrite_days
    rebuilt_rows = (
        build(materialize(prefiltered_semi_join(source(days), within))).drop(
            TASK_COLUMN
        )
        if days
        else base.read(days)
    )
    return reconcile(
        table,
        rebuilt_rows,
        keys,
        within=within,
        days=days,
        whole=overwrite,
        progress=progress,
    )


@scratch_scope()
def apply_actions(
    table: Table, source: DataFrame, keys: Sequence[str], updates: Sequence[str]
) -> Snapshot:
    """Run a conditional merge driven by the source's `merge_action` column.

    'UPDATE' sets the `updates` columns of a matched row, and 'INSERT' adds an unmatched row.
    Other source rows are ignored, and source columns that are not in the target schema are dropped.
    """
    base, source = table.latest(), materialize(source)
    require_unique(source, keys)
    joined = _join_source_to_target(
        source,
        semi_join(_read_target_rows(base, None), source.select(*keys)),
        keys,
        "left",
    )
    is_matched = old("write_id").isNotNull()
    action = first_match(
        {
            "inserted": (new("merge_action") == "INSERT") & ~is_matched,
            "updated": (new("merge_action") == "UPDATE")
            & is_matched
            & ~_null_safe_match(updates),
        }
    )
    columns = (
        (
            new(name)
            if name in updates
            else F.when(is_matched, old(name)).otherwise(new(name)).alias(name)
        )
        for name in base.schema.names
    )
    return _commit_changes(
        base, _select_merge_changes(joined, columns, action), keys, None
    )


def with_merge_action(
    merged: DataFrame, target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row of an upsert result as 'kept', 'inserted' or 'updated' for auditing."""
    for flag, df in (("_in_target", target), ("_in_source", source)):
        merged = lookup_join(merged, df.select(*keys, F.lit(True).alias(flag)), keys)
    action = first_match(
        {"kept": F.isnull("_in_source"), "inserted": F.isnull("_in_target")},
        otherwise="updated",
    )
    return merged.withColumn("merge_action", action).drop("_in_target", "_in_source")


def _null_safe_match(columns: Sequence[str]) -> Column:
    return all_of(new(name).eqNullSafe(old(name)) for name in columns)


def _read_target_rows(
    base: Snapshot, partitions: Collection[Partition] | None
) -> DataFrame:
    """Read the target rows, with the `write_id` and `_partition` that identify each row's folder."""
    return base.scan(base.folders_of(partitions)).withColumn(
        "_partition", base.table.partition()
    )


def _join_source_to_target(
    source: DataFrame, target: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return source.alias("new").join(target.alias("old"), _null_safe_match(keys), how)


def _select_merge_changes(
    joined: DataFrame, columns: Iterable[Column], action: Column
) -> DataFrame:
    """Select `columns`, the action and the target folder for each joined row with a non-null `action`."""
    labelled = joined.select(
        *columns, action.alias("_action"), old("write_id"), old("_partition")
    )
    return materialize(labelled.dropna(subset="_action"))


def _label_source_rows(
    source: DataFrame, matches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label `source` rows from `matches`, defaulting to 'inserted'. For large sources, most inserts skip the join."""
    if not is_large_row_count(source.count()):
        return lookup_join(source, matches, keys).fillna("inserted", "_action")
    candidates, unmatched = split_by_key_bitmap(source, matches.select(*keys))
    return union_all(
        [materialize(lookup_join(candidates, matches, keys)), unmatched]
    ).fillna("inserted", "_action")


def _find_days_to_overwrite(
    base: Snapshot, groups: DataFrame, days: set[date]
) -> set[date]:
    row_counts = {
        day: count
        for day, count in count_rows_by_day(base.read(days)).items()
        if count >= WHOLE_DAY_ROWS
    }
    affected_counts = count_rows_by_day(semi_join(base.read(row_counts), groups))
    return {
        day
        for day, count in affected_counts.items()
        if count >= max(WHOLE_DAY_SHARE * row_counts[day], WHOLE_DAY_ROWS)
    }


def _count_changes_by_day(changes: Changes, keys: Sequence[str]) -> DataFrame:
    """Count inserted, updated and deleted keys per day, shuffling a key hash and a row hash instead of each row."""

    def null_safe_hash(columns: Sequence[str]) -> Column:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        return F.xxhash64(*columns, *map(F.isnull, columns))

    by_key = changes.signed_rows().groupBy(
        partition_date().alias("_partition"), null_safe_hash(keys)
    )
    net_changes = by_key.agg(
        F.sum("weight").alias("weight"),
        F.bit_xor(null_safe_hash(changes.current.schema.names)).alias("bits"),
    )
    weight = F.col("weight")
    action = first_match(
        {"inserted": weight > 0, "deleted": weight < 0, "updated": F.col("bits") != 0}
    )
    return net_changes.groupBy("_partition", action).count().dropna()


def _repartition_by_day(
    rows: DataFrame, superset: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition `rows` for a daily table, sizing the plan from a `superset` that can be counted without a shuffle."""
    plan = plan_days(superset.withColumn("_date", partition_date()), "_date", keys)
    return (
        plan.deal(rows.withColumn("_date", partition_date())).drop("_date")
        if plan
        else rows
    )


def _union_unchanged_rows(
    rows: DataFrame,
    base: Snapshot,
    folders: set[Folder],
    changed_keys: DataFrame,
    *,
    by_day: bool,
) -> DataFrame:
    """Add the rows in `folders` whose key is not in `changed_keys`. Most avoid a shuffle if days have few files."""
    target = base.scan(folders).drop("write_id")
    candidates, unmatched = split_by_key_bitmap(target, changed_keys)
    to_shuffle = union_all([anti_join(candidates, changed_keys), rows])
    if base.table.daily and len(target.inputFiles()) <= 2 * len(folders):
        to_shuffle = (
            _repartition_by_day(
                to_shuffle, union_all([candidates, rows]), changed_keys.columns
            )
            if by_day
            else to_shuffle
        )
        return mark_partitioned(union_all([unmatched, base.table.balanced(to_shuffle)]))
    to_shuffle = union_all([unmatched, to_shuffle])
    return (
        _repartition_by_day(to_shuffle, union_all([target, rows]), changed_keys.columns)
        if by_day
        else to_shuffle
    )


def _commit_changes(
    base: Snapshot,
    changes: DataFrame,
    keys: Sequence[str],
    progress: dict | None,
    whole: PartitionOverwrite | None = None,
) -> Snapshot:
    """Apply and commit the labelled `changes`. Only per-folder counts are collected to the driver."""
    action = F.col("_action")
    whole = whole or PartitionOverwrite()
    metrics = Counter(inserted=0, updated=0, deleted=0)
    affected_folders = set()
    for action_name, write_id, partition, count in (
        changes.groupBy("_action", "write_id", "_partition").count().collect()
    ):
        metrics[action_name] += count
        if write_id:
            affected_folders.add(Folder(write_id, partition))

    rows = (
        changes.where(action != "deleted").drop("_action", "write_id", "_partition")
        if metrics.total()
        else None
    )
    by_day = base.table.daily and is_large_row_count(metrics.total())
    if affected_folders:
        rows = _union_unchanged_rows(
            rows,
            base,
            affected_folders,
            changes.where(action != "inserted").select(*keys),
            by_day=by_day,
        )
    elif by_day:
        rows = _repartition_by_day(rows, rows, keys)
    metrics.update(whole.counts)
    replaced_folders = affected_folders | whole.replaced
    return base.commit(
        "merge",
        rows,
        draft=whole.draft,
        replacing=replaced_folders,
        progress=progress,
        metrics=metrics,
    )
