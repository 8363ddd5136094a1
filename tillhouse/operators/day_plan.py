"""Repartitioning by date, so that one shuffle serves both per-key operations and a date-partitioned write."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.packing import can_pack, compressed_shuffle, packed_shuffle
from tillhouse.operators.relational import lookup_join

# Marks a DataFrame as already partitioned. Table writes skip repartitioning and drop this column.
TASK_COLUMN = "_task"
ROWS_PER_TASK = 400_000
# Row count at which a smaller shuffle justifies the cost of extra jobs and of packing rows into batches.
MANY_ROWS = 250_000

# Above this many target tasks, a packed batch may hold too few rows to reduce the shuffle size.
_MAX_PACKED_TASKS = 2000
_SAMPLED_ROWS_PER_TASK = 100
_DAY_TASKS_SCHEMA = pa.schema(
    {"_day": pa.date32(), "_first_task": pa.int32(), "_tasks": pa.int32()}
)


@dataclass(frozen=True)
class DayPlan:
    """Assignment of the dates in column `time` to tasks. Small date partitions share a task; large ones are split by `key`.

    `sizes` holds the row count per date. If `is_partial` is set, rows for all other dates are filtered out.
    """

    time: str
    key: Sequence[Column | str]
    sizes: dict[date | None, int]
    is_partial: bool = False

    @property
    def days(self) -> set[date]:
        return {day for day in self.sizes if day}

    @property
    def size(self) -> int:
        return sum(self.sizes.values())

    def on(self, days: Collection[date]) -> "DayPlan":
        """Return a partial plan restricted to `days`, a subset of this plan's dates."""
        return replace(
            self, sizes={day: self.sizes[day] for day in days}, is_partial=True
        )

    def deal(self, rows: DataFrame, *, only_to_write: bool = False) -> DataFrame:
        """Add `TASK_COLUMN` and repartition by it. Windows and aggregations whose keys include it need no further shuffle.

        Setting `only_to_write` trades that guarantee for a smaller shuffle.
        """
        spark = rows.sparkSession
        rows_per_task = min(
            ceil(self.size / spark.sparkContext.defaultParallelism), ROWS_PER_TASK
        )
        assignments, row_offset = [], 0
        for day, row_count in sorted(
            self.sizes.items(), key=lambda item: item[0] or date.min
        ):
            assignments.append(
                {
                    "_day": day,
                    "_first_task": row_offset // rows_per_task,
                    "_tasks": ceil(row_count / ROWS_PER_TASK),
                }
            )
            row_offset += row_count
        num_tasks = max(
            (entry["_first_task"] + entry["_tasks"] for entry in assignments), default=1
        )
        assignments_df = F.broadcast(
            spark.createDataFrame(pa.Table.from_pylist(assignments, _DAY_TASKS_SCHEMA))
        )
        dated_df = rows.withColumn("_day", F.col(self.time).cast("date"))
        joined_df = lookup_join(
            dated_df, assignments_df, ["_day"], "inner" if self.is_partial else "left"
        )
        task_id = F.zeroifnull(
            F.col("_first_task") + F.pmod(F.hash(*self.key), F.col("_tasks"))
        )
        return _repartition_by_task(
            joined_df.select(*rows.columns, task_id.alias(TASK_COLUMN)),
            num_tasks,
            self.size,
            only_to_write,
        )


def plan_days(rows: DataFrame, time: str, key: Sequence[str]) -> DayPlan | None:
    """Return a partitioning plan, or None if `rows` is empty or a hot `key` has too many rows for one task.

    Only one count per date is collected to the driver.
    """
    row_counts = _count_rows_by_date(rows, time)
    if not row_counts or (
        max(row_counts.values()) > ROWS_PER_TASK and _has_hot_key(rows, key)
    ):
        return None
    return DayPlan(time, key, row_counts)


def plan_across_days(rows: DataFrame, time: str, key: Sequence[str]) -> DayPlan | None:
    """Like `plan_days`, for a `key` that can span dates. Return None if the input is small or has a hot key."""
    plan = DayPlan(time, key, _count_rows_by_date(rows, time))
    return (
        plan
        if is_large_row_count(plan.size)
        and not (plan.size > ROWS_PER_TASK and _has_hot_key(rows, key))
        else None
    )


def repartition_by_key(
    rows: DataFrame, key: Sequence[Column | str], size: int, min_tasks: int = 1
) -> DataFrame:
    """Hash-partition about `size` rows by `key`, regardless of date, and add `TASK_COLUMN`. Hot keys are not split."""
    num_tasks = max(
        ceil(size / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
        min_tasks,
    )
    return _repartition_by_task(
        rows.withColumn(TASK_COLUMN, F.pmod(F.hash(*key), num_tasks)), num_tasks, size
    )


def is_large_row_count(size: int) -> bool:
    return size >= MANY_ROWS


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Use a sample to find keys with too many rows for one task. Returns at most about one key per task."""
    sample_threshold = min(_SAMPLED_ROWS_PER_TASK, ROWS_PER_TASK)
    key_counts = (
        rows.sample(sample_threshold / ROWS_PER_TASK, seed=0)
        .groupBy(*key)
        .agg(F.count("*").alias("_rows"))
    )
    return key_counts.where(F.col("_rows") > sample_threshold).drop("_rows")


def get_task_columns(rows: DataFrame) -> list[str]:
    """Return the extra window or grouping keys that avoid a shuffle if `rows` is already partitioned by task."""
    return [TASK_COLUMN] if TASK_COLUMN in rows.columns else []


def mark_partitioned(rows: DataFrame) -> DataFrame:
    """Mark `rows` as already partitioned. Use when each task holds only a few of the table's partitions."""
    return rows.withColumn(TASK_COLUMN, F.lit(None).cast("int"))


def _count_rows_by_date(rows: DataFrame, time: str) -> dict[date | None, int]:
    return dict(rows.groupBy(F.col(time).cast("date")).count().collect())


def _repartition_by_task(
    rows: DataFrame, num_tasks: int, size: int, only_to_write: bool = False
) -> DataFrame:
    if is_large_row_count(size) and num_tasks <= _MAX_PACKED_TASKS and can_pack(rows):
        return (compressed_shuffle if only_to_write else packed_shuffle)(
            rows, TASK_COLUMN, num_tasks
        )
    return rows.repartitionById(num_tasks, TASK_COLUMN)


def _has_hot_key(rows: DataFrame, key: Sequence[str]) -> bool:
    return not find_hot_keys(rows, key).isEmpty()
