"""Skew-tolerant temporal joins and window operations that spread each key's rows across tasks.

A plain window partitioned by customer sorts all of a customer's rows on one core. These operators split each key's
rows into ranges and run the window per key and range. State is propagated across range boundaries through one or
two rows per range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.relational import lookup_join, union_all


def interval_join(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    *,
    few: int = 8,
    gridded_keys: int = 100_000,
) -> DataFrame:
    """Left join each row to the `history` row with the same key that is valid at its `time_col`.

    A key's [`valid_from`, `valid_to`) intervals must not overlap; a null `valid_to` is open-ended. `rows` is scanned
    once and shuffled at most once. If a key has at most `few` intervals, its rows are compared with all of them. Of
    the other keys, the top `gridded_keys` by interval count are split into as many time bins as they have intervals,
    and each row is compared only with the intervals that overlap its bin.
    """
    bin_specs = history.groupBy(key).agg(
        F.count("*").alias("_cells"),
        F.min("valid_from").alias("_first"),
        F.max("valid_from").alias("_last"),
    )
    bin_specs = F.broadcast(
        bin_specs.where(F.col("_cells") > few)
        .orderBy(F.desc("_cells"), key)
        .limit(gridded_keys)
    )

    def get_bin(timestamp: Column) -> Column:
        first, last = F.col("_first"), F.col("_last")
        elapsed, span = (
            (end - first).cast("long")
            for end in (F.least(F.greatest(timestamp, first), last), last)
        )
        return F.coalesce(F.floor(elapsed / (span + 1) * F.col("_cells")), F.lit(0))

    def assign_bins(df: DataFrame, bin_expr: Column) -> DataFrame:
        return lookup_join(df, bin_specs, [key]).select(
            *df.columns, bin_expr.alias("_cell")
        )

    start = F.col("valid_from")
    end = F.col("valid_to")
    event_time = F.col(time_col)
    intervals = assign_bins(
        history,
        F.explode(F.sequence(get_bin(start), get_bin(F.coalesce(end, "_last")))),
    )
    intervals = intervals.withColumnsRenamed({key: "_own_key", "_cell": "_own_cell"})
    same_key_and_bin = F.col(key).eqNullSafe(F.col("_own_key")) & (
        F.col("_cell") == F.col("_own_cell")
    )
    joined = assign_bins(rows, get_bin(event_time)).join(
        intervals,
        same_key_and_bin & (start <= event_time) & (end.isNull() | (event_time < end)),
        "left",
    )
    return joined.drop("_cell", "_own_key", "_own_cell")


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    history_time_col: str,
) -> DataFrame:
    """Left join each row to the latest `history` row with the same key at or before its `time_col`.

    `history` must have at most one row per key and timestamp; its columns are null for unmatched rows. Joining on
    the key alone would pair every row with every history row of that key. Instead, only distinct timestamps are
    sorted, one day at a time, and the result is joined back on key and timestamp.
    """
    history_struct = F.struct(*(name for name in history.columns if name not in keys))
    history_entries = history.select(
        *keys, F.col(history_time_col).alias("_at"), history_struct.alias("_entry")
    )
    lookup_times = (
        rows.select(*keys, F.col(time_col).alias("_at"))
        .distinct()
        .withColumn("_is_asked", F.lit(True))
    )
    events = union_all([lookup_times, history_entries]).withColumn(
        "_day", F.col("_at").cast("date")
    )

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        events.groupBy(*keys, "_day")
        .agg(F.max_by("_entry", f"_entry.{history_time_col}").alias("_entry"))
        .withColumn(
            "_entry", F.last("_entry", ignorenulls=True).over(prior_days_window)
        )
        .where(F.col("_entry").isNotNull())
    )
    # Nulls sort first, so the carried-forward entry starts its day and history entries precede lookups at the same time.
    day_window = Window.partitionBy(*keys, "_day").orderBy("_at", "_is_asked")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = (
        union_all([events, carried_forward])
        .withColumn("_entry", F.last("_entry", ignorenulls=True).over(running_window))
        .where("_is_asked")
        .select(*keys, F.col("_at").alias(time_col), "_entry.*")
    )
    return lookup_join(rows, forward_filled, [time_col, *keys])


def with_position(rows: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add each row's 1-based chronological `position` within its key, and the key's row count as `key_rows`.

    The first rows of a key's days share a window partition that computes the daily offsets and the total, which are
    then propagated to the remaining rows of each day.
    """
    day = F.col(time_col).cast("date")
    day_window = Window.partitionBy(key, "_day")
    with_day_counts = rows.withColumn("_day", day).withColumns(
        {
            "_number": F.row_number().over(day_window.orderBy(time_col)),
            "_day_rows": F.count("*").over(day_window),
        }
    )
    with_offsets = with_day_counts.withColumn(
        "_day", F.when(F.col("_number") > 1, day)
    ).withColumns(
        {
            "_earlier": F.sum("_day_rows").over(day_window.orderBy(time_col))
            - F.col("_day_rows"),
            "_all": F.sum("_day_rows").over(day_window),
        }
    )
    return with_offsets.withColumn("_day", day).select(
        *rows.columns,
        (
            F.first("_earlier").over(day_window.orderBy(time_col)) + F.col("_number")
        ).alias("position"),
        F.first("_all").over(day_window.orderBy(time_col)).alias("key_rows"),
    )


def with_adjacent_rows(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add the structs `previous` and `next`: the adjacent rows of the same key, or null at either end.

    `order_by` must be unique within a key. Rows are range-partitioned evenly, so partitions stay small even if all
    of a key's rows fall on one day. Spark computes the range boundaries once, so a retried task gets the same range.
    """
    range_window = Window.partitionBy(key, "_stretch").orderBy(*order_by)
    row = F.struct(*rows.columns)
    neighbours = {
        "previous": F.lag(row).over(range_window),
        "next": F.lead(row).over(range_window),
    }
    has_both_neighbours = F.col("previous").isNotNull() & F.col("next").isNotNull()
    return (
        rows.repartitionByRange(key, *order_by)
        .withColumn("_stretch", F.spark_partition_id())
        .withColumns(neighbours)
        .withColumn("_stretch", F.when(has_both_neighbours, F.col("_stretch")))
        .withColumns(
            {
                name: F.coalesce(name, neighbour)
                for name, neighbour in neighbours.items()
            }
        )
        .drop("_stretch")
    )
