"""SCD Type 2 history: convert observations of an entity into versions with validity intervals."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.day_plan import get_task_columns

# Maps column names to aggregate functions. Each must be able to re-aggregate its own results, like sum, min and max.
Aggregations = Mapping[str, Callable[[str], Column]]


def build_agg_columns(aggregations: Aggregations) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in aggregations.items()]


def versions(
    observations: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    aggregations: Aggregations | None = None,
) -> DataFrame:
    """Collapse each key's consecutive observations with equal `tracked_columns` (null-safe) into one version.

    `observations` must be unique by key and `valid_from`. A version takes its values from its first observation,
    except for `aggregations`, which cover all its observations. Its `valid_to` is the start of the next version,
    and `is_first` and `is_current` flag the key's first and latest versions.

    A window partitioned only by key would sort the full history of a hot key, such as a reseller, on one core. So
    runs are merged within each day first. Only a day's first and last runs can extend into other days, so only
    those enter the cross-day window. Observations already partitioned into tasks by key are not shuffled at all.
    """
    aggregations = aggregations or {}
    initial_columns = {
        "valid_to": F.lit(None).cast("timestamp_ntz"),
        "_day": F.col("valid_from").cast("date"),
    }
    daily_runs = _merge_adjacent_runs(
        observations.withColumns(initial_columns), key, tracked_columns, aggregations
    )
    is_interior_run = ~F.col("is_first") & F.col("valid_to").isNotNull()
    regrouped_runs = daily_runs.withColumn(
        "_day", F.when(is_interior_run, F.col("_day"))
    )
    flags = {
        "is_first": F.col("is_first") & F.col("_day").isNull(),
        "is_current": F.col("valid_to").isNull(),
    }
    return (
        _merge_adjacent_runs(regrouped_runs, key, tracked_columns, aggregations)
        .withColumns(flags)
        .drop("_day")
    )


def _merge_adjacent_runs(
    runs: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    aggregations: Aggregations,
) -> DataFrame:
    """Per key and `_day`, merge each open run with the next if their values match, or else close it where the next starts."""
    ordered_window = Window.partitionBy(key, "_day", *get_task_columns(runs)).orderBy(
        "valid_from"
    )
    values = F.struct(*tracked_columns)
    valid_to = F.col("valid_to")
    is_continuation = F.col("_is_absorbed")
    run_window = Window.partitionBy(key, "_day", *get_task_columns(runs), "_run")
    # A run that continues the previous one is only needed if it is closed, to supply the merged run's `valid_to`.
    run_end = F.lead(
        F.when(is_continuation, valid_to).otherwise(F.col("valid_from"))
    ).over(ordered_window)
    return (
        runs.withColumn(
            "_is_absorbed",
            F.lag(F.when(valid_to.isNull(), values))
            .over(ordered_window)
            .eqNullSafe(values),
        )
        .withColumn("_run", F.count_if(~is_continuation).over(ordered_window))
        .withColumns(
            {
                name: agg_func(name).over(run_window)
                for name, agg_func in aggregations.items()
            }
        )
        .where(~is_continuation | valid_to.isNotNull())
        .withColumns(
            {
                "valid_to": F.coalesce(valid_to, run_end),
                "is_first": F.row_number().over(ordered_window) == 1,
            }
        )
        .where(~is_continuation)
        .drop("_is_absorbed", "_run")
    )
