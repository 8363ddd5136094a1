"""Incremental refresh of aggregate tables without rescanning the full input."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.merge import reconcile
from tillhouse.operators.relational import anti_join, semi_join, union_all
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.table import Snapshot, Table


@scratch_scope()
def refresh_aggregate(
    table: Table,
    keys: Sequence[str],
    *,
    combine: Callable[[DataFrame], DataFrame],
    increments: DataFrame,
    withdrawn: DataFrame,
    whole_input: Callable[[], DataFrame],
    progress: dict | None = None,
) -> Snapshot:
    """Merge `increments` into the stored aggregates.

    `combine` aggregates rows by key and must accept its own output as input. A sum can be retracted with a negative
    increment, but a minimum or maximum cannot: a stored row that matches a row in `withdrawn` may hold a stale
    min or max, so only those groups are recomputed from `whole_input`.
    """
    affected_keys = materialize(
        increments.select(*keys).union(withdrawn.select(*keys)).distinct()
    )
    if affected_keys.isEmpty():
        return table.latest().commit("merge", progress=progress)
    existing_df = table.latest().matching(affected_keys)
    keys_to_recompute = materialize(semi_join(existing_df, withdrawn).select(*keys))
    input_df = union_all([existing_df, increments])
    if not keys_to_recompute.isEmpty():
        input_df = union_all(
            [
                anti_join(input_df, keys_to_recompute),
                semi_join(whole_input(), keys_to_recompute),
            ]
        )
    return reconcile(
        table, combine(input_df), keys, within=affected_keys, progress=progress
    )
