"""Incremental table loads, post-load maintenance and concurrent job execution."""

import logging
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.compaction import compact_fragmented_partitions
from tillhouse.operators.key_index import update_index
from tillhouse.plans.lake import Lake
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.table import Snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """The result of loading one table. `snapshot` is the post-load state, or None if the load failed."""

    table: str
    snapshot: Snapshot | None = None
    skipped: bool = False
    counts: dict[str, int] = field(default_factory=dict)
    error: Exception | None = None

    @property
    def status(self) -> str:
        return "failed" if self.error else "skipped" if self.skipped else "done"


class LoadError(RuntimeError):
    """Raised when one or more tables fail to load."""


@dataclass(frozen=True)
class Step:
    """A pipeline step that derives a table from its input tables.

    `build` takes the input DataFrames and returns the full table. `update` takes the target table, the progress
    to commit and each input's `Changes`. Tables without an `update` are small enough to overwrite in full.
    """

    table: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    update: Callable[..., Snapshot] | None = None

    @scratch_scope()
    def run(
        self,
        lake: Lake,
        pinned: dict[str, Snapshot] | None = None,
        *,
        rebuild: bool = False,
    ) -> Outcome:
        """Load the table from the `pinned` input snapshots, or from the latest ones by default.

        Set `rebuild` to do a full refresh when the inputs have changed extensively. No Spark job runs if they are
        unchanged. Input versions are committed atomically with the data, so a crash cannot leave them out of sync.
        """
        inputs = {
            name: pinned[name] if pinned else lake.table(name).latest()
            for name in self.inputs
        }
        progress = {name: snapshot.version for name, snapshot in inputs.items()}
        table = lake.table(self.table)
        current = table.latest()
        changes = [
            snapshot.since(current.progress.get(name, 0))
            for name, snapshot in inputs.items()
        ]
        if current.exists and not any(changes):
            return Outcome(self.table, current, skipped=True)
        if current.folders and self.update and not rebuild:
            updated = self.update(table, progress, *changes)
        else:
            df = self.build(*(snapshot.read() for snapshot in inputs.values()))
            updated = table.overwrite(df, progress=progress)
        log.info("%s is at version %d %s", self.table, updated.version, updated.metrics)
        return Outcome(
            self.table, run_post_load_maintenance(updated), counts=updated.metrics
        )


def run_post_load_maintenance(snapshot: Snapshot) -> Snapshot:
    """Compact fragmented partitions and update the table's indexes. Called by the table's writer after a load."""
    compacted = compact_fragmented_partitions(snapshot)
    _map_concurrently(
        snapshot.table.spark,
        partial(update_index, compacted),
        snapshot.table.indexed_by,
    )
    return compacted


def run_jobs_concurrently(
    spark: SparkSession, jobs: dict[str, Callable[[], Outcome]]
) -> list[Outcome]:
    """Run load jobs for independent tables concurrently. A failed job is reported without stopping the others."""

    def run_job(table: str) -> Outcome:
        try:
            return jobs[table]()
        except Exception as error:
            log.exception("%s failed", table)
            return Outcome(table, error=error)

    return _map_concurrently(spark, run_job, jobs)


def require_success(results: Iterable[Outcome]) -> list[Outcome]:
    """Return the results as a list, or raise `LoadError` if any load failed."""
    results = list(results)
    failed = [result for result in results if result.error]
    if failed:
        raise LoadError(
            "; ".join(f"{result.table}: {result.error}" for result in failed)
        ) from failed[0].error
    return results


def _map_concurrently[A, R](
    spark: SparkSession, func: Callable[[A], R], items: Collection[A]
) -> list[R]:
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
