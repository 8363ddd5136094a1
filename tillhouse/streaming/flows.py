"""Standalone streaming queries, for maintaining one table without running the whole platform."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.bronze import to_raw
from tillhouse.model.silver import CLEANING_RULES, clean
from tillhouse.operators.merge import upsert
from tillhouse.plans.bronze import DeliveryListener
from tillhouse.plans.lake import Lake, clean_table
from tillhouse.plans.silver import upsert_raw_rows
from tillhouse.plans.steps import (
    Outcome,
    Step,
    run_post_load_maintenance,
    require_success,
    run_jobs_concurrently,
)
from tillhouse.sources.feeds import Feed
from tillhouse.sources.landing import Delivery, Landing
from tillhouse.sources.table import Table


def start_cleaning(
    lake: Lake,
    landing: Landing,
    feeds: Sequence[Feed],
    downstream_steps: Sequence[Step] = (),
    *,
    every_seconds: float | None = None,
    on_stored: DeliveryListener | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of `feeds` directly into their silver tables, then run `downstream_steps`.

    The feeds share one query, so downstream tables have a single writer regardless of which feed has new data.
    `on_stored` is called for each delivery once it is committed to all tables.
    """

    def upsert_delivery(delivery: Delivery) -> Outcome:
        table_name = clean_table(delivery.feed)
        raw_rows = to_raw(delivery.rows, delivery.feed)
        snapshot = lake.table(table_name).latest()
        if delivery.is_new_to(snapshot):
            snapshot = upsert_raw_rows(
                snapshot.table,
                raw_rows,
                CLEANING_RULES[delivery.feed.name],
                delivery.progress,
            )
        return Outcome(table_name, run_post_load_maintenance(snapshot))

    def process_batch(deliveries: list[Delivery]) -> None:
        jobs = {
            clean_table(delivery.feed): partial(upsert_delivery, delivery)
            for delivery in deliveries
        }
        require_success(run_jobs_concurrently(lake.spark, jobs))
        for step in downstream_steps:
            step.run(lake)
        if on_stored:
            for delivery in deliveries:
                on_stored(delivery)

    stream_name = "_".join(["silver", *(feed.name for feed in feeds)])
    return landing.follow(
        feeds, lake.checkpoint(stream_name), process_batch, every_seconds
    )


def get_first_seen_table(lake: Lake, feed: Feed) -> Table:
    """Return the append-only target table of `start_deduplication`."""
    return lake.table(
        f"mart_first_seen_{feed.name}", daily=True, layout=CLEANING_RULES[feed.name].ddl
    )


def start_deduplication(
    lake: Lake,
    landing: Landing,
    feed: Feed,
    *,
    every_seconds: float | None = None,
    on_stored: DeliveryListener | None = None,
) -> StreamingQuery:
    """Deduplicate a feed by key, appending a cleaned row only the first time its key is seen.

    The target table is the deduplication state. For sales, only the day partitions present in the batch are checked.
    """
    table = get_first_seen_table(lake, feed)
    rules = CLEANING_RULES[feed.name]
    insert_if_absent = partial(
        upsert,
        table,
        keys=rules.sort_key,
        update_if=False,
        keys_fix_day=rules.key_fixes_day,
    )

    def process_batch(deliveries: list[Delivery]) -> None:
        (delivery,) = deliveries
        if delivery.is_new_to(table.latest()):
            cleaned_rows = clean(to_raw(delivery.rows, feed), rules)
            run_post_load_maintenance(
                insert_if_absent(cleaned_rows, progress=delivery.progress)
            )
        if on_stored:
            on_stored(delivery)

    return landing.follow(
        [feed], lake.checkpoint(f"first_seen_{feed.name}"), process_batch, every_seconds
    )
