"""Keep the lake up to date with two streaming flows that have independent trigger intervals."""

import logging
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.silver import CLEANING_RULES
from tillhouse.plans.bronze import DeliveryListener, ingest, start_ingest
from tillhouse.plans.gold import refresh_star
from tillhouse.plans.lake import Lake
from tillhouse.plans.silver import refresh_clean_table, refresh_clean_tables
from tillhouse.plans.steps import Step, require_success, run_jobs_concurrently
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.landing import Delivery, Landing

log = logging.getLogger(__name__)

LIVE_SECONDS = 60
CHUNK_SECONDS = 300


class Platform:
    """Orchestrate the live flow (landing files to bronze and silver) and the chunk flow (star schema refresh).

    Both run as Structured Streaming queries. The chunk flow reads the silver tables' commit logs, so it
    runs only when there are new commits. `marts` are refreshed along with the star schema. `on_stored` is
    called after each batch is written to its silver table, and `on_refreshed` after each refresh.
    """

    def __init__(
        self,
        lake: Lake,
        landing: Landing,
        feeds: Sequence[Feed] = FEEDS,
        *,
        marts: Sequence[Step] = (),
        strict: bool = False,
        on_stored: DeliveryListener | None = None,
        on_refreshed: Callable[[Lake], object] | None = None,
    ):
        self._lake = lake
        self._landing = landing
        self._feeds = feeds
        self._marts = marts
        self._on_stored = on_stored
        self._on_refreshed = on_refreshed
        self._live_options = {"strict": strict, "on_stored": self._clean}
        self._queries: list[StreamingQuery] = []

    def start(
        self, live_seconds: float = LIVE_SECONDS, chunk_seconds: float = CHUNK_SECONDS
    ) -> "Platform":
        """Start both flows from their checkpoints. When used as a context manager, the platform stops on exit."""
        require_success(refresh_clean_tables(self._lake, self._feeds))
        try:
            for feed in self._feeds:
                query = start_ingest(
                    self._lake,
                    self._landing,
                    feed,
                    every_seconds=live_seconds,
                    **self._live_options,
                )
                self._queries.append(query)
            self._queries.append(self._start_chunk_flow(chunk_seconds))
        except Exception:
            self.stop()
            raise
        return self

    def wait(self) -> None:
        """Block until any streaming query terminates, and raise its exception if it failed."""
        while self._queries and not any(
            query.awaitTermination(1) for query in list(self._queries)
        ):
            pass

    def drain(self) -> None:
        """Block until the running flows have processed all available landing files into the star schema."""
        for query in self._queries:
            query.processAllAvailable()

    def stop(self, grace_seconds: float = LIVE_SECONDS) -> None:
        """Stop both flows. A micro-batch that does not finish within `grace_seconds` is reprocessed on restart."""
        deadline = time.monotonic() + grace_seconds
        while self._queries:
            query = self._queries.pop(0)
            while (
                query.isActive
                and query.status["isTriggerActive"]
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            query.stop()

    def catch_up(self) -> None:
        """Ingest all available landing files, refresh the star schema once, and return."""
        require_success(refresh_clean_tables(self._lake, self._feeds))
        require_success(
            ingest(self._lake, self._landing, self._feeds, **self._live_options)
        )
        self._refresh()

    def __enter__(self) -> "Platform":
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def _clean(self, delivery: Delivery) -> None:
        refresh_clean_table(self._lake, CLEANING_RULES[delivery.feed.name])
        if self._on_stored:
            self._on_stored(delivery)

    def _start_chunk_flow(self, trigger_seconds: float) -> StreamingQuery:
        def refresh_gold(_batch_df: DataFrame, _batch_id: int) -> None:
            # Under fair scheduling, a dedicated pool prevents a long refresh from blocking the live flow.
            self._lake.spark.sparkContext.setLocalProperty(
                "spark.scheduler.pool", "chunk_flow"
            )
            self._refresh()

        commits_df = self._lake.spark.readStream.text(
            f"{self._lake.root}/silver/*/_commits/*.json"
        )
        return (
            commits_df.writeStream.foreachBatch(refresh_gold)
            .trigger(processingTime=f"{trigger_seconds} seconds")
            .option("checkpointLocation", self._lake.checkpoint("gold"))
            .start()
        )

    def _refresh(self) -> None:
        mart_jobs = {step.table: partial(step.run, self._lake) for step in self._marts}
        outcomes = require_success(
            [
                *refresh_star(self._lake),
                *run_jobs_concurrently(self._lake.spark, mart_jobs),
            ]
        )
        if self._on_refreshed:
            self._on_refreshed(self._lake)
        self._lake.register_views()
        log.info(
            "refreshed: %s",
            ", ".join(outcome.table for outcome in outcomes if not outcome.skipped),
        )
