"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import os
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.rows import make_pos_row, generate_dirty_tables, make_shipment_row, order
from tests.support import assert_matches_sql, write_landing_csv, values
from tillhouse.definitions import definition
from tillhouse.plans.lake import FACT_SALES, FEED_HEALTH
from tillhouse.sources.feeds import FEEDS, ONLINE, POS, SHIPMENTS
from tillhouse.sources.landing import Landing
from tillhouse.streaming import marts
from tillhouse.streaming.health import start_health_monitor
from tillhouse.streaming.platform import Platform


def write_landing_batch(
    landing, batch_index: int, num_batches: int, feeds=FEEDS
) -> None:
    """Write one batch of the dirty tables to the landing zone. Batches are interleaved so each covers every day."""
    tables = generate_dirty_tables()
    for feed in feeds:
        write_landing_csv(
            landing, feed, tables[feed.archive_table][batch_index::num_batches]
        )


def test_health_monitor_preserves_counts_across_restart(lake, landing, messy_dir):
    for batch_index in range(2):
        write_landing_batch(landing, batch_index, 2)
        start_health_monitor(lake, landing).awaitTermination()
    assert_matches_sql(
        lake.table(FEED_HEALTH).read(), definition("feed_health"), messy_dir
    )


def test_health_monitor_counts_malformed_rows_and_never_drops_late_data(lake, landing):
    for _ in range(2):
        valid_rows = [order(day, landed_at=datetime(2024, 3, day)) for day in (1, 10)]
        file = write_landing_csv(
            landing,
            ONLINE,
            [*valid_rows, order(2) | {"row_no": "two"}, order(3, landed_at="never")],
        )
        os.utime(file, (datetime(2024, 3, 20, 12, tzinfo=UTC).timestamp(),) * 2)
        start_health_monitor(lake, landing).awaitTermination()
    counts_df = (
        lake.table(FEED_HEALTH)
        .read()
        .select(F.day("landed_hour"), "row_count", "invalid_rows")
    )
    assert values(counts_df) == [(1, 2, 0), (10, 4, 2), (20, 2, 2)]


def test_health_monitor_reads_landing_files_without_ingestion_metadata(
    spark, lake, tmp_path
):
    landing = Landing(spark, tmp_path / "landing", stamped=False)
    write_landing_csv(
        landing,
        POS,
        [
            {name: make_pos_row(0, qty=qty)[name] for name in POS.columns}
            for qty in ("1", "n/a")
        ],
    )
    start_health_monitor(lake, landing).awaitTermination()
    assert values(
        lake.table(FEED_HEALTH).read(), "feed", "row_count", "invalid_rows"
    ) == [("pos", 2, 1)]


def test_platform_refreshes_views_and_stops_both_streams_on_exit(spark, lake, landing):
    with Platform(lake, landing, marts=[marts.ORDER_MART]).start(
        live_seconds=0.5, chunk_seconds=1
    ) as platform:
        write_landing_csv(landing, ONLINE, [order(1)])
        platform.drain()
        assert values(spark.table(FACT_SALES), "city") == [("Unknown",)]
        write_landing_csv(landing, SHIPMENTS, [make_shipment_row(1)])
        platform.drain()
        assert values(spark.table(FACT_SALES), "city") == [("Corley",)]
        assert values(marts.get_order_status(lake), "status") == [("on_time",)]
    assert spark.streams.active == []


def test_platform_wait_propagates_stream_failure(spark, lake, landing):
    write_landing_csv(landing, POS, [make_pos_row(1)]).with_suffix(".xlsx").write_text(
        "a workbook"
    )
    with Platform(lake, landing, [POS]).start() as platform:
        with pytest.raises(StreamingQueryException, match="accepts only .csv files"):
            platform.wait()
    assert spark.streams.active == []
