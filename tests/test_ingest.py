"""Tests for ingesting landing files into raw tables. All addresses and malformed files are synthetic."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.rows import (
    EDGE_CASE_TEXTS,
    make_pos_row,
    generate_dirty_tables,
    make_shipment_row,
    order,
)
from tests.support import (
    assert_matches_sql,
    list_data_files,
    write_landing_csv,
    create_df,
    sort_rows,
    stop_after_storing,
    values,
)
from tillhouse.definitions import definition
from tillhouse.model.silver import ColumnMapping
from tillhouse.plans.backfill import load_clean_tables
from tillhouse.plans.branch_lines import load_lines
from tillhouse.plans.bronze import ingest, ingest_report, raw_partition_report
from tillhouse.plans.lake import raw_table
from tillhouse.plans.steps import require_success
from tillhouse.sources.feeds import FEEDS, ONLINE, POS, SHIPMENTS
from tillhouse.sources.landing import Landing, UnsupportedFileError


def read_raw_rows(lake, feed, *columns):
    return values(lake.table(raw_table(feed)).read(), *columns)


def make_orders_without_metadata(invoices):
    return [
        {name: order(0, invoice_no=invoice)[name] for name in ONLINE.columns}
        for invoice in invoices
    ]


def test_ingests_rows_exactly_once_across_batches_and_restart(
    spark, lake, tmp_path, messy_dir
):
    landing = Landing(spark, tmp_path / "landing", files_per_batch=1)
    tables = generate_dirty_tables()
    for feed in FEEDS:
        write_landing_csv(landing, feed, tables[feed.archive_table][:50])
    assert all(
        outcome.error for outcome in ingest(lake, landing, on_stored=stop_after_storing)
    )
    for feed in FEEDS:
        write_landing_csv(landing, feed, tables[feed.archive_table][50:90])
        write_landing_csv(landing, feed, tables[feed.archive_table][90:])
    outcomes = require_success(ingest(lake, landing))

    for feed in FEEDS:
        assert_matches_sql(
            lake.table(raw_table(feed)).read(),
            definition(f"raw_{feed.name}"),
            messy_dir,
        )
    assert_matches_sql(
        raw_partition_report(lake), definition("raw_partition_report"), messy_dir
    )
    report = {row.feed: row for row in ingest_report(outcomes).collect()}
    for feed in FEEDS:
        metrics = report[feed.name]
        assert (
            metrics.rows_read
            == len(tables[feed.archive_table])
            == metrics.table_rows + metrics.rows_dropped
        )

    rerun_outcomes = require_success(ingest(lake, landing))
    assert [
        (outcome.skipped, outcome.snapshot.version) for outcome in rerun_outcomes
    ] == [(True, 3)] * 4


def test_preserves_text_with_lf_and_crlf_line_endings(lake, landing):
    expected = []
    for line_end in ("\n", "\r\n"):
        rows = [
            order(len(line_end), description=text, delivery_date=text)
            for text in EDGE_CASE_TEXTS
        ]
        with write_landing_csv(landing, ONLINE, rows, line_end=line_end).open(
            "a", newline=""
        ) as file:
            file.write(line_end)
        expected += [(len(line_end), text, text) for text in EDGE_CASE_TEXTS]
    require_success(ingest(lake, landing))
    assert read_raw_rows(
        lake, ONLINE, "row_no", "description", "delivery_date"
    ) == sort_rows(expected)

    write_landing_csv(landing, ONLINE, [order(3)], line_end="\r")
    assert "in its header" in str(ingest(lake, landing, [ONLINE])[0].error)


@pytest.mark.parametrize("on_stored", [None, stop_after_storing])
def test_fails_if_file_grows_after_ingestion(lake, landing, on_stored):
    file = write_landing_csv(landing, ONLINE, [order(1)])
    ingest(lake, landing, [ONLINE], on_stored=on_stored)
    original = file.read_text()
    file.write_text(original + original.splitlines()[1].replace("1,", "2,", 1))
    (outcome,) = ingest(lake, landing, [ONLINE])
    assert ("have changed since" if on_stored else "bytes when it was read") in str(
        outcome.error
    )
    file.write_text(original)
    require_success(ingest(lake, landing, [ONLINE]))
    assert read_raw_rows(lake, ONLINE, "row_no") == [(1,)]


def test_batches_respect_byte_limit(spark, lake, tmp_path):
    landing = Landing(spark, tmp_path / "landing", bytes_per_batch=2500)
    batch_row_counts = []
    for row_no in range(3):
        write_landing_csv(landing, ONLINE, [order(row_no, description="x" * 1000)])
    require_success(
        ingest(
            lake,
            landing,
            [ONLINE],
            on_stored=lambda batch: batch_row_counts.append(batch.rows_read),
        )
    )
    assert batch_row_counts == [2, 1]


def test_unapproved_columns_are_never_stored(lake, landing):
    row = make_pos_row(1) | {"coupon": "SPRING", "mail": "someone@example.invalid"}
    write_landing_csv(
        landing, POS, [row], header=[name.title().replace("_", "") for name in row]
    )
    require_success(ingest(lake, landing))
    assert read_raw_rows(lake, POS) == [
        (
            *(make_pos_row(1) | {"bill_date": datetime(2024, 3, 1, 11)}).values(),
            2024,
            3,
            1,
        )
    ]

    write_landing_csv(landing, POS, [row | {"row_no": 2}])
    require_success(ingest(lake, landing, [POS.approving("coupon_code")]))
    assert read_raw_rows(lake, POS, "row_no", "coupon_code") == [
        (1, None),
        (2, "SPRING"),
    ]
    assert not any(
        b"example.invalid" in file.read_bytes() for file in list_data_files(lake.root)
    )


def test_failed_feed_is_reported_without_blocking_other_feeds(lake, landing):
    write_landing_csv(landing, ONLINE, [order(1)])
    row_without_timestamp = {
        name: value for name, value in make_pos_row(1).items() if name != "bill_date"
    }
    invalid_file = write_landing_csv(landing, POS, [row_without_timestamp])
    write_landing_csv(landing, SHIPMENTS, [make_shipment_row(1)]).with_suffix(
        ".xlsx"
    ).write_text("a workbook")
    online, pos, warehouse, shipments = ingest(lake, landing)
    assert [online.status, pos.status, warehouse.status, shipments.status] == [
        "done",
        "failed",
        "skipped",
        "failed",
    ]
    assert f"{invalid_file} lacks the time column bill_date" in str(pos.error)
    assert isinstance(shipments.error, UnsupportedFileError)

    invalid_file.write_text(
        ",".join(make_pos_row(1))
        + "\n"
        + ",".join(str(value or "") for value in make_pos_row(1).values())
    )
    require_success(ingest(lake, landing, [POS]))
    assert read_raw_rows(lake, POS, "row_no") == [(1,)]


def test_files_are_never_silently_skipped(lake, landing):
    write_landing_csv(landing, ONLINE, [order(1)])
    require_success(ingest(lake, landing))
    old_file = write_landing_csv(landing, ONLINE, [order(2)])
    os.utime(old_file, (1_000_000_000,) * 2)
    require_success(ingest(lake, landing))
    assert read_raw_rows(lake, ONLINE, "row_no") == [(1,), (2,)]

    (old_file.parent / "unwritten.csv").touch()
    with pytest.raises(UnsupportedFileError, match="an empty file"):
        landing.count_files(ONLINE)

    (old_file.parent / "march").mkdir()
    (old_file.parent / "march" / "nested.csv").write_bytes(old_file.read_bytes())
    with pytest.raises(UnsupportedFileError, match="nested.csv"):
        landing.count_files(ONLINE)


def test_recovers_after_invalid_file_is_removed(lake, landing):
    write_landing_csv(landing, ONLINE, [order(1)])
    invalid_file = write_landing_csv(landing, ONLINE, [order(2) | {"row_no": "two"}])
    assert "without a readable row_no" in str(ingest(lake, landing, [ONLINE])[0].error)
    invalid_file.unlink()
    require_success(ingest(lake, landing, [ONLINE]))
    assert read_raw_rows(lake, ONLINE, "row_no") == [(1,)]


def test_load_lines_counts_malformed_lines_and_is_idempotent(spark, lake):
    raw_lines = ['a "header', "B1,P1", 'B2,"P2', ""]
    rows = [
        (line_no, "pos", line_no, raw_line)
        for line_no, raw_line in enumerate(raw_lines, 1)
    ]
    lines_df = create_df(
        spark, "line_id bigint, feed string, line_no int, raw_line string", rows
    )
    snapshot = load_lines(lake.table("bronze_branch_pos"), lines_df, POS, load_no=1)
    assert (values(snapshot.read(), "bill_no", "qty"), snapshot.metrics) == (
        [("B1", None)],
        {"malformed_lines": 1},
    )
    assert load_lines(snapshot.table, lines_df, POS, load_no=1) == snapshot


def test_batch_without_valid_rows_writes_nothing(lake, landing):
    write_landing_csv(landing, ONLINE, [])
    write_landing_csv(landing, ONLINE, [order(1, invoice_date="soon")])
    (outcome,) = ingest(lake, landing, [ONLINE])
    assert outcome.counts == {"rows_read": 1, "rows_dropped": 1}
    assert not outcome.snapshot.exists


def test_strict_mode_rejects_invalid_numbers_and_writes_nothing(lake, landing):
    write_landing_csv(
        landing, ONLINE, [order(1, quantity="2.5"), order(2, cost_price="n/a")]
    )
    (outcome,) = ingest(lake, landing, [ONLINE], strict=True)
    assert "cost_price is 'n/a' in row 2" in str(outcome.error)
    assert not list_data_files(lake.root)


def test_rows_without_metadata_are_numbered_by_file_mtime_and_line(
    spark, lake, tmp_path
):
    landing = Landing(spark, tmp_path / "landing", stamped=False)

    def write_orders(mtime_offset: int, *invoices: str) -> None:
        os.utime(
            write_landing_csv(landing, ONLINE, make_orders_without_metadata(invoices)),
            (1_700_000_000 + mtime_offset,) * 2,
        )

    write_orders(2, "c", "d", "e")
    write_orders(1, "a", "b")
    require_success(ingest(lake, landing))
    write_orders(3, "f")
    require_success(ingest(lake, landing))
    rows = read_raw_rows(lake, ONLINE, "row_no", "invoice_no")
    assert [invoice for _, invoice in rows] == list("abcdef")
    assert len(dict(rows)) == landing.read(ONLINE).count() == 6


def test_large_non_multiline_file_is_partitioned_and_preserves_row_order(
    spark, lake, tmp_path, configured
):
    configured({"spark.sql.files.maxPartitionBytes": "4k"})
    landing = Landing(spark, tmp_path / "landing", stamped=False, multi_line=False)
    invoices = list(map(str, range(300)))
    write_landing_csv(landing, ONLINE, make_orders_without_metadata(invoices))
    assert landing.read(ONLINE).rdd.getNumPartitions() > 3
    require_success(ingest(lake, landing))
    assert [
        invoice for _, invoice in read_raw_rows(lake, ONLINE, "row_no", "invoice_no")
    ] == invoices


def test_lost_checkpoint_does_not_duplicate_rows(lake, landing, monkeypatch):
    write_landing_csv(landing, ONLINE, [order(1)])
    require_success(ingest(lake, landing))
    monkeypatch.setattr(
        lake, "checkpoint", lambda stream: str(Path(lake.root) / "elsewhere" / stream)
    )
    (outcome,) = ingest(lake, landing, [ONLINE])
    assert "LostCheckpointError" in str(outcome.error)
    assert read_raw_rows(lake, ONLINE, "row_no") == [(1,)]
