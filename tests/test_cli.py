"""End-to-end CLI tests covering the data lake lifecycle."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.rows import make_pos_row, order
from tests.support import write_landing_csv, write_archive
from tillhouse import cli
from tillhouse.plans.lake import DASHBOARD, FACT_SALES
from tillhouse.sources.feeds import ONLINE, POS


@pytest.fixture
def run(spark, lake, capsys, monkeypatch):
    """Provide a helper that runs a command on the test lake, checks its exit code and returns normalized stdout."""
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)

    def run_command(command: str, *args, code: int = 0) -> str:
        assert cli.main([command, lake.root, *map(str, args)]) == code
        return " ".join(capsys.readouterr().out.replace("|", " ").split())

    return run_command


def read_json(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in directory.rglob("part-*.json")
        for line in file.read_text().splitlines()
    ]


def test_load_report_and_maintenance_commands(run, lake, landing, tmp_path):
    landing_args = ("--landing", tmp_path / "landing")
    write_landing_csv(
        landing, ONLINE, [order(1), order(1), order(2, invoice_date="never")]
    )
    write_landing_csv(landing, POS, [make_pos_row(1, buy_price="?")])
    assert "bronze_pos failed" in run("ingest", *landing_args, "--strict", code=1)
    assert "silver_pos done" in run("clean", *landing_args)
    assert "gold_kpi_summary done" in run("refresh")
    assert "gold_kpi_summary skipped" in run("sync", *landing_args)
    run("stream", *landing_args, "--once", "--dashboard")
    assert "gold_kpi_summary total_revenue NULL 5.0" in run(
        "sql", "SELECT * FROM mart_dashboard"
    )
    run("dashboard")
    assert lake.table(DASHBOARD).latest().version == 1
    run("monitor", *landing_args, "--once")

    assert "online 3 1" in run(
        "sql", "SELECT feed, row_count, invalid_rows FROM quality_feed_health"
    )
    assert "100 pending" in run(
        "sql", "SELECT invoice_id, status FROM mart_order_status"
    )
    run(
        "report",
        "kpi_sales_channel",
        "--output",
        tmp_path / "channels",
        "--format",
        "json",
    )
    assert sorted(tuple(row.values()) for row in read_json(tmp_path / "channels")) == [
        ("Online", 3),
        ("Store", 2),
    ]
    assert run("check") == "the star schema is sound"
    assert "Landing online 3 4" in run("lineage", *landing_args)
    assert {
        "layer": "Bronze",
        "entity": "online",
        "row_count": 2,
        "layer_total": 3,
    } in read_json(Path(lake.root))

    assert "2 overwrite" in run("replay", "pos", "2024-03-01", "2024-03-31")
    assert "2 overwrite" in run("compact", "silver_pos")
    assert "1 append" in run("history", "bronze_pos")
    assert run("expired", "silver_pos", "--keep", 1) == ""


def test_archive_backfill_workflow(run, lake, tmp_path):
    rows = [
        order(day, invoice_no=f"day-{day}", landed_at=datetime(2024, 3, day))
        for day in (1, 2, 3, 4)
    ]
    archive_dir = write_archive(
        tmp_path / "archive",
        {ONLINE.archive_table: [*rows, order(9, unit_price=" free ")]},
    )
    assert "gold_fact_sales done" in run(
        "backfill", "--archive", archive_dir, "--since=2024-03-02", "--until=2024-03-04"
    )
    assert "day-2 day-3" in run(
        "sql", "SELECT min(invoice_id), max(invoice_id) FROM gold_fact_sales"
    )
    assert "kpi_revenue_trend_month 2024-03 NULL 6.0" in run("dashboard")
    assert "gold_fact_sales done" in run("restate", "online")
    assert "2024 3 Online 6.00 0.00 0.00 0.00 6.00 0.00 6.00" in run("reconcile")
    lake.table(FACT_SALES).append(lake.table(FACT_SALES).read())
    run("reconcile", code=1)
    assert "online bad_price 1" in run("quarantine", "--archive", archive_dir)
    assert '"unit_price":" free "' in run(
        "sql", "SELECT raw_values FROM quality_quarantine"
    )
