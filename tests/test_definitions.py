"""Every job with a fixed result gives the rows of its plain SQL definition, as computed by DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tillhouse.catalog import ESTIMATE_REPORTS
from tillhouse.definitions import definition
from tillhouse.plans import backfill, branch_lines, legacy, maintenance
from tillhouse.quality import lineage, reconciliation
from tillhouse.reports import dashboard

EMPTY_RESULT_QUERIES = (
    branch_lines.silver_schema_evolve,
    reconciliation.revenue_reconciliation,
    backfill.silver_pos,
    backfill.gold_dim_customer,
    legacy.scd_merge_conditional,
    maintenance.replay_from_bronze,
    lineage.lineage_counts,
    dashboard.dashboard_refresh,
)


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_dir, empty_dir, sample_dir, sample_lake):
    """The selected `CASES`, running side by side. One alone is a chain of tiny stages that leaves most cores idle."""
    archives = {
        "messy archive": messy_dir,
        "empty archive": empty_dir,
        "sample lake": sample_dir,
    }
    paths = archives | {"sample lake": sample_lake.root}

    def compare(job, source: str) -> None:
        assert_matches_sql(
            job(spark, paths[source]), definition(job.__name__), archives[source]
        )

    selected = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["source"]): pool.submit(compare, **case) for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("estimate", ESTIMATE_REPORTS)
def test_nothing_is_estimated_from_an_empty_archive(spark, empty_dir, estimate):
    assert estimate(spark, empty_dir).collect() == []
