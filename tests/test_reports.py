"""Report tests on small datasets, with hand-computed results for ties, nulls and date boundaries."""

from datetime import date, datetime

import pytest

from tests.rows import make_pos_row, make_warehouse_row, make_shipment_row, order
from tests.support import values, write_archive
from tillhouse.plans.progress import changed_sources, late_data_policy
from tillhouse.reports.customers import customer_cohort_retention
from tillhouse.reports.fulfilment import cancellation_matching
from tillhouse.reports.inventory import slow_moving_stock, stockout_spells
from tillhouse.reports.kpis import kpi_clv
from tillhouse.reports.revenue import best_city_by_month, revenue_year_over_year


@pytest.fixture
def answer(spark, tmp_path):
    return lambda report, *columns, **tables: values(
        report(spark, write_archive(tmp_path, tables)), *columns
    )


def make_orders(fields: str, *rows: tuple) -> list[dict]:
    """Build online order lines with a unit price of 1 and unique invoice numbers, unless overridden in `fields`."""
    overrides = (dict(zip(fields.split(), row, strict=True)) for row in rows)
    return [
        order(n, **({"invoice_no": str(n), "unit_price": "1"} | row))
        for n, row in enumerate(overrides, 1)
    ]


def march_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 3, day, hour)


def test_stockout_starts_at_zero_spans_inactive_days_and_can_be_open_ended(answer):
    movements = [(1, 5), (3, -5), (6, -2), (10, 3), (12, -4), (12, 4), (20, -1)]
    logs = [
        make_warehouse_row(
            n,
            log_id=str(n),
            event_date=f"2024/03/{day:02d}",
            quantity_change=str(abs(units)),
        )
        | {"movement_type": "OUTWARD" if units < 0 else "INWARD"}
        for n, (day, units) in enumerate(movements)
    ]
    logs.append(make_warehouse_row(9, warehouse_code=None, quantity_change="n/a"))
    assert answer(stockout_spells, warehouse_logs=logs) == [
        (None, "P1", date(2024, 3, 1), None, None, 0),
        ("W1", "P1", date(2024, 3, 3), date(2024, 3, 10), 7, -2),
        ("W1", "P1", date(2024, 3, 20), None, None, 0),
    ]


def test_days_of_cover_uses_inclusive_90_day_window_and_excludes_returns(answer):
    stock = {"P1": "10", "P2": "4", "P3": "0"}
    logs = [
        make_warehouse_row(n, log_id=sku, sku_id=sku, quantity_change=units)
        for n, (sku, units) in enumerate(stock.items())
    ]
    sales = make_orders(
        "invoice_no stock_code quantity invoice_date",
        ("1", "P1", "100", "2024-01-01 23:59:59"),
        ("2", "P1", "10", "2024-01-02 00:00:00"),
        ("C3", "P2", "7", "2024-03-01 00:00:00"),
        ("4", "P2", "-7", "2024-03-31 08:00:00"),
    )
    columns = (
        "product_id",
        "stock",
        "units_sold",
        "turnover",
        "days_of_cover",
        "is_overstocked",
    )
    expected = [("P1", 10, 10, 1.0, 90.0, False), ("P2", 4, 0, 0.0, None, True)]
    assert (
        answer(slow_moving_stock, *columns, warehouse_logs=logs, web_orders=sales)
        == expected
    )


def test_cancellation_matches_latest_order_at_or_before_its_timestamp(answer):
    orders = make_orders(
        "invoice_no stock_code quantity invoice_date",
        ("7", "P1", "1", "2024-03-01 23:00:00"),
        ("7", "P1", "2", "2024-03-01 23:00:00"),
        ("7", "P1", "3", "2024-03-05 10:00:00"),
        ("7", None, "1", "2024-03-01 10:00:00"),
        ("C7", "P1", "-9", "2024-03-01 22:59:59"),
        ("C7", "P1", "-9", "2024-03-02 01:00:00"),
        ("C7", "P1", "9", "2024-03-05 10:00:00"),
        ("C7", None, "-1", "2024-03-09 10:00:00"),
    )
    actual = answer(
        cancellation_matching,
        "row_no",
        "original_row_no",
        "days_to_cancel",
        web_orders=orders,
    )
    assert actual == [(5, None, None), (6, 2, 1), (7, 3, 0), (8, None, None)]


def test_yoy_growth_requires_comparable_month_and_positive_baseline(answer):
    earlier = "2023-12-31 23:59:59"
    later = "2024-12-01 00:00:00"
    orders = make_orders(
        "stock_code quantity invoice_date",
        *[
            ("BOTH", "8", earlier),
            ("BOTH", "10", later),
            ("BOTH", "99", "2025-01-01 00:00:00"),
        ],
        *[
            ("GONE", "5", earlier),
            ("NEW", "3", later),
            ("REFUND", "-2", earlier),
            ("JUNK", "n/a", later),
        ],
    )
    columns = ("product_id", "year", "month", "revenue", "revenue_last_year", "growth")
    assert answer(revenue_year_over_year, *columns, web_orders=orders) == [
        ("BOTH", 2024, 12, 10, 8, 0.25),
        ("GONE", 2024, 12, 0, 5, -1),
        ("JUNK", 2024, 12, 0, 0, None),
        ("NEW", 2024, 12, 3, 0, None),
        ("REFUND", 2024, 12, 0, -2, None),
    ]


def test_city_ranking_ignores_case_breaks_ties_by_name_and_includes_unranked_in_total(
    answer,
):
    city_sales = [
        ("Ashby", 1),
        ("ASHBY", 2),
        ("Dale", 2),
        ("Ébury", 2),
        ("unknown", 10),
    ]
    bills = [
        make_pos_row(n, bill_no=f"B{n}", store_city=city, qty=str(qty), rate="1")
        for n, (city, qty) in enumerate(city_sales)
    ]
    bills += [
        make_pos_row(9 + qty, qty=str(qty), bill_date="01-04-2024") for qty in (1, -1)
    ]
    columns = ("month", "rank_no", "city", "revenue", "revenue_share")
    assert answer(
        best_city_by_month,
        *columns,
        pos_bills=bills,
        web_orders=[order(1)],
        shipments=[make_shipment_row(1)],
    ) == [
        (3, 1, "ASHBY", 3, 0.15),
        (3, 2, "CORLEY", 3, 0.15),
        (3, 3, "DALE", 2, 0.1),
        (4, 1, "ASHBY", 0, None),
    ]


def test_clv_counts_customer_versions_with_non_null_amounts_and_rounds_half_up(answer):
    orders = make_orders(
        "customer_id country quantity unit_price invoice_date",
        ("7", "Norland", "1", "10.02", str(march_datetime(1))),
        ("7", "Sudland", "-1", "4", str(march_datetime(2))),
        ("8", "Norland", "0", "1", str(march_datetime(1))),
        ("9", "Norland", "n/a", "1", str(march_datetime(1))),
        (None, "Norland", "1", "1", str(march_datetime(1))),
        (" ", "Sudland", "1", "3", str(march_datetime(2))),
    )
    assert answer(kpi_clv, web_orders=orders) == [(2.51,)]


def test_changed_sources_uses_latest_ledger_entry_and_treats_rows_at_watermark_as_read(
    answer,
):
    orders = make_orders(
        "landed_at", (march_datetime(1),), (march_datetime(2),), (march_datetime(3),)
    )
    entries = [
        *[
            ("rewound", "online", march_datetime(3), march_datetime(4)),
            ("rewound", "online", march_datetime(1), march_datetime(5)),
        ],
        *[
            ("tied", "online", None, march_datetime(4)),
            ("tied", "online", march_datetime(3), march_datetime(4)),
        ],
        *[
            ("new", "online", None, march_datetime(4)),
            ("new", "pos", None, march_datetime(4)),
            ("new", "Online", None, march_datetime(4)),
        ],
    ]
    ledger = [
        dict(zip(("consumer", "feed", "read_through", "saved_at"), entry, strict=True))
        for entry in entries
    ]
    assert answer(
        changed_sources, web_orders=orders + orders[2:], load_ledger=ledger
    ) == [
        ("new", "online", None, True, 4, 1, march_datetime(3)),
        ("new", "pos", None, False, 0, None, None),
        ("rewound", "online", march_datetime(1), True, 3, 2, march_datetime(3)),
        ("tied", "online", march_datetime(3), False, 0, None, march_datetime(3)),
    ]


def test_row_at_watermark_of_either_feed_is_late(answer):
    orders = make_orders(
        "landed_at invoice_date",
        *[
            (march_datetime(5, 23), str(march_datetime(1))),
            (march_datetime(6), str(march_datetime(2))),
            (march_datetime(6), str(march_datetime(4))),
        ],
        *[
            (march_datetime(6, 23), str(march_datetime(4, 1))),
            (march_datetime(7), "never"),
        ],
    )
    bills = [make_pos_row(1, landed_at=march_datetime(5), bill_date="04-03-2024")]
    assert answer(late_data_policy, web_orders=orders, pos_bills=bills) == [
        (date(2024, 3, 5), "online", datetime(1900, 1, 1), 1, 0, None),
        (date(2024, 3, 5), "pos", datetime(1900, 1, 1), 1, 0, None),
        (date(2024, 3, 6), "online", march_datetime(4), 1, 2, march_datetime(2)),
    ]


def test_cohort_retention_attributes_cancellations_to_order_month_and_includes_inactive_months(
    answer,
):
    orders = make_orders(
        "invoice_no customer_id quantity invoice_date",
        ("1", "7", "10", "2024-02-29 23:59:59"),
        ("C1", "7", "-4", "2024-03-01 00:00:00"),
        ("2", "8", "2", "2024-02-01 00:00:00"),
        ("3", "8", "6", "2024-04-01 00:00:00"),
        ("4", "9", "n/a", "2024-04-30 00:00:00"),
        ("5", None, "50", "2024-06-01 00:00:00"),
    )
    assert answer(customer_cohort_retention, web_orders=orders) == [
        (date(2024, 2, 1), 0, 2, 2, 1.0, 8.0, 4.0),
        (date(2024, 2, 1), 1, 2, 0, 0.0, 0.0, 4.0),
        (date(2024, 2, 1), 2, 2, 1, 0.5, 6.0, 7.0),
        (date(2024, 4, 1), 0, 1, 1, 1.0, 0.0, 0.0),
    ]
