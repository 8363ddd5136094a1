"""Feed row builders for tests. All names, locations, addresses and malformed lines are synthetic."""

from datetime import datetime, timedelta
from random import Random

from tillhouse.sources.feeds import FEEDS, ONLINE, POS, SHIPMENTS, WAREHOUSE, Feed

# Values that CSV readers commonly alter during parsing.
EDGE_CASE_TEXTS = [
    " spaces ",
    'a "b", c',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "a\\",
    '\\"',
    "#",
    "null",
    "\0",
    "é" * 50_000,
    None,
]


def _make_row(feed: Feed, row_no: int, fields: dict) -> dict:
    return (
        {"row_no": row_no, "landed_at": datetime(2024, 3, 10)}
        | dict.fromkeys(feed.columns)
        | fields
    )


def order(row_no: int, **fields) -> dict:
    defaults = {
        "invoice_no": "100",
        "stock_code": "P1",
        "description": "Mug",
        "quantity": "2",
        "invoice_date": "2024-03-01 10:00:00",
        "unit_price": "1.50",
        "customer_id": "7",
        "country": "Norland",
    }
    return _make_row(ONLINE, row_no, defaults | fields)


def make_pos_row(row_no: int, **fields) -> dict:
    defaults = {
        "bill_no": "B1",
        "item_code": "P1",
        "product_name": "Store mug",
        "qty": "1",
        "bill_date": "2024-03-01 11:00:00",
        "rate": "2.00",
        "loyalty_id": "7",
        "nation": "Norland",
        "store_city": "Ashby",
    }
    return _make_row(POS, row_no, defaults | fields)


def make_warehouse_row(row_no: int, **fields) -> dict:
    defaults = {
        "log_id": "L1",
        "warehouse_code": "W1",
        "sku_id": "P1",
        "item_name": "Mug, stoneware",
        "movement_type": "INWARD",
        "quantity_change": "10",
        "event_date": "2024/03/01",
    }
    return _make_row(WAREHOUSE, row_no, defaults | fields)


def make_shipment_row(row_no: int, **fields) -> dict:
    defaults = {
        "invoice_id": "100",
        "ship_timestamp": "2024-03-02 09:00:00",
        "delivery_timestamp": "2024-03-04 08:00:00",
        "city": "Corley",
        "country": "Norland",
    }
    return _make_row(SHIPMENTS, row_no, defaults | fields)


def make_correction(feed: Feed, original: dict, update: dict) -> dict:
    """Return a copy of `update` with the business key of `original`."""
    key_columns = {
        ONLINE: ("invoice_no", "stock_code", "quantity", "invoice_date"),
        POS: ("bill_no", "item_code", "qty", "bill_date"),
        WAREHOUSE: ("log_id",),
        SHIPMENTS: ("invoice_id",),
    }[feed]
    return update | {name: original[name] for name in key_columns}


# Low cardinality forces duplicate keys and ties. 02:30 on 10 March falls in New York's DST gap.
_DAYS = "2023-12-24 2024-01-20 2024-03-10 2024-06-15 2024-06-30 2024-10-01 2024-12-20 2025-01-11".split()
_TIMESTAMPS = [
    datetime.fromisoformat(f"{day} {time}")
    for day in _DAYS
    for time in ("00:00", "02:30", "23:59:59")
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "  ",
    "pending",
    "2024-02-30 10:00:00",
    "2024-3-1 10:00:00",
    "31-04-2024",
    "Foo 01, 2024",
]
_INVOICES = [
    *map(str, range(100, 112)),
    " 103 ",
    "C100",
    "C101",
    "c102",
    "CC104",
    "C",
    "",
    None,
]
_PRODUCTS = ["P1", "P1", "p1 ", "P2", "P2", "P3", "P4", "P5", "é6", " ", "", None]
_NAMES = [
    "Mug",
    " mug ",
    "Bowl",
    'Jug, "large"',
    "two\nlines",
    "tab\t",
    "Čaša",
    "back\\slash",
    " ",
    "",
    None,
]
_QUANTITIES = [
    "1",
    "1",
    "2",
    "2.0",
    " 3 ",
    "2.5",
    "-2.5",
    "-1",
    "+4",
    "0",
    "1,000",
    "n/a",
    "1e2",
    " ",
    None,
]
_PRICES = [
    "1.005",
    "2.50",
    "2.5",
    "19.99",
    "0.004",
    "7",
    "123456.789",
    "0",
    "-3",
    ".5",
    "NaN",
    "",
    None,
]
_CUSTOMERS = [
    "7",
    "7",
    "7",
    " 7",
    "8",
    "9",
    "10",
    "11",
    "unknown",
    "Unknown",
    " ",
    None,
]
_CITIES = ["Ashby", "Ashby", "ASHBY", " Corley", "Ébury", "Unknown", " ", None]
_COUNTRIES = ["Norland", "Norland", "Norland", "norland", "Sudland", "", None]
_ISO_FORMAT = "%Y-%m-%d %H:%M:%S"


def generate_dirty_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate all archive tables with nulls, invalid values, duplicates, corrections and late-arriving rows."""
    rng = Random(seed)
    feed_tables = {
        feed.archive_table: _generate_dirty_feed(rng, feed) for feed in FEEDS
    }
    return feed_tables | {
        "landing_lines": _generate_dirty_lines(rng),
        "legacy_customers": _generate_dirty_history(rng),
        "load_ledger": _generate_dirty_ledger(rng),
    }


def _generate_dirty_fields(rng: Random, feed: Feed, event_time: datetime) -> dict:
    def timestamp_choices(ts: datetime, *formats: str) -> list[str | None]:
        return (
            _INVALID_TIMESTAMPS
            if rng.random() < 0.08
            else [
                ts.strftime(fmt) for fmt in formats or (_ISO_FORMAT, f" {_ISO_FORMAT} ")
            ]
        )

    choices = {
        ONLINE: [
            _INVOICES,
            _PRODUCTS,
            _NAMES,
            _QUANTITIES,
            timestamp_choices(event_time),
            _PRICES,
            _CUSTOMERS,
            _COUNTRIES,
            _CITIES,
        ],
        POS: [
            [*_INVOICES, "B1", "B2", "B3"],
            [*_PRODUCTS[:5], "S1", None],
            _NAMES,
            _QUANTITIES,
            timestamp_choices(event_time, _ISO_FORMAT, "%d-%m-%Y"),
            _PRICES,
            _CUSTOMERS,
            _COUNTRIES,
            _CITIES,
        ],
        WAREHOUSE: [
            [*(f"L{i}" for i in range(70)), " L1", "", None],
            ["W1", "W2", None],
            ["p1", "P3", "P3", "X9", " ", "", None],
            _NAMES,
            _NAMES,
            ["INWARD", " outward", "OUTWARD", "ADJUSTMENT", "LOST", None],
            _QUANTITIES,
            timestamp_choices(event_time, "%Y/%m/%d", "%b %d, %Y"),
            _NAMES,
            _COUNTRIES,
        ],
        SHIPMENTS: [
            [*_INVOICES[3:], "B1", *map(str, range(900, 960))],
            timestamp_choices(event_time),
            timestamp_choices(event_time + timedelta(hours=rng.choice([0, 48]))),
            timestamp_choices(event_time + timedelta(hours=rng.choice([1, 49, 120]))),
            _CITIES,
            _COUNTRIES,
        ],
    }[feed]
    choices += [_PRICES] * (len(feed.columns) - len(choices))
    return dict(zip(feed.columns, map(rng.choice, choices), strict=True))


def _generate_dirty_feed(rng: Random, feed: Feed) -> list[dict]:
    rows = []
    # Row numbers are shuffled, so updates to a record can arrive out of order.
    for row_no in rng.sample(
        range(1, 5000), 120 if feed in (WAREHOUSE, SHIPMENTS) else 300
    ):
        event_time = rng.choice(_TIMESTAMPS)
        fields = _generate_dirty_fields(rng, feed, event_time)
        if rows and rng.random() < 0.25:
            fields = make_correction(feed, rng.choice(rows), fields)
        rows.append(
            _make_row(
                feed,
                row_no,
                fields
                | {"landed_at": event_time + timedelta(days=rng.choice([0, 0, 1, 40]))},
            )
        )
    return rows + rng.sample(rows, 15)


def _generate_dirty_lines(rng: Random) -> list[dict]:
    fields = [
        "12",
        " -3 ",
        "4.5",
        "2024-03-01 10:00:00",
        '"a, ""b"""',
        '""',
        "",
        " ",
        "back\\",
        "x@example.invalid",
    ]
    edge_case_lines = [
        None,
        "",
        'a,"b',
        'a"b,c',
        '"a"b,c',
        ",",
        '"' + "long " * 3000 + '"',
    ]
    lines = []
    for file_id, feed in enumerate(
        ["pos"] * 6 + ["online", "shipments", "warehouse", "POS", "retired"]
    ):
        defaults, landed_at = rng.choices(fields, k=16), rng.choice(_TIMESTAMPS)
        for line_no in range(1, 12):
            line_fields = [
                field if rng.random() < 0.95 else rng.choice(fields)
                for field in defaults
            ]
            text = ",".join(line_fields[: rng.choice([3, 6, 12, 13, 14, 14, 15, 16])])
            metadata = {
                "line_id": len(lines),
                "file_id": file_id,
                "feed": feed,
                "line_no": line_no,
            }
            raw_line = text if rng.random() < 0.8 else rng.choice(edge_case_lines)
            lines.append(metadata | {"landed_at": landed_at, "raw_line": raw_line})
    return lines


def _generate_dirty_history(rng: Random) -> list[dict]:
    timestamps = [
        datetime(2022, 5, 1),
        datetime(2022, 5, 1, 8),
        datetime(2023, 2, 1),
        *_TIMESTAMPS[:2],
    ]
    return [
        {
            "customer_key": key,
            "customer_id": rng.choice(
                ["7", "7", "8", "9", "10", "Unknown", "50", "51", "52", "53"]
            ),
            "city": rng.choice(["Ashby", "Unknown", None]),
            "country": rng.choice(["Norland", None]),
            "source_name": rng.choice(["Online", "POS"]),
            "valid_from": rng.choice(timestamps),
            "valid_to": rng.choice([None, None, *timestamps]),
            "is_current": rng.random() < 0.4,
        }
        for key in rng.sample(range(1000), 30)
    ]


def _generate_dirty_ledger(rng: Random) -> list[dict]:
    return [
        {
            "consumer": rng.choice(["cleaner", "Cleaner", "exporter"]),
            "feed": rng.choice(["online", "pos", "warehouse", "shipments", "retired"]),
            "read_through": rng.choice([None, datetime(2030, 1, 1), *_TIMESTAMPS[::5]]),
            "saved_at": rng.choice(_TIMESTAMPS[:2]),
        }
        for _ in range(30)
    ]
