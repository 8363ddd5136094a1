"""Helpers for writing test input and comparing results."""

import csv
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.definitions import definition
from tillhouse.functions.numbers import cast_decimals_to_double
from tillhouse.plans.lake import FACT_SHIPMENTS
from tillhouse.sources.feeds import FEEDS, Feed
from tillhouse.sources.landing import Delivery, Landing

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_SCHEMAS = {
    **{
        f.archive_table: {"row_no": pa.int64(), "landed_at": _TIME}
        | dict.fromkeys(f.columns, _TEXT)
        for f in FEEDS
    },
    "landing_lines": {
        "line_id": pa.int64(),
        "file_id": pa.int64(),
        "feed": _TEXT,
        "line_no": pa.int32(),
        "landed_at": _TIME,
        "raw_line": _TEXT,
    },
    "legacy_customers": {
        "customer_key": pa.int64(),
        **dict.fromkeys(("customer_id", "city", "country", "source_name"), _TEXT),
        "valid_from": _TIME,
        "valid_to": _TIME,
        "is_current": pa.bool_(),
    },
    "load_ledger": {
        "consumer": _TEXT,
        "feed": _TEXT,
        "read_through": _TIME,
        "saved_at": _TIME,
    },
}


def write_archive(archive_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a feed archive as Parquet and return its path. Omitted tables are written empty."""
    archive_dir.mkdir(exist_ok=True)
    for name, columns in _SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            archive_dir / f"{name}.parquet",
        )
    return str(archive_dir)


def write_landing_csv(
    landing: Landing,
    feed: Feed,
    rows: Sequence[dict],
    header: Sequence[str] | None = None,
    line_end: str = "\n",
) -> Path:
    """Atomically write `rows` to a new CSV file in the feed's landing directory."""
    path = Path(landing.folder(feed)) / f"{uuid4().hex}.csv"
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    with temp_path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(header or (rows[0] if rows else _SCHEMAS[feed.archive_table]))
        writer.writerows(row.values() for row in rows)
    return temp_path.rename(path)


def stop_after_storing(_delivery: Delivery) -> None:
    """Listener that interrupts a stream after a batch is written but before it is checkpointed."""
    raise InterruptedError("stopped by the test")


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, ordered by `sort_rows`."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return `rows` sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def run_sql(sql: str, archive_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in _SCHEMAS:
            connection.read_parquet(f"{archive_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, archive_dir: str) -> None:
    """Assert that `actual_df` has the same columns and rows as `sql` run against the archive.

    Floats and decimals are compared to 13 significant digits.
    """
    actual = actual_df.toArrow()
    expected = run_sql(sql, archive_dir)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert _normalize_rows(actual) == _normalize_rows(
        expected.select(actual.column_names)
    )


def assert_matches_definition(
    actual_df: DataFrame, table_name: str, archive_dir: str
) -> None:
    """Assert that a lake table's rows match its SQL definition."""
    definition_name = "shipment_fact" if table_name == FACT_SHIPMENTS else table_name
    assert_matches_sql(
        cast_decimals_to_double(actual_df), definition(definition_name), archive_dir
    )


def _normalize_rows(table: pa.Table) -> list[tuple]:
    def round_value(value):
        return (
            float(f"{float(value):.13g}")
            if isinstance(value, float | Decimal)
            else value
        )

    return sort_rows(tuple(map(round_value, row.values())) for row in table.to_pylist())
