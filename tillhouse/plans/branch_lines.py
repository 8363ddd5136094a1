"""Audit, profile and load CSV files from branch systems, stored as one row per text line."""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_match
from tillhouse.functions.csv_line import is_well_formed, split_fields, unquote
from tillhouse.functions.numbers import cast_decimals_to_double
from tillhouse.functions.times import DATE_PARTITION_COLUMNS, parse_time
from tillhouse.model.bronze import to_raw
from tillhouse.model.silver import POS_CLEANING
from tillhouse.operators.relational import union_all
from tillhouse.plans.lake import Lake, raw_table
from tillhouse.plans.silver import refresh_clean_table
from tillhouse.sources.archive import Archive
from tillhouse.sources.feeds import FEEDS, POS, Feed
from tillhouse.sources.table import Snapshot, Table

log = logging.getLogger(__name__)

_LINES = "landing_lines"
_BRANCH_BILLS = "bronze_branch_pos"
# Bit flags for the value types that a field may contain.
_WHOLE, _DECIMAL, _TIME, _TEXT = 1, 2, 4, 8


def parse_approved_fields(
    lines_df: DataFrame, feed: Feed, passthrough_columns: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Parse the feed's well-formed lines into its approved columns by position, dropping extra fields."""
    values = F.transform(F.slice("fields", 1, len(feed.columns)), unquote)
    return (
        _with_fields(lines_df.where(F.col("feed") == feed.name))
        .select(*passthrough_columns, values.alias("values"))
        .select(
            *passthrough_columns,
            *(
                F.get("values", position).alias(name)
                for position, name in enumerate(feed.columns)
            )
        )
    )


def load_lines(table: Table, lines_df: DataFrame, feed: Feed, load_no: int) -> Snapshot:
    """Append the approved fields of `lines_df` and report malformed lines. Skip loads that are already committed."""
    snapshot = table.latest()
    if load_no <= snapshot.progress.get("load_no", 0):
        return snapshot
    malformed_count = (
        _filter_data_lines(lines_df)
        .where((F.col("feed") == feed.name) & ~is_well_formed(F.col("raw_line")))
        .count()
    )
    log.info(
        "%s load %d: skipped %d malformed lines", feed.name, load_no, malformed_count
    )
    parsed_df = parse_approved_fields(lines_df, feed).withColumn(
        "load_no", F.lit(load_no)
    )
    return snapshot.commit(
        "append",
        parsed_df,
        progress={"load_no": load_no},
        metrics={"malformed_lines": malformed_count},
    )


def audit_lines(lines_df: DataFrame) -> DataFrame:
    """Validate lines against their feed's expected field count, and count them by file and status."""
    line = F.col("raw_line")
    expected_count = F.col("expected")
    actual_count = F.col("found")
    field_counts = F.create_map(
        *chain.from_iterable(
            (F.lit(feed.name), F.lit(len(feed.columns))) for feed in FEEDS
        )
    )
    status = first_match(
        {
            "unsupported": expected_count.isNull(),
            "header": F.col("line_no") == 1,
            "blank": line.isNull() | (line == ""),
            "malformed": actual_count.isNull(),
            "short": actual_count < expected_count,
            "long": actual_count > expected_count,
        },
        otherwise="ok",
    )
    return (
        lines_df.withColumn("expected", field_counts[F.col("feed")])
        .withColumn("found", F.when(is_well_formed(line), F.size(split_fields(line))))
        .groupBy("file_id", "feed", status.alias("status"))
        .agg(F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
    )


def infer_field_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each field in each file, in a single pass over all files."""
    value = F.col("value")
    type_mask = F.bit_or("kind")
    type_flag = (
        F.when(value.rlike(r"\A[+-]?[0-9]{1,18}\z"), _WHOLE)
        .when(value.rlike(r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"), _DECIMAL)
        .when(parse_time(value).isNotNull(), _TIME)
        .when(value != "", _TEXT)
    )
    inferred_type = first_match(
        {
            "empty": type_mask.isNull(),
            "bigint": type_mask == _WHOLE,
            "double": type_mask.isin(_DECIMAL, _DECIMAL | _WHOLE),
            "timestamp": type_mask == _TIME,
        },
        otherwise="string",
    )
    return (
        _with_fields(lines_df)
        .select("file_id", "feed", F.posexplode("fields").alias("position", "field"))
        .withColumn("value", F.trim(unquote(F.col("field"))))
        .withColumn("kind", type_flag)
        .groupBy("file_id", "feed", (F.col("position") + 1).alias("field_no"))
        .agg(inferred_type.alias("inferred_type"))
    )


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where((F.col("line_no") != 1) & (F.col("raw_line") != ""))


def _with_fields(lines_df: DataFrame) -> DataFrame:
    line = F.col("raw_line")
    return (
        _filter_data_lines(lines_df)
        .where(is_well_formed(line))
        .withColumn("fields", split_fields(line))
    )


def csv_scan_allow_list(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load and return branch POS lines, keeping only the approved columns regardless of the file headers."""
    lines_df = Archive(spark, archive_dir).table(_LINES)
    return (
        load_lines(Lake(spark).table(_BRANCH_BILLS), lines_df, POS, load_no=1)
        .read()
        .drop("load_no")
    )


def csv_file_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Audit each branch file's lines against its feed's schema."""
    return audit_lines(Archive(spark, archive_dir).table(_LINES))


def csv_infer_types(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count files by field and inferred type to reveal type conflicts between files of the same feed."""
    types_df = infer_field_types(Archive(spark, archive_dir).table(_LINES))
    return types_df.groupBy("feed", "field_no", "inferred_type").agg(
        F.count("*").alias("file_count")
    )


def schema_evolve(
    spark: SparkSession, archive_dir: str, approved_on: date = date(2024, 7, 1)
) -> DataFrame:
    """Load branch POS lines, adding `coupon_code` to the schema from `approved_on`. Earlier rows read it as null."""
    table = Lake(spark).table(_BRANCH_BILLS)
    archive_before, archive_after = Archive(spark, archive_dir).split([approved_on])
    load_lines(table, archive_before.table(_LINES), POS, load_no=1)
    load_lines(
        table, archive_after.table(_LINES), POS.approving("coupon_code"), load_no=2
    )
    return table.read().select(
        "line_id", "load_no", "bill_no", "item_code", "rate", "coupon_code"
    )


def silver_schema_evolve(
    spark: SparkSession, archive_dir: str, approved_on: date = date(2024, 7, 1)
) -> DataFrame:
    """Clean branch POS lines, passing through columns that no rule uses, including `coupon_code` from `approved_on`."""
    lake = Lake(spark, indexed=False)
    batches = Archive(spark, archive_dir).split([approved_on])
    for batch, feed in zip(batches, [POS, POS.approving("coupon_code")], strict=True):
        lines_df = batch.table(_LINES).withColumnRenamed("line_id", "row_no")
        parsed_df = parse_approved_fields(lines_df, feed, ["row_no", "landed_at"])
        raw_snapshot = lake.table(raw_table(feed)).append(to_raw(parsed_df, feed))
        clean_df = refresh_clean_table(
            lake, POS_CLEANING, pass_through=True
        ).snapshot.read()
    # A load with no valid rows does not evolve the clean table's schema.
    passthrough_df = raw_snapshot.read([]).select(
        *POS_CLEANING.unused_columns(raw_snapshot.read([]))
    )
    return cast_decimals_to_double(
        union_all([clean_df, passthrough_df]).select(
            *POS_CLEANING.layout, *passthrough_df.columns, *DATE_PARTITION_COLUMNS
        )
    )
