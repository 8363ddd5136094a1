"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

_CHECKPOINT_CONF = {
    # A step's shuffle files are never read again once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Split skewed join partitions even if the next step could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(base_dir).rstrip('/')}/{table_name}.parquet")


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the Spark config for a step that writes its output. Existing session values take precedence."""
    unset_keys = [key for key in _CHECKPOINT_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _CHECKPOINT_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint directory and clean up its upstream shuffle files."""
    with step_settings(df.sparkSession):
        return materialize(df)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, so that `df` is never broadcast and neither side is sorted.

    Use this on the narrow side of a join when it grows with the corpus.
    """
    return df.hint("shuffle_hash")


def select_most_frequent(df: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return at most `limit` rows with the highest `count_col`, without a global sort.

    Tied rows are either all kept or all dropped.
    """
    # The histogram stays small: counts that sum to n have at most sqrt(2n) distinct values.
    histogram_df = df.groupBy(F.col(count_col).alias("value")).agg(
        F.count("*").alias("rows")
    )
    cumulative_df = histogram_df.withColumn(
        "rows", F.sum("rows").over(Window.orderBy(F.desc("value")))
    )
    cutoff = cumulative_df.where(F.col("rows") > limit).agg(F.max("value")).first()[0]
    return df if cutoff is None else df.where(F.col(count_col) > cutoff)


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deterministically keep one row per id.

    Only the ids are shuffled unless duplicates exist.
    """
    df = df.where(F.col(id_col).isNotNull())
    if df.groupBy(id_col).agg(F.count("*").alias("times")).where("times > 1").isEmpty():
        return df
    row_num_col = get_unused_column_name(df, "place")
    window_spec = Window.partitionBy(id_col).orderBy(
        F.xxhash64(F.to_json(F.struct("*")))
    )
    return (
        df.withColumn(row_num_col, F.row_number().over(window_spec))
        .where(F.col(row_num_col) == 1)
        .drop(row_num_col)
    )


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select each document's `doc_id` and `text` after applying `deduplicate_by_id`."""
    return deduplicate_by_id(documents).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )


def assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold using the CRC-32 of its id as a string, modulo `num_folds`."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def merge_spans(spans: Column, ends: tuple[str, ...] = ("end",)) -> Column:
    """Sort an array of spans and merge those that overlap or are adjacent.

    Each span is a struct whose leading fields are `first` and `end`. A merged span keeps the fields of its earliest
    span, but takes the maximum of each field in `ends`.
    """

    def merge_or_append(acc: Column, span: Column) -> Column:
        last_span = extended_span = F.try_element_at(acc, F.lit(-1))
        for end_field in ends:
            extended_span = extended_span.withField(
                end_field, F.greatest(last_span[end_field], span[end_field])
            )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_span)
        return F.when(span["first"] <= last_span["end"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), merge_or_append)
