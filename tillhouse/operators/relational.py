"""Relational helpers: unions, deduplication to the latest row per key, top-k and skew-tolerant joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import all_of

# Maximum number of 64-bit words in the bitmap that `split_by_key_bitmap` broadcasts.
_SIEVE_WORDS = 2**19


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine single-row DataFrames into one row with all of their columns."""
    unioned = union_all(dfs)
    return unioned.select(*(F.max(name).alias(name) for name in unioned.columns))


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys` (null-safe), keeping the row with the highest `precedence`. Nulls rank lowest.

    Rows that tie on `precedence` must be exact duplicates. Spark applies the limit of one row per key in
    every map task before the shuffle, so the duplicates of a hot key never all land in one partition.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, precedence))
    return (
        rows.withColumn("_place", F.row_number().over(latest_first))
        .where(F.col("_place") == 1)
        .drop("_place")
    )


def rank_top_n(
    rows: DataFrame, limit: int, measure: str, *tiebreakers: str
) -> DataFrame:
    """Return the top `limit` rows by `measure`, ranked in `rank_no`. Nulls sort last in every sort column.

    Each task computes a local top-k first, so the ranking window sees only the final `limit` rows.
    """
    order = [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tiebreakers)]
    return (
        rows.orderBy(*order)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order)).alias("rank_no"), "*")
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup `table` with one row per key, using null-safe equality.

    Spark broadcasts `table` only if it is small enough. Otherwise AQE skew join handling splits the hot keys of
    `rows` across tasks. That requires both sides to come directly from a shuffle, which is not the case in a plain
    join to an aggregate on the same keys; the null-safe condition forces a shuffle on each side.
    """
    aliases = {name: f"_lookup_{name}" for name in keys}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a null-safe match in `keys`, joining on all columns of `keys`."""
    return lookup_join(rows, keys, keys.columns, "left_semi")


def split_by_key_bitmap(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that may match `keys` and those that definitely do not.

    Broadcasts a bounded-size bitmap (a single-hash Bloom filter), so `rows` is not shuffled regardless of key count.
    """
    # Equal values of different types have different hashes.
    if not set(keys.dtypes) <= set(rows.dtypes):
        return rows, rows.limit(0)
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), _SIEVE_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    may_match = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return rows.join(bitmap, may_match, "left_semi"), rows.join(
        bitmap, may_match, "left_anti"
    )


def prefiltered_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Run `semi_join` on wide rows with few matches, prefiltering most unmatched rows before the shuffle."""
    return semi_join(split_by_key_bitmap(rows, keys)[0], keys)


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have no match in `keys`: the complement of `semi_join`."""
    return lookup_join(rows, keys, keys.columns, "left_anti")


def find_missing_ids(rows: DataFrame, reference: DataFrame, name: str) -> DataFrame:
    """Return the distinct values of the BIGINT column `name`, including null, found in `rows` but not `reference`.

    Each range of 64 IDs shares one bitmap word, so sequential IDs are shuffled as one bit each.
    """
    word_index = F.shiftright(name, 6).alias("word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.zeroifnull(F.pmod(name, 64)).cast("int")
    )
    id_masks = rows.select(
        word_index, bit_mask.alias("wanted"), F.lit(0).alias("present")
    ).union(reference.select(word_index, F.lit(0), bit_mask))
    missing_mask = F.bit_or("wanted").bitwiseAND(F.bitwise_not(F.bit_or("present")))
    missing_bitmap = (
        id_masks.groupBy("word").agg(missing_mask.alias("bits")).where("bits != 0")
    )
    bit_positions = missing_bitmap.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(63)))
    ).where(F.getbit("bits", "place") == 1)
    return bit_positions.select((F.shiftleft("word", 6) + F.col("place")).alias(name))
