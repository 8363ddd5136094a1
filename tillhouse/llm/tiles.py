"""Find all near-duplicate matches within groups of similar documents, using tiles of bounded size.

A group that is too large for one task is partitioned by ascending shingle set size. Each partition is compared
together with the group's anchor. Members connected to the anchor need no further comparison, so a large cluster of
near duplicates costs linear work. The rest are outliers, which are routed only to partitions that could hold a match.

Candidate pairs are never shuffled: each task receives a tile of texts and returns a spanning forest of their matches.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets, list_array, find_run_offsets
from tillhouse.llm.frames import hint_shuffle_hash, checkpoint_df
from tillhouse.llm.words import shingle_sets
from tillhouse.operators.relational import lookup_join, semi_join

# Fixed cost a document adds to a tile on top of its shingles. This also bounds the number of rows per tile.
_ROW_WEIGHT = 1_000
# Up to this many partitions, probing all is cheaper than pruning. A shingle in at most this many partitions is rare.
_SMALL_PARTITION_COUNT = 8
_SHINGLES_PER_STEP = 2_048
_MEMBER = ["anchor", "doc_id"]
_PART = ["anchor", "part"]
_SHINGLE = ["anchor", "shingle"]
_ROUTING_COLUMNS = ["anchor", "doc_id", "n_shingles", "part"]


@dataclass(frozen=True)
class TiledComparison:
    """Compares `texts` (doc_id, text) by shingles of `width` words, with about `tile_weight` shingles per task."""

    texts: DataFrame
    width: int
    similarity: Fraction
    tile_weight: int

    def links(self, groups: DataFrame) -> DataFrame:
        """Return edges (a, b) spanning the connected components of matches in `groups` (anchor, doc_id, n_shingles)."""
        members = self.parts(groups)
        is_anchor = F.col("doc_id") == F.col("anchor")
        assigned_partitions = F.when(
            is_anchor, _index_sequence(F.col("parts"))
        ).otherwise(F.array("part"))
        edges = self._compared(
            members.withColumn("part", F.explode(assigned_partitions)), _PART
        )
        split_members = members.where((F.col("parts") > 1) & ~is_anchor)
        outliers = checkpoint_df(
            split_members.join(edges.toDF("doc_id", "anchor"), _MEMBER, "left_anti")
        )
        if outliers.isEmpty():
            return edges
        probes = self._divided(
            checkpoint_df(self.visits(outliers, split_members)), _PART, "lot"
        )
        targets = lookup_join(
            split_members, probes.select(*_PART, "lots").distinct(), _PART, "inner"
        )
        targets = targets.withColumn("lot", F.explode(_index_sequence(F.col("lots"))))
        return edges.union(
            self._compared(
                probes.union(targets.select(probes.columns)), [*_PART, "lot"]
            )
        )

    def parts(self, groups: DataFrame) -> DataFrame:
        """Partition `groups`, adding each member's partition index (`part`) and its group's partition count (`parts`)."""
        return self._divided(groups, ["anchor"], "part")

    def visits(self, outliers: DataFrame, members: DataFrame) -> DataFrame:
        """Route each outlier to every other partition (`part`) of its group where it could match one of `members`."""
        routes = outliers.where(F.col("parts") <= _SMALL_PARTITION_COUNT)
        routes = routes.withColumn(
            "part", _explode_other_partitions(F.col("parts"))
        ).select(_ROUTING_COLUMNS)
        large_group_outliers = outliers.where(F.col("parts") > _SMALL_PARTITION_COUNT)
        return (
            routes
            if large_group_outliers.isEmpty()
            else routes.union(self._promising_visits(large_group_outliers, members))
        )

    def _promising_visits(self, outliers: DataFrame, members: DataFrame) -> DataFrame:
        """Route outliers to candidate partitions, pruning those that cannot contain a match.

        An outlier's overlap with a member is at most its common shingles plus its rare ones in the member's partition.
        This bounds the size of a match. Templated pages whose unique words rule out a match are not routed anywhere.
        """
        common_counts, rare_counts = self._shared_shingles(outliers, members)
        outliers = outliers.join(common_counts, _MEMBER, "left").fillna(0, "common")
        outliers = checkpoint_df(
            outliers.withColumn("reach", self._reach(F.col("common")))
        )
        min_sizes = checkpoint_df(
            members.groupBy(_PART).agg(F.min("n_shingles").alias("smallest"))
        )

        size_bounds = min_sizes.select(
            "anchor", F.col("smallest").alias("reach"), "part"
        )
        size_bounds = size_bounds.union(
            outliers.select("anchor", "reach", F.lit(None))
        ).groupBy("anchor", "reach")
        last_partition = F.max(F.max("part")).over(
            Window.partitionBy("anchor").orderBy("reach")
        )
        common_routes = lookup_join(
            outliers,
            size_bounds.agg(last_partition.alias("last_part")).dropna(),
            ["anchor", "reach"],
            "inner",
        )
        common_routes = common_routes.withColumn(
            "part", _explode_other_partitions(F.col("last_part") + 1)
        )

        rare_routes = lookup_join(
            outliers.drop("part").join(rare_counts, _MEMBER), min_sizes, _PART
        )
        rare_routes = rare_routes.where(
            self._reach(F.col("common") + F.col("rare")) >= F.col("smallest")
        )
        return (
            common_routes.select(_ROUTING_COLUMNS)
            .union(rare_routes.select(_ROUTING_COLUMNS))
            .distinct()
        )

    def _shared_shingles(
        self, outliers: DataFrame, members: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Count each outlier's `common` shingles, and its `rare` shingles that occur in each other partition."""
        members = semi_join(members, outliers.select("anchor").distinct())
        members = members.join(
            outliers.select(*_MEMBER, F.lit(True).alias("is_stray")), _MEMBER, "left"
        )
        schema = "anchor long, part long, shingle long, strays array<long>"
        shingle_index = self._per_tile(
            members.fillna(False, "is_stray"),
            _PART,
            partial(_index_outlier_shingles, self.width),
            schema,
        )
        partition_counts = (
            shingle_index.groupBy(_SHINGLE)
            .agg(F.count("*").alias("holders"))
            .where("holders > 1")
        )
        shared = checkpoint_df(
            lookup_join(
                shingle_index, hint_shuffle_hash(partition_counts), _SHINGLE, "inner"
            )
        )
        is_rare = F.col("holders") <= _SMALL_PARTITION_COUNT
        outlier_shingles = shared.select(
            *_SHINGLE,
            "holders",
            F.col("part").alias("own"),
            F.explode("strays").alias("doc_id"),
        )
        rare_matches = outlier_shingles.where(is_rare).join(
            shared.where(is_rare).select(*_SHINGLE, "part"), _SHINGLE
        )
        return (
            outlier_shingles.where(~is_rare)
            .groupBy(_MEMBER)
            .agg(F.count("*").alias("common")),
            rare_matches.where("part != own")
            .groupBy(*_MEMBER, "part")
            .agg(F.count("*").alias("rare")),
        )

    def _reach(self, overlap: Column) -> Column:
        """Return the largest set size that can match a set of `n_shingles` with the given `overlap`, or null if none."""
        numerator, denominator = map(F.lit, self.similarity.as_integer_ratio())
        max_union_size = F.call_function(
            "div", overlap.cast("decimal(18, 0)") * denominator, numerator
        )
        return F.when(
            max_union_size >= F.col("n_shingles"),
            max_union_size - F.col("n_shingles") + overlap,
        )

    def _divided(self, df: DataFrame, keys: list[str], tile_col: str) -> DataFrame:
        """Split each key's rows into tiles by ascending size, adding the index as `tile_col` and count as `{tile_col}s`."""
        sizes = df.groupBy(*keys, "n_shingles").count()
        weight = F.col("count") * (F.col("n_shingles") + _ROW_WEIGHT)
        key_window = Window.partitionBy(keys)
        total_weight = F.sum(weight).over(key_window)
        num_tiles = F.least(
            F.ceil(total_weight / self.tile_weight), F.sum("count").over(key_window)
        )
        sizes = sizes.select(
            *keys,
            "n_shingles",
            weight.alias("weight"),
            (F.sum(weight).over(key_window.orderBy("n_shingles")) - weight).alias(
                "lighter"
            ),
            F.ceil(total_weight / num_tiles).alias("per_tile"),
            num_tiles.alias(f"{tile_col}s"),
        )
        tile = F.expr("(lighter + pmod(xxhash64(doc_id), weight)) div per_tile")
        return checkpoint_df(
            lookup_join(df, sizes, [*keys, "n_shingles"]).select(
                *df.columns, tile.alias(tile_col), f"{tile_col}s"
            )
        )

    def _compared(self, df: DataFrame, keys: list[str]) -> DataFrame:
        compare = partial(_compare, self.width, self.similarity)
        return self._per_tile(
            df.select(*keys, "doc_id"), keys, compare, "a long, b long"
        )

    def _per_tile(
        self,
        df: DataFrame,
        keys: list[str],
        func: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        tiles = self.texts.join(hint_shuffle_hash(df), "doc_id").groupBy(keys)
        return checkpoint_df(tiles.applyInArrow(lambda tile: func(tile), schema))


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _explode_other_partitions(num_partitions: Column) -> Column:
    return F.explode(F.array_remove(_index_sequence(num_partitions), F.col("part")))


def _build_inverted_index(
    sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles, their concatenated posting lists of set indices, and the offsets of those lists."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    offsets = find_run_offsets(shingles[order])
    return (
        shingles[order[offsets[:-1]]],
        np.repeat(np.arange(len(sets)), list(map(len, sets)))[order],
        offsets,
    )


def _index_outlier_shingles(width: int, tile: pa.Table) -> pa.Table:
    """Return each distinct shingle in a partition, with the ids of the outliers that contain it (`strays`)."""
    shingles, postings, offsets = _build_inverted_index(
        shingle_sets(tile["text"].combine_chunks(), width)
    )
    is_outlier = tile["is_stray"].to_numpy()[postings]
    outlier_ids = list_array(
        tile["doc_id"].to_numpy()[postings[is_outlier]],
        lengths_to_offsets(is_outlier)[offsets],
    )
    partition_keys = tile.select(_PART).take(postings[offsets[:-1]])
    return partition_keys.append_column(
        "shingle", pa.array(shingles.view(np.int64))
    ).append_column("strays", outlier_ids)


def _compare(width: int, similarity: Fraction, tile: pa.Table) -> pa.Table:
    """Link each document in a tile to the root of its connected component, preferring the anchor as the root."""
    tile = tile.take(
        np.argsort(
            tile["doc_id"].to_numpy() != tile["anchor"].to_numpy(), kind="stable"
        )
    )
    doc_ids = tile["doc_id"].to_numpy()
    sets = shingle_sets(tile["text"].combine_chunks(), width)
    sizes = np.array(list(map(len, sets)))
    intersections = _count_intersections(sets)
    adjacency = np.empty(intersections.shape, bool)
    for row, overlap in enumerate(intersections):
        adjacency[row] = similarity.denominator * overlap >= similarity.numerator * (
            sizes[row] + sizes - overlap
        )
    roots = np.full(len(doc_ids), -1)
    for start in range(len(doc_ids)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    is_child = doc_ids != doc_ids[roots]
    return pa.table({"a": doc_ids[is_child], "b": doc_ids[roots[is_child]]})


def _count_intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using a product of incidence matrices."""
    _, postings, offsets = _build_inverted_index(sets)
    doc_freqs = np.diff(offsets)
    postings = postings[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(doc_freqs), _SHINGLES_PER_STEP):
        chunk_freqs = doc_freqs[start : start + _SHINGLES_PER_STEP]
        incidence = np.zeros((len(sets), len(chunk_freqs)), np.float32)
        incidence[
            postings[offsets[start] : offsets[start + len(chunk_freqs)]],
            np.repeat(np.arange(len(chunk_freqs)), chunk_freqs),
        ] = 1
        np.add(
            intersections, incidence @ incidence.T, out=intersections, casting="unsafe"
        )
    return intersections
