"""Exact top-k maximum inner product search using ball trees (Ram and Gray, KDD 2012).

Vectors are hash-partitioned into shards and queries into blocks, both bounded in size and written to shared storage.
Each task builds a shard's tree and streams consecutive blocks through it, so vectors are not reshuffled per block.

Shards are searched in rounds of increasing size. After each round, a query's k-th match becomes the threshold for
pruning tree nodes in the remaining shards. A round thus returns a few times k matches per query at any shard count.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    hint_shuffle_hash,
    deduplicate_by_id,
    step_settings,
    checkpoint_df,
)
from tillhouse.sources.files import Directory
from tillhouse.sources.scratch import keeping_only_result, create_scratch_dir
from tillhouse.sources.task_files import resolve_filesystem

_ROUND_GROWTH_FACTOR = 8
_SEARCHES_PER_TASK = 64
_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_NO_SCORE = np.iinfo(np.int64).min + 1
# Inner products cannot overflow int64 when both squared norms are below this limit.
_MAX_SQUARED_LENGTH = 9.2e18


def quantize(vector: Column | str, scale: float = 256) -> Column:
    """Quantize each component to `floor(scale * x)`. Values that are non-finite or overflow int64 become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


@keeping_only_result
def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return up to `k` highest-scoring `vectors` (vec_id, vector) for each row of `queries` (query_id, vector).

    Components are integers; see `quantize`. The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`.
    Ties are broken by the smaller id. With `skip_own_id`, the vector with the same id as the query is excluded.

    Vectors are dropped if they are null, contain a null, or have a norm large enough (over 3e9) to overflow scores.
    Shorter or empty vectors are zero-padded. Both inputs are deduplicated with `deduplicate_by_id` and extra
    columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = checkpoint_df(_filter_valid_vectors(vectors, "vec_id"))
    queries = checkpoint_df(_filter_valid_vectors(queries, "query_id"))
    spark = vectors.sparkSession
    shards = _write_partitioned(vectors, "vec_id", -(-vectors.count() // shard_rows))
    num_blocks = -(-queries.count() // block_rows)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k_df = spark.createDataFrame(
        [], "query_id long, rank int, vec_id long, score long"
    ).limit(0)
    for shard_range in _plan_search_rounds(shards.count if num_blocks else 0):
        thresholds_df = (
            top_k_df.where(F.col("rank") == k)
            .drop("rank")
            .toDF("query_id", "floor_id", "floor")
        )
        blocks = _write_partitioned(
            queries.join(hint_shuffle_hash(thresholds_df), "query_id", "left"),
            "query_id",
            num_blocks,
        )
        num_searches = len(shard_range) * num_blocks
        num_tasks = max(
            min(num_searches, spark.sparkContext.defaultParallelism),
            -(-num_searches // _SEARCHES_PER_TASK),
        )
        searches_df = spark.range(
            shard_range.start * num_blocks,
            shard_range.stop * num_blocks,
            numPartitions=num_tasks,
        )
        matches_df = searches_df.mapInArrow(
            _ShardedSearch(shards, blocks, k, skip_own_id, leaf_rows).run, _MATCH_SCHEMA
        )
        ranked_df = (
            top_k_df.drop("rank")
            .union(matches_df)
            .select("query_id", rank.alias("rank"), "vec_id", "score")
        )
        top_k_df = checkpoint_df(ranked_df.where(F.col("rank") <= k))
    return top_k_df


@dataclass(frozen=True)
class Ball:
    """A ball tree node whose matrix `rows` lie within `radius` of `centre`. Non-leaves have two children, `halves`."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple["Ball", ...]

    @classmethod
    def around(
        cls, points: np.ndarray, row_indices: np.ndarray, leaf_rows: int
    ) -> "Ball":
        """Build a tree by median splits along the axis between two distant points. Duplicates also split evenly."""
        node_points = points[row_indices].astype(np.float64)
        centroid = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centroid, axis=1)
        children = ()
        if len(row_indices) > leaf_rows:
            pivot = node_points[distances.argmax()]
            axis = (
                pivot
                - node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
            )
            splits = np.array_split(
                row_indices[np.argsort(node_points @ axis, kind="stable")], 2
            )
            children = tuple(
                cls.around(points, np.sort(split), leaf_rows) for split in splits
            )
        return cls(row_indices, centroid, distances.max(), children)

    def upper_bounds(self, queries: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in this node, with a tolerance for rounding errors."""
        padded_radius = self.radius + 1e-9 * (self.radius + np.linalg.norm(self.centre))
        return queries @ self.centre + query_norms * padded_radius


class BranchAndBound:
    """Batched branch-and-bound search of one ball tree. `ids` identify `points` and must be in ascending order."""

    def __init__(
        self,
        points: np.ndarray,
        ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        excluded_ids: np.ndarray | None,
        k: int,
    ):
        self._lengths = np.linalg.norm(queries, axis=1)
        # Floating-point products are much faster, and exact while they stay below 2 ** 53.
        exact_dtype = (
            np.float64
            if self._lengths.max() * np.linalg.norm(points, axis=1).max() < 2.0**52
            else np.int64
        )
        self._points = points.astype(exact_dtype)
        self._queries = queries.astype(exact_dtype)
        self._ids = ids
        self._own_ids = excluded_ids
        self._floors = thresholds.copy()
        self._k = k
        self.best_scores = np.full((len(queries), k), _NO_SCORE)
        self.best_ids = np.zeros((len(queries), k), np.int64)
        self.scores_computed = 0

    def visit(self, node: Ball, query_indices: np.ndarray) -> None:
        """Search `node` for the given queries. Each query visits the child with the higher upper bound first."""
        if not len(query_indices):
            return
        if not node.halves:
            self._compare(node.rows, query_indices)
            return
        bounds = [
            child.upper_bounds(
                self._queries[query_indices], self._lengths[query_indices]
            )
            for child in node.halves
        ]
        is_left_first = bounds[0] >= bounds[1]
        for child_index, should_visit in (
            (0, is_left_first),
            (1, True),
            (0, ~is_left_first),
        ):
            self.visit(
                node.halves[child_index],
                query_indices[
                    should_visit & (bounds[child_index] >= self._floors[query_indices])
                ],
            )

    def _compare(self, row_indices: np.ndarray, query_indices: np.ndarray) -> None:
        scores = (self._queries[query_indices] @ self._points[row_indices].T).astype(
            np.int64
        )
        self.scores_computed += scores.size
        if self._own_ids is not None:
            scores[self._own_ids[query_indices, None] == self._ids[row_indices]] = (
                _NO_SCORE
            )
        meets_threshold = scores.max(axis=1) >= self._floors[query_indices]
        scores = scores[meets_threshold]
        query_indices = query_indices[meets_threshold]
        candidate_indices = np.argsort(-scores, axis=1, kind="stable")[:, : self._k]
        scores = np.hstack(
            [
                self.best_scores[query_indices],
                np.take_along_axis(scores, candidate_indices, axis=1),
            ]
        )
        ids = np.hstack(
            [self.best_ids[query_indices], self._ids[row_indices][candidate_indices]]
        )
        top_k_indices = np.lexsort((ids, -scores), axis=1)[:, : self._k]
        self.best_scores[query_indices] = np.take_along_axis(
            scores, top_k_indices, axis=1
        )
        self.best_ids[query_indices] = np.take_along_axis(ids, top_k_indices, axis=1)
        self._floors[query_indices] = np.maximum(
            self._floors[query_indices], self.best_scores[query_indices, -1]
        )


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    df = deduplicate_by_id(df, id_column).select(
        F.col(id_column).cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, component: acc + F.pow(component, 2)
    )
    return df.where(squared_norm < _MAX_SQUARED_LENGTH)


def _plan_search_rounds(num_shards: int) -> Iterator[range]:
    shard_range = range(min(num_shards, 1))
    while shard_range:
        yield shard_range
        shard_range = range(
            shard_range.stop, min(shard_range.stop * _ROUND_GROWTH_FACTOR, num_shards)
        )


@dataclass(frozen=True)
class _PartitionedTable:
    """A Parquet table with `count` partition directories, readable from any task."""

    address: str
    count: int

    def read(self, partition_id: int) -> pa.Table | None:
        """Read one partition, or return None if it is empty."""
        filesystem, partition_dir = resolve_filesystem(
            f"{self.address}/part={partition_id}"
        )
        tables = []
        for file_info in filesystem.get_file_info(
            FileSelector(partition_dir, allow_not_found=True)
        ):
            if file_info.extension == "parquet":
                with filesystem.open_input_file(file_info.path) as file:
                    tables.append(pq.ParquetFile(file).read(use_threads=False))
        if not tables:
            # Raises if the table root is inaccessible, which must not be mistaken for an empty partition.
            filesystem.get_file_info(FileSelector(partition_dir.rpartition("/")[0]))
        return pa.concat_tables(tables) if tables else None


def _write_partitioned(
    df: DataFrame, partition_key: str, num_partitions: int
) -> _PartitionedTable:
    spark = df.sparkSession
    table_path = Directory(spark, f"{create_scratch_dir(spark)}/parts").address
    df = df.withColumn(
        "part", F.pmod(F.xxhash64(partition_key), max(num_partitions, 1))
    )
    with step_settings(spark):
        df.repartition("part").write.partitionBy("part").parquet(table_path)
    return _PartitionedTable(table_path, num_partitions)


@dataclass(frozen=True)
class _ShardedSearch:
    """Run one search per (shard, query block) pair. Search ids are assigned in shard-major order."""

    shards: _PartitionedTable
    blocks: _PartitionedTable
    k: int
    skip_own_id: bool
    leaf_rows: int

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search_ids = (
            search_id for batch in batches for search_id in batch["id"].to_pylist()
        )
        for shard_id, shard_search_ids in groupby(
            search_ids, lambda search_id: search_id // self.blocks.count
        ):
            if shard := self.shards.read(shard_id):
                shard = shard.sort_by("vec_id")
                points = _to_matrix(shard["vector"])
                ids = shard["vec_id"].to_numpy()
                tree = Ball.around(points, np.arange(len(points)), self.leaf_rows)
                for block in filter(
                    None,
                    (
                        self.blocks.read(search_id % self.blocks.count)
                        for search_id in shard_search_ids
                    ),
                ):
                    yield self._matches(tree, points, ids, block)

    def _matches(
        self, tree: Ball, points: np.ndarray, ids: np.ndarray, block: pa.Table
    ) -> pa.RecordBatch:
        """Return the shard's top matches that outrank each query's current k-th match, breaking ties by id."""
        query_ids = block["query_id"].to_numpy()
        num_dims = points.shape[1]
        thresholds = block["floor"].fill_null(_NO_SCORE).to_numpy()
        threshold_ids = block["floor_id"].fill_null(0).to_numpy()
        queries = _to_matrix(block["vector"], num_dims)[:, :num_dims]
        search = BranchAndBound(
            points,
            ids,
            queries,
            thresholds,
            query_ids if self.skip_own_id else None,
            self.k,
        )
        search.visit(tree, np.arange(len(queries)))
        wins_tie = (search.best_scores == thresholds[:, None]) & (
            search.best_ids < threshold_ids[:, None]
        )
        is_match = (search.best_scores > _NO_SCORE) & (
            (search.best_scores > thresholds[:, None]) | wins_tie
        )
        return pa.record_batch(
            {
                "query_id": np.repeat(query_ids, is_match.sum(axis=1)),
                "vec_id": search.best_ids[is_match],
                "score": search.best_scores[is_match],
            }
        )


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
