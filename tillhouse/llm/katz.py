"""A backoff n-gram language model (Katz, 1987), fitted and evaluated on partitioned tables.

    P(word | context) = discount(count) * count / total(context)             if the n-gram was seen
                        backoff(context) * P(word | shortened context)       otherwise

Counts use Good-Turing discounting. A context's backoff weight is the probability mass freed by discounting,
divided by the lower-order mass of the words not seen after that context, so every distribution sums to one. The
mass freed by the empty context is the probability of the unknown word.

Each order is stored as a Parquet table, bucketed by context with one file per bucket. Scoring shuffles a text's
n-grams to their buckets, and misses back off to the next lower order. The tables themselves are never shuffled.
Two measures limit skew: the n-grams of a frequent ("wide") context are spread across all buckets, and frequent
n-grams and contexts, at most `MAX_FREQUENT_NGRAMS` per order, are broadcast to every task.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    combine_hashes,
    index_in,
    list_array,
    hash_rows,
    find_run_offsets,
    sorted_index_in,
)
from tillhouse.llm.files import prepare_output_dir, published
from tillhouse.llm.frames import step_settings, checkpoint_df, select_document_texts
from tillhouse.llm.ngrams import (
    BOUNDARY_TOKEN_ID,
    Lexicon,
    count_tokens,
    sort_key,
    sum_ngram_counts,
)
from tillhouse.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    Buckets,
    Records,
    concat_records,
    rechunk_records,
    unpack_buckets,
)
from tillhouse.llm.words import slice_batches
from tillhouse.sources.files import Directory
from tillhouse.sources.scratch import keeping_only_result, scratch_scope
from tillhouse.sources.task_files import open_file

MAX_FREQUENT_NGRAMS = 1 << 21
# Log probabilities are summed in fixed point with this resolution, so results do not depend on summation order.
_LOG_UNIT = 2.0**-32
_SLICE_BYTES = 6 << 20
_BROADCAST_FIELDS = ("wide", "frequent")
_COUNTS_SCHEMA = f"{PACKED_BLOCK_SCHEMA}, frequencies array<long>"
_BUCKET_STATS_SCHEMA = """
    bucket long,
    wide array<struct<hash: long, count: long, freed: double, lower_mass: double>>,
    frequent array<struct<hash: long, count: long>>
"""

NGram = Sequence[np.ndarray]
Columns = dict[str, np.ndarray]
Batches = Iterable[pa.RecordBatch]


def good_turing_discounts(frequencies: Sequence[int]) -> list[float]:
    """Compute discount factors for counts 1 to k, given the number of n-grams with each count from 1 to k + 1.

    A count is left undiscounted if Katz's formula does not give a factor strictly between 0 and 1.
    """
    max_count = len(frequencies) - 1
    with np.errstate(divide="ignore", invalid="ignore"):
        mass = np.arange(1, max_count + 2) * np.array(frequencies, np.float64)
        cutoff_ratio = mass[max_count] / mass[0]
        factors = (mass[1:] / mass[:-1] - cutoff_ratio) / (1 - cutoff_ratio)
    return np.where((factors > 0) & (factors < 1), factors, 1.0).tolist()


@dataclass(frozen=True)
class _NGramTable:
    """Metadata for the n-gram table of one order, sent to every task.

    `frequent` holds the hash and count of the frequent n-grams. `wide` holds the hash, total and backoff weight of
    the contexts that are spread across all buckets; their total and backoff weight are null in the bucket files.
    """

    folder: str
    order: int
    buckets: Buckets
    wide: Columns
    frequent: Columns | None = None
    discounts: Sequence[float] = ()
    empty_buckets: Sequence[int] = ()

    @property
    def words(self) -> list[str]:
        return [f"word_{i + 1}" for i in range(self.order)]

    def file(self, bucket: int) -> str:
        return f"{self.folder}/grams-{self.order}/bucket-{bucket:08d}.parquet"

    def home(self, ngrams: NGram, if_frequent: np.ndarray | None = None) -> np.ndarray:
        """Return each n-gram's bucket. If `if_frequent` is given, frequent n-grams are routed by that hash instead."""
        context_hashes, ngram_hashes = _hash_ngram_keys(ngrams)
        partition_key = np.where(
            index_in(context_hashes, self.wide["hash"]) >= 0,
            ngram_hashes,
            context_hashes,
        )
        if if_frequent is not None:
            partition_key = np.where(
                index_in(ngram_hashes, self.frequent["hash"]) >= 0,
                if_frequent,
                partition_key,
            )
        return self.buckets.of(partition_key)

    def read(self, bucket: int) -> Columns:
        if bucket in self.empty_buckets:
            return {
                name: np.empty(0, np.int64)
                for name in (*self.words, "count", "total", "backoff")
            }
        return _read_columns(self.file(bucket))

    def look_up(
        self, rows: Columns, ngrams: NGram
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's count, context total and backoff weight, defaulting to 0, 1 and 1 if unseen."""
        (context_hashes, ngram_hashes), (row_context_hashes, row_ngram_hashes) = (
            _hash_ngram_keys(ngrams),
            _hash_ngram_keys([rows[name] for name in self.words]),
        )
        (counts,) = _lookup_columns(
            ngram_hashes, self.frequent, rows | {"hash": row_ngram_hashes}, count=0
        )
        return counts, *_lookup_columns(
            context_hashes,
            self.wide,
            rows | {"hash": row_context_hashes},
            total=1,
            backoff=1,
        )


class KatzModel:
    """A Katz backoff model, loaded from a `folder` written by `fit`.

    Texts are split on whitespace, ASCII-lowercased and terminated with a boundary token. A null or blank text has
    only that token, and texts may have any length. Documents are deduplicated with `deduplicate_by_id`, and extra
    columns are ignored. A model fitted on an empty corpus has only the unknown word, so every document scores 0.
    """

    def __init__(self, spark: SparkSession, folder: str):
        directory = Directory(spark, folder)
        folder, metadata = directory.address, json.loads(
            directory.read_text("model.json")
        )
        self.token_counts = spark.read.parquet(f"{folder}/tokens")
        self.lexicon = Lexicon(**_read_columns(f"{folder}/lexicon.parquet"))
        self._buckets = Buckets(**metadata["buckets"])
        self._tables = [
            _NGramTable(
                folder,
                order,
                self._buckets,
                *(
                    _read_columns(f"{folder}/{field}-{order}.parquet")
                    for field in _BROADCAST_FIELDS
                ),
                **table_metadata,
            )
            for order, table_metadata in enumerate(metadata["tables"], 1)
        ]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        folder: str,
        *,
        order: int = 2,
        max_discounted: int = 5,
        lexicon_size: int = 1 << 19,
        buckets: Buckets | None = None,
    ) -> "KatzModel":
        """Count all n-grams up to `order` in `documents` and write the model to `folder`, which must be empty.

        Counts above `max_discounted` are not discounted. `lexicon_size` and `buckets` do not affect probabilities.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = documents.sparkSession
        texts = select_document_texts(documents)
        folder = prepare_output_dir(spark, folder)
        with step_settings(spark):
            count_tokens(texts).write.parquet(f"{folder}/tokens")
        token_counts = spark.read.parquet(f"{folder}/tokens")
        lexicon = Lexicon.of(token_counts, lexicon_size)
        _write_columns(f"{folder}/lexicon.parquet", vars(lexicon))
        total_tokens = token_counts.agg(F.sum("count")).first()[0] or 0
        buckets = buckets or Buckets.holding(spark, total_tokens)
        frequent_from = (
            max(
                total_tokens // (64 * buckets.count),
                total_tokens // MAX_FREQUENT_NGRAMS,
            )
            + 1
        )

        table, table_metadata = None, []
        for ngram_order in range(1, order + 1):
            start_context_hash = hash_rows(
                [np.array([BOUNDARY_TOKEN_ID])] * (ngram_order - 1), 1
            )
            wide_hashes = (
                np.union1d(start_context_hash, table.frequent["hash"])
                if table
                else start_context_hash
            )
            lower = table
            table = _NGramTable(folder, ngram_order, buckets, {"hash": wide_hashes})
            if lower:
                source = buckets.gather(
                    texts.select("text").mapInArrow(
                        partial(_partition_counts, lexicon, lower), PACKED_BLOCK_SCHEMA
                    )
                )
                read_records = partial(_merge_counts, lower)
            else:
                source = token_counts
                read_records = partial(_unigram_counts, lexicon)
            ngram_counts = source.mapInArrow(
                partial(
                    _partition_by_table_bucket, read_records, table, max_discounted
                ),
                _COUNTS_SCHEMA,
            )
            table = _write_ngram_table(
                ngram_counts, table, lower, max_discounted, frequent_from
            )
            table_metadata.append(
                {"discounts": table.discounts, "empty_buckets": table.empty_buckets}
            )
        Directory(spark, folder).publish_text(
            "model.json",
            json.dumps({"buckets": vars(buckets), "tables": table_metadata}),
        )
        return cls(spark, folder)

    @keeping_only_result
    def score(self, documents: DataFrame) -> DataFrame:
        """Return each document's `doc_id` and `score`, the total log10 probability of its tokens."""
        requests = select_document_texts(documents).mapInArrow(
            partial(_emit_lookup_requests, self.lexicon, self._tables[-1]),
            PACKED_BLOCK_SCHEMA,
        )
        terms = self._buckets.gather(self._terms(requests, self._tables))
        return checkpoint_df(
            terms.mapInArrow(_sum_log_probs, "doc_id long, score double")
        )

    def _terms(self, requests: DataFrame, tables: list[_NGramTable]) -> DataFrame:
        """Return each document's log probability terms, backing off recursively from the highest-order table."""
        *lower_tables, table = tables
        resolve_requests = partial(
            _resolve_lookup_requests, table, lower_tables[-1] if lower_tables else None
        )
        results = checkpoint_df(
            self._buckets.spread(requests).mapInArrow(
                resolve_requests, f"{PACKED_BLOCK_SCHEMA}, is_term boolean"
            )
        )
        terms = results.where("is_term")
        return (
            terms.union(self._terms(results.where("NOT is_term"), lower_tables))
            if lower_tables
            else terms
        )


@scratch_scope()
def _write_ngram_table(
    counted: DataFrame,
    table: _NGramTable,
    lower: _NGramTable | None,
    max_discounted: int,
    frequent_from: int,
) -> _NGramTable:
    """Compute the discounts, then write the counts with each context's total and backoff weight."""
    counted = checkpoint_df(counted)
    frequencies = counted.agg(
        *(F.sum(F.col("frequencies")[i]) for i in range(max_discounted + 1))
    ).first()
    table = replace(
        table,
        discounts=good_turing_discounts([frequency or 0 for frequency in frequencies]),
    )
    prepare_output_dir(counted.sparkSession, f"{table.folder}/grams-{table.order}")
    blocks = table.buckets.gather(counted.where("bucket IS NOT NULL"))
    write_partition = partial(
        _write_buckets, table, lower.discounts if lower else (), frequent_from
    )
    bucket_stats = checkpoint_df(
        blocks.mapInArrow(write_partition, _BUCKET_STATS_SCHEMA)
    )

    sum_exprs = (F.sum(name).alias(name) for name in ("count", "freed", "lower_mass"))
    wide = _to_numpy_columns(
        bucket_stats.select(F.inline("wide")).groupBy("hash").agg(*sum_exprs).toArrow()
    )
    wide = {"hash": wide.pop("hash").view(np.uint64)} | _normalize_contexts(**wide)
    frequent = _to_numpy_columns(bucket_stats.select(F.inline("frequent")).toArrow())
    frequent["hash"] = frequent["hash"].view(np.uint64)
    empty_buckets = np.setdiff1d(
        np.arange(table.buckets.count),
        bucket_stats.select("bucket").toArrow()["bucket"].to_numpy(),
    )
    table = replace(
        table, wide=wide, frequent=frequent, empty_buckets=empty_buckets.tolist()
    )
    for field in _BROADCAST_FIELDS:
        _write_columns(
            f"{table.folder}/{field}-{table.order}.parquet", getattr(table, field)
        )
    return table


def _apply_discounts(counts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    return counts * np.array([0.0, *discounts, 1.0]).take(counts, mode="clip")


def _normalize_contexts(
    count: np.ndarray, freed: np.ndarray, lower_mass: np.ndarray
) -> Columns:
    """Compute context totals and backoff weights, reserving one extra count for unseen words if no mass was freed."""
    total = count + (freed == 0)
    return {
        "total": total,
        "backoff": np.where(freed == 0, 1, freed) / total / (1 - lower_mass),
    }


def _lookup_columns(
    hashes: np.ndarray, broadcast_rows: Columns, bucket_rows: Columns, **defaults: int
) -> list[np.ndarray]:
    """Look up the named columns by hash in `broadcast_rows`, falling back to `bucket_rows` and then `defaults`."""
    indices, broadcast_indices = sorted_index_in(hashes, bucket_rows["hash"]), index_in(
        hashes, broadcast_rows["hash"]
    )
    indices = np.where(
        broadcast_indices >= 0, len(bucket_rows["hash"]) + broadcast_indices, indices
    )
    return [
        np.concatenate([bucket_rows[name], broadcast_rows[name], [default]])[indices]
        for name, default in defaults.items()
    ]


def _hash_ngram_keys(ngrams: NGram) -> tuple[np.ndarray, np.ndarray]:
    """Return the context hash and the full hash of each n-gram."""
    context_hashes = hash_rows(ngrams[:-1], len(ngrams[-1]))
    return context_hashes, combine_hashes(context_hashes, ngrams[-1])


def _partition_counts(
    lexicon: Lexicon, lower: _NGramTable, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts per slice and partition them for suffix lookups in the next lower order."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        ngrams, _ = lexicon.grams(batch["text"], lower.order + 1)
        *ngrams, counts = sum_ngram_counts(ngrams, np.ones(len(ngrams[0]), np.int64))
        yield lower.buckets.parcels(
            lower.home(ngrams[1:], if_frequent=_hash_ngram_keys(ngrams)[1]),
            [*ngrams, counts],
        )


def _merge_counts(lower: _NGramTable, batches: Batches) -> Iterator[Records]:
    """Yield each n-gram's tokens and merged count, with its suffix's count and context total from `lower`."""
    for bucket, chunks in unpack_buckets(batches):
        merged = []
        for chunk in chunks:
            *ngrams, counts = concat_records([merged, chunk]) if merged else chunk
            merged = sum_ngram_counts(ngrams, counts)
        lower_counts, lower_totals, _ = lower.look_up(lower.read(bucket), merged[1:-1])
        yield [*merged, lower_counts, lower_totals.astype(np.int64)]


def _unigram_counts(lexicon: Lexicon, batches: Batches) -> Iterator[Records]:
    """Yield unigrams in `_merge_counts` format. Lower-order counts are 0: order 0 has only the unknown word."""
    for hashes, counts in rechunk_records(
        [batch["hash"].to_numpy(), batch["count"].to_numpy()] for batch in batches
    ):
        yield [
            lexicon.ids_of(hashes),
            counts,
            np.zeros_like(counts),
            np.ones_like(counts),
        ]


def _partition_by_table_bucket(
    records: Callable[[Batches], Iterator[Records]],
    table: _NGramTable,
    max_discounted: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk into blocks by table bucket, appending a row with the chunk's histogram of n-gram counts."""
    for chunk in records(batches):
        ngrams = chunk[: table.order]
        counts = chunk[table.order]
        frequencies = np.bincount(
            counts[counts <= max_discounted + 1], minlength=max_discounted + 2
        )[1:]
        blocks = table.buckets.parcels(table.home(ngrams), chunk)
        rows = blocks.take(pa.array([*range(len(blocks)), None], pa.int64()))
        yield rows.append_column(
            "frequencies", pa.array([None] * len(blocks) + [frequencies])
        )


def _write_buckets(
    table: _NGramTable,
    lower_discounts: Sequence[float],
    frequent_from: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Write each bucket's file, and yield its frequent n-grams and its partial sums for the wide contexts."""
    for bucket, chunks in unpack_buckets(batches):
        records = concat_records(chunks)
        sort_indices = np.argsort(sort_key(records[: table.order]))
        *ngrams, counts, lower_counts, lower_totals = (
            records.pop(0)[sort_indices] for _ in range(len(records))
        )
        context_hashes, ngram_hashes = _hash_ngram_keys(ngrams)
        offsets = find_run_offsets(context_hashes)
        ngram_stats = {
            "count": counts,
            "freed": counts - _apply_discounts(counts, table.discounts),
        }
        ngram_stats["lower_mass"] = (
            _apply_discounts(lower_counts, lower_discounts) / lower_totals
        )
        context_sums = {
            name: np.add.reduceat(values, offsets[:-1])
            for name, values in ngram_stats.items()
        }
        context_hashes = context_hashes[offsets[:-1]]
        is_wide = index_in(context_hashes, table.wide["hash"]) >= 0
        context_indices = np.repeat(np.arange(len(context_hashes)), np.diff(offsets))
        weights = {
            name: pa.array(values, mask=is_wide).take(context_indices)
            for name, values in _normalize_contexts(**context_sums).items()
        }
        _write_columns(
            table.file(bucket),
            dict(zip(table.words, ngrams, strict=True)) | {"count": counts} | weights,
        )
        wide = _to_list_array(
            {"hash": context_hashes.view(np.int64)} | context_sums, is_wide
        )
        frequent = _to_list_array(
            {"hash": ngram_hashes.view(np.int64), "count": counts},
            counts >= frequent_from,
        )
        yield pa.record_batch({"bucket": [bucket], "wide": wide, "frequent": frequent})


def _emit_lookup_requests(
    lexicon: Lexicon, table: _NGramTable, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        ngrams, lengths = lexicon.grams(batch["text"], table.order)
        yield _pack_lookup_requests(
            table, np.repeat(batch["doc_id"].to_numpy(), lengths), ngrams
        )


def _pack_lookup_requests(
    table: _NGramTable, doc_ids: np.ndarray, ngrams: NGram
) -> pa.RecordBatch:
    return table.buckets.parcels(
        table.home(ngrams, if_frequent=combine_hashes(doc_ids, doc_ids)),
        [doc_ids, *ngrams],
    )


def _resolve_lookup_requests(
    table: _NGramTable, lower: _NGramTable | None, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Emit log probabilities for seen n-grams, and log backoff weights plus lower-order requests for unseen ones."""
    for bucket, chunks in unpack_buckets(batches):
        rows = table.read(bucket)
        for doc_ids, *ngrams in chunks:
            counts, totals, backoffs = table.look_up(rows, ngrams)
            factors = np.where(
                counts, _apply_discounts(counts, table.discounts) / totals, backoffs
            )
            scaled_logs = np.rint(np.log10(factors) / _LOG_UNIT)
            run_starts = find_run_offsets(doc_ids)[:-1]
            run_doc_ids = doc_ids[run_starts]
            sums = np.add.reduceat(scaled_logs.astype(np.int64), run_starts)
            terms = table.buckets.parcels(
                table.buckets.of(combine_hashes(run_doc_ids, run_doc_ids)),
                [run_doc_ids, sums],
            )
            yield terms.append_column("is_term", pa.repeat(True, len(terms)))
            if lower:
                unseen = np.flatnonzero(counts == 0)
                requests = _pack_lookup_requests(
                    lower, doc_ids[unseen], [column[unseen] for column in ngrams[1:]]
                )
                yield requests.append_column("is_term", pa.repeat(False, len(requests)))


def _sum_log_probs(batches: Batches) -> Iterator[pa.RecordBatch]:
    for _, chunks in unpack_buckets(batches):
        sums = [np.empty(0, np.int64)] * 2
        for chunk in chunks:
            terms_by_doc = pa.table(
                concat_records([sums, chunk]), ["doc_id", "units"]
            ).group_by("doc_id", use_threads=False)
            sums = [
                column.to_numpy()
                for column in terms_by_doc.aggregate([("units", "sum")]).columns
            ]
        yield pa.record_batch({"doc_id": sums[0], "score": sums[1] * _LOG_UNIT})


def _to_list_array(columns: Columns, mask: np.ndarray) -> pa.ListArray:
    """Pack the rows selected by `mask` into an array holding a single list of structs."""
    rows = pa.record_batch(columns).filter(mask).to_struct_array()
    return list_array(rows, np.array([0, len(rows)]))


def _to_numpy_columns(table: pa.Table) -> Columns:
    return {name: table[name].to_numpy() for name in table.column_names}


def _read_columns(path: str) -> Columns:
    with open_file(path) as file:
        return _to_numpy_columns(pq.ParquetFile(file).read(use_threads=False))


def _write_columns(path: str, columns: dict) -> None:
    with published(path) as file:
        pq.write_table(
            pa.table(columns), file, compression="zstd", use_dictionary=False
        )
