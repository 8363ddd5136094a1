"""Helpers for building small test corpora. All texts, including the insults, are synthetic."""

import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, sort_rows
from tillhouse.definitions import definition

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Émile émile a b c",
    "nul\0byte 🙂🙂",
    "x" * 70_000,
]
INSULTS = ("nitwit", "dunderhead", "blockhead")
_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = "place key copy copies slot owner size count hash bucket node spans digest payload toxic kept".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    rng = Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential ids starting at 0."""
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
    ).repartition(3)


def add_dirty_data(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add duplicate rows, rows with null ids, and columns that collide with the operators' internal column names."""
    duplicates_df = df.where(F.col(id_col) % 3 == 0)
    df = df.union(duplicates_df).union(duplicates_df.withColumn(id_col, F.lit(None)))
    return df.withColumns(dict.fromkeys(_INTERNAL_COLUMN_NAMES, F.lit("mine")))


def write_corpus(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_reference_query(name: str, corpus_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in _SCHEMAS:
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return sort_rows(connection.sql(definition(name)).fetchall())
