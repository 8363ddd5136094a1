"""Intermediate results, materialized in the cluster's shared checkpoint directory.

Materializing truncates lineage, survives executor loss, and gives downstream plans column pruning and accurate sizes.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import TemporaryDirectory

_cleanups: ContextVar[ExitStack | None] = ContextVar("scratch_cleanups", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(TemporaryDirectory(spark, tempfile.gettempdir()).path)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory, removed when the enclosing `scratch_scope` (or else the application) exits."""
    directory = TemporaryDirectory(spark, get_checkpoint_dir(spark))
    if cleanup_stack := _cleanups.get():
        cleanup_stack.callback(directory.remove)
    return directory.path


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Eagerly write `rows` to a scratch directory and read them back for reuse. `options` are passed to the writer."""
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    rows.write.option("compression", codec).options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch directories of a block or decorated function on exit, so long runs do not leak them."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanups.reset, _cleanups.set(cleanup_stack))
        yield


def keeping_only_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate `job` to materialize its result and then remove its intermediate scratch directories."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_cleanup_stack = _cleanups.get()
        with scratch_scope():
            result = job(*args, **kwargs)
            _cleanups.set(outer_cleanup_stack)
            return materialize(result)

    return wrapper
