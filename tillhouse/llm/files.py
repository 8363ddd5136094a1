"""Utilities for writing output files directly from executor tasks."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import SparkSession

from tillhouse.sources.files import Directory
from tillhouse.sources.task_files import resolve_filesystem


def prepare_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Ensure `output_dir` exists and is empty, and return a fully qualified path that any executor can resolve."""
    directory = Directory(spark, output_dir)
    if directory.glob("*"):
        raise FileExistsError(f"{output_dir} is not empty")
    directory.create()
    return directory.address


@contextmanager
def published(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that a retried task leaves no duplicate output."""
    filesystem, path = resolve_filesystem(address)
    temp_path = f"{os.path.dirname(path)}/.draft-{uuid4().hex}"
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        filesystem.move(temp_path, path)
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)
