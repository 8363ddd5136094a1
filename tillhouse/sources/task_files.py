"""Files that tasks open themselves, on any file system that Arrow knows: local, HDFS, S3 or GCS."""

import sys
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# This code travels with each job, so executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a full address as Hadoop prints it, that is, without escapes."""
    if address.startswith("s3a:"):
        address = "s3" + address.removeprefix("s3a")
    return fs.FileSystem.from_uri(quote(address, safe="/:@"))


def open_file(address: str) -> pa.NativeFile:
    system, path = resolve_filesystem(address)
    return system.open_input_file(path)
