"""Direct file I/O from Spark tasks, on storage shared by all executors.

A task may run more than once, so each attempt writes to a unique file name and returns that name.
Only files named in Spark's committed result are valid output.
"""

from __future__ import annotations

import sys
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def make_attempt_file_name(suffix: str) -> str:
    """Return a file name that is unique to this task attempt and sorts by partition ID."""
    return f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = locate(uri)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
