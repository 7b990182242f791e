"""Binary files that tasks write and read in the shared folder, through Arrow's file systems.

A task writes under a name of its own and returns it.  Only names in the returned table,
once Spark has committed it, belong to the result: the files of a lost task do not count.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs

from tidepool.session import arrow_path


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file in ``folder``: its path and the stream to write to."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, inner = fs.FileSystem.from_uri(arrow_path(path))
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(inner, compression=None)


def opened(path: str) -> pa.NativeFile:
    """A file for random access."""
    system, inner = fs.FileSystem.from_uri(arrow_path(path))
    return system.open_input_file(inner)
