"""Files that Python tasks read and write beside Spark's own formats, on any storage that Arrow reaches."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI, in Hadoop's ``file:/`` form too, or of an absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """A stream whose file appears under its name only when all is written.

    A task that is run again replaces the file of the run before it, so lost executors leave
    neither halves nor doubles.
    """
    store, path = locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        yield out
    store.move(part, path)
