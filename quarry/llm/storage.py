"""Files that executors write and read themselves, in any store pyarrow can reach."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI (``file:``, ``hdfs:``, ``s3:``, ``gs:``, ``abfs:``) or absolute path."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(uri)


@contextmanager
def committed(uri: str) -> Iterator:
    """A binary output stream under a temporary name that takes its final name when the block ends well.

    Two attempts of one task write different temporary files; the later rename
    replaces the earlier file, so readers never see a torn one.
    """
    store, path = locate(uri)
    folder, _, name = path.rpartition("/")
    store.create_dir(folder, recursive=True)
    temporary = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary, compression=None) as out:
        yield out
    store.move(temporary, path)


def opened(uri: str):
    """A seekable binary input."""
    store, path = locate(uri)
    return store.open_input_file(path)
