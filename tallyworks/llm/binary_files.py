"""Binary files on shared storage, read and written from inside tasks."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def read_range(uri: str, offset: int, size: int) -> bytes:
    """So many bytes of a file from ``offset`` on."""
    storage, path = _resolve_filesystem(uri)
    with storage.open_input_file(path) as file:
        return file.read_at(size, offset)


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and rename it once it is whole, so that a task may die or run twice.

    Every attempt must write the same bytes: if an earlier one has published them, that file stands.
    """
    storage, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    draft = f"{folder}/.draft-{uuid.uuid4().hex}"
    storage.create_dir(folder)
    with storage.open_output_stream(draft) as file:
        yield file
    if storage.get_file_info(path).is_file:
        storage.delete_file(draft)
    else:
        storage.move(draft, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's handle for a path as Hadoop spells it: unescaped, and with its own schemes for S3."""
    if not re.match(r"\w+:/", uri):
        return fs.LocalFileSystem(), os.path.abspath(uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
