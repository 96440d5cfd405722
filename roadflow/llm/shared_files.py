"""Binary files below the shared folder, written and read inside tasks.

Paths are URIs that pyarrow can open (``file``, ``hdfs``, ``s3``, ``gs``).  A
file is written under a temporary name of its own and renamed when complete,
so a task that is retried or runs twice never leaves a partial file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path in it."""
    return fs.FileSystem.from_uri(uri if "://" in uri else uri.replace("file:", "", 1))


class PendingFile:
    """A file that gets its final name on ``commit``."""

    def __init__(self, folder: str, name: str):
        self.name = name
        self._fs, path = opened(folder)
        self._fs.create_dir(path, recursive=True)
        self._target = f"{path}/{name}"
        self._temporary = f"{path}/_{name}.{uuid.uuid4().hex}"
        self.stream = self._fs.open_output_stream(self._temporary, compression=None)

    def commit(self) -> None:
        self.stream.close()
        self._fs.move(self._temporary, self._target)


@contextmanager
def reading(folder: str, name: str) -> Iterator:
    """The stored file as a stream that can seek."""
    system, path = opened(folder)
    with system.open_input_file(f"{path}/{name}") as stream:
        yield stream
