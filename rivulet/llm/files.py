"""Files that tasks write to and read from the shared folder.

Every file gets a new name, and only the names that a finished job returned
count: what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import mmap
import shutil
import tempfile
import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def create(folder: str, suffix: str) -> tuple[str, object]:
    """The name of a new file in ``folder``, and its open stream."""
    store, at = locate(folder)
    store.create_dir(at, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, store.open_output_stream(f"{at}/{name}", compression=None)


def opened(folder: str, name: str):
    """A stored file, open for reads at any place."""
    store, at = locate(folder)
    return store.open_input_file(f"{at}/{name}")


def mapped(folder: str, name: str) -> mmap.mmap:
    """A stored file in memory-mapped form.

    A file on a mounted disk is mapped in place; one in an object store is
    first copied to an unnamed temporary file, which goes with the mapping.
    """
    store, at = locate(folder)
    if isinstance(store, fs.LocalFileSystem):
        with open(f"{at}/{name}", "rb") as file:
            return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    with tempfile.TemporaryFile() as copy, store.open_input_stream(f"{at}/{name}", compression=None) as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return mmap.mmap(copy.fileno(), 0, access=mmap.ACCESS_READ)
