"""Binary files in the folder that all nodes share, read and written by tasks.

A task may run more than once. Each attempt writes files under names of its own
and returns them as rows; only the rows that Spark commits count, so what a lost
attempt left behind is never read.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyarrow import fs


def new_name(folder: str, ending: str) -> str:
    """A file name that no other attempt uses."""
    return f"{folder}/{uuid.uuid4().hex}{ending}"


def create(uri: str):
    """Open a new file for writing, in any store that Arrow reaches by its URI."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def open_input(uri: str):
    """Open a file for reads at any position."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def mapped(uri: str, dtype: str, start: int = 0, most: int | None = None) -> np.ndarray:
    """A file, or up to ``most`` of its items from ``start`` on, as an array.

    It is memory-mapped on a mounted folder; of other stores only these bytes are read.
    """
    store, path = fs.FileSystem.from_uri(uri)
    width = np.dtype(dtype).itemsize
    items = max(0, store.get_file_info(path).size // width - start)
    items = items if most is None else min(items, most)
    if not items:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r", offset=start * width, shape=(items,))
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_at(items * width, start * width), dtype)
