"""Sorted hash arrays in the folder that the cluster shares, one file to a group, mapped by the workers that search them."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs

from trip_analytics.llm.words import runs


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def write_arrays(path: str, *arrays: np.ndarray) -> None:
    """Replaces a file in one step, so an attempt that is stopped leaves no part of one under this name."""
    store, name = store_of(path)
    draft = f"{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).data)
    if not isinstance(store, fs.LocalFileSystem) and store.get_file_info(name).type == fs.FileType.File:
        # Only local files are replaced by moving another one there. This one is from an earlier attempt, or empty.
        store.delete_file(name)
    store.move(draft, name)


def _map(name: str) -> np.ndarray:
    """Closes the file at once; the mapping stays. So the number of files isn't bound by how many may be open."""
    with pa.memory_map(name) as source:
        return np.frombuffer(source.read_buffer(), np.uint8)


def map_bytes(path: str) -> np.ndarray:
    """The bytes of a file, mapped where it lies, or from a copy if the shared folder isn't mounted."""
    store, name = store_of(path)
    if not isinstance(store, fs.LocalFileSystem):
        with store.open_input_stream(name) as source, tempfile.NamedTemporaryFile() as copy:
            shutil.copyfileobj(source, copy)
            copy.flush()
            return _map(copy.name) if copy.tell() else np.zeros(0, np.uint8)
    return _map(name) if store.get_file_info(name).size else np.zeros(0, np.uint8)


def gathered(batches: Iterator[pa.RecordBatch], *kinds: type) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Each part's arrays, joined over its rows, which come one after the other."""
    now, rows = None, []
    join = lambda: [np.frombuffer(b"".join(c), kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    for batch in batches:
        for part, *columns in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if part != now and rows:
                yield now, join()
                rows = []
            now = part
            rows.append(columns)
    if rows:
        yield now, join()


def search(files: list[tuple], key: np.ndarray, dealt_by: np.ndarray) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """For each group's file: which keys it has, and where."""
    group = (dealt_by % np.uint64(len(files))).astype(np.int64)
    order = np.lexsort((key, group))
    cuts = runs(group[order])
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        file, at = files[group[order[a]]], order[a:b]
        if len(file[0]):
            place = np.minimum(np.searchsorted(file[0], key[at]), len(file[0]) - 1)
            hit = file[0][place] == key[at]
            yield file, at[hit], place[hit]
