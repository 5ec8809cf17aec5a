"""Reading and writing files of the shared store from inside tasks."""

import mmap
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterable
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    store, path = _resolve_uri(uri)
    return store.open_input_file(path)


def write_file(uri: str, chunks: Iterable[bytes]) -> None:
    """Write under a hidden name, then rename: a task that dies or runs twice leaves one whole file or none."""
    store, path = _resolve_uri(uri)
    draft = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with store.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    store.move(draft, path)


def write_arrays(uri: str, arrays: dict[str, np.ndarray | pa.Array]) -> None:
    """Write arrays of any lengths as one Arrow file."""
    batch = pa.record_batch(
        {name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write(batch)
    write_file(uri, [sink.getvalue()])


def memory_map_arrays(uri: str) -> list[pa.Array]:
    """The arrays of :func:`write_arrays` in their order, memory-mapped."""
    return [
        column.values
        for column in pa.ipc.open_file(memory_map_file(uri)).get_batch(0).columns
    ]


def memory_map_file(uri: str) -> pa.Buffer:
    """Memory-map a file: in place on a mounted file system, otherwise through a nameless cached copy."""
    store, path = _resolve_uri(uri)
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(path) as mapped:
            return mapped.read_buffer()
    with store.open_input_file(path) as source, tempfile.TemporaryFile(
        dir=SparkFiles.getRootDirectory()
    ) as copy:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return pa.py_buffer(mmap.mmap(copy.fileno(), 0, access=mmap.ACCESS_READ))
