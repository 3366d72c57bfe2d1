"""Distribute values to tasks when they are too large to broadcast through JVM memory."""

import pickle
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from shelfcast.llm.arrays import aligned_empty
from shelfcast.session import get_shared_dir


class SharedItemStore:
    """Stores `items` in a new file in the shared directory, from which tasks stream them one at a time.

    Falls back to a broadcast variable if PyArrow does not support the directory's file system.
    """

    def __init__(self, spark: SparkSession, items: list):
        get_shared_dir(spark)
        # Unlike the configured path, the active checkpoint directory always includes its file system scheme.
        self._uri = f"{spark.sparkContext.getCheckpointDir()}/items-{uuid.uuid4().hex}"
        self._length, self._broadcast = len(items), None
        try:
            fs, path = FileSystem.from_uri(self._uri)
        except (pa.ArrowException, OSError):
            self._broadcast = spark.sparkContext.broadcast(items)
            return
        with fs.open_output_stream(path) as stream:
            for item in items:
                _write(item, stream)

    def __iter__(self) -> Iterator:
        if self._broadcast:
            yield from self._broadcast.value
            return
        fs, path = FileSystem.from_uri(self._uri)
        with fs.open_input_stream(path) as stream:
            for _ in range(self._length):
                yield _read_item(stream)

    def discard(self) -> None:
        """Delete the backing file or destroy the broadcast variable."""
        if self._broadcast:
            self._broadcast.destroy()
        else:
            fs, path = FileSystem.from_uri(self._uri)
            fs.delete_file(path)


def _write(item: object, stream: pa.NativeFile) -> None:
    """Write the pickled `item`, followed by its out-of-band array buffers."""
    buffers = []
    pickled = pickle.dumps(
        item,
        pickle.HIGHEST_PROTOCOL,
        buffer_callback=lambda buffer: buffers.append(buffer.raw()),
    )
    pickle.dump((pickled, [len(buffer) for buffer in buffers]), stream)
    for buffer in buffers:
        stream.write(buffer)


def _read_item(stream: pa.NativeFile) -> object:
    """Read the next item. Unlike arrays pickled in-band, its arrays are aligned and can use huge pages."""
    pickled, sizes = pickle.load(stream)
    buffers = [aligned_empty((size,), np.uint8) for size in sizes]
    if [stream.readinto(buffer) for buffer in buffers] != sizes:
        raise EOFError("The file of shared items ends inside an array.")
    return pickle.loads(pickled, buffers=buffers)
