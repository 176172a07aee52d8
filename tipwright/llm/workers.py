"""Care for the Python processes in which Spark runs functions on batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def give_back_memory() -> None:
    """Return freed memory of this process to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def tidy(task: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """The same function on batches, which leaves no freed memory in its process.

    Spark keeps these processes for later tasks, also of other jobs.  Without this,
    each holds as much as the largest task it ever ran.
    """

    @wraps(task)
    def run(batches: Batches) -> Batches:
        yield from task(batches)
        give_back_memory()

    return run
