"""Memory of Spark's Python workers."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps
from typing import Any

import pyarrow as pa


def returning_memory(run: Callable[[Iterator[Any]], Iterator[Any]]) -> Callable[[Iterator[Any]], Iterator[Any]]:
    """``run`` over the batches of a task, then hand what it has freed back to the system.

    Spark keeps workers for later tasks, and allocators keep freed memory. Without this an executor
    carries the largest task of every earlier stage in each of its workers.
    """
    @wraps(run)
    def wrapped(batches: Iterator[Any]) -> Iterator[Any]:
        yield from run(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
        if trim:
            trim(0)
    return wrapped
