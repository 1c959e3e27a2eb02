"""Release a Python worker's freed memory to the operating system.

Spark reuses workers across tasks, and both Arrow and the C allocator cache freed memory. Without an explicit release,
each allocator stays at its peak usage, so the memory footprints of successive operators accumulate.
"""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def with_memory_release(task: Task) -> Task:
    """Wrap a ``mapInArrow`` function so that it releases freed memory after its last batch."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        gc.collect()
        release_freed_memory()

    return wrapper
