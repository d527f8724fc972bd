"""Reduce the memory footprint of Python workers between tasks.

Spark reuses its workers, and their allocators retain the peak memory of the largest task so far. An idle worker
could otherwise hold hundreds of megabytes on an executor that is already running other stages.
"""

import ctypes
from collections.abc import Callable
from functools import wraps

import pyarrow as pa


def release_unused_memory() -> None:
    """Return freed memory to the operating system, where the allocators support it."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def tidy[**Arguments, Result](
    work: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate a function to release unused memory each time it returns."""

    @wraps(work)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        result = work(*args, **kwargs)
        release_unused_memory()
        return result

    return wrapper
