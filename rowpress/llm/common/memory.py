"""Memory management for the Python workers that Spark reuses across tasks and operators."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Release this process's freed memory to the operating system.

    Arrow and NumPy use separate allocators, and both retain freed memory. Without this call, a worker
    holds the sum of their peak usage, even while idle.
    """
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
