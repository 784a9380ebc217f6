"""Memory of Python workers, which live on from task to task."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Gives memory that a finished task no longer needs back to the machine.

    A Python worker lives on for later tasks and would otherwise keep it, at
    the cost of everything else on its executor.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)
