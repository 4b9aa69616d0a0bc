"""State that a Python worker keeps from one task to the next."""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Iterator

import pyarrow as pa


def worker_cache(name: str) -> dict:
    """A dictionary that outlives the task.

    UDF code travels with each task, and its module globals start anew there, so what is worth keeping hangs
    on a module of its own in the worker process.
    """
    return _caches().setdefault(name, {})


def _caches() -> dict[str, dict]:
    holder = sys.modules.setdefault("sluice_worker_cache", types.ModuleType("sluice_worker_cache"))
    return holder.__dict__.setdefault("caches", {})


def give_back_memory() -> None:
    """Return freed memory to the system, as workers live on after a task and share a machine with others."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def small_batches(
    batches: Iterator[pa.RecordBatch], rows: int = 512, cache: str | None = None
) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts at a time become Python objects.

    What a worker keeps for tasks of another kind is dropped first; ``cache`` names what this kind uses.
    """
    for name in [name for name in _caches() if name != cache]:
        _caches()[name].clear()
    give_back_memory()
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)
        del batch
        give_back_memory()
