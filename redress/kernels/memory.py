"""Keeping a Python worker's memory independent of the batches that Spark sends it.

Text steps make dozens of temporary bytes per byte of text, so they take a batch in portions. Spark
reuses its workers, and Arrow and the C library each keep what they have freed, so that is returned.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def release_unused_memory() -> None:
    """Return what Arrow has freed, and what the C library has, if it offers a way."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """One or more slices of about ``PORTION_BYTES`` that cover the texts; no text is cut."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1
    yield from (slice(*bounds) for bounds in pairwise([0, *cuts.tolist(), len(texts)]))
    release_unused_memory()


def in_portions(step: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """Make a function that has one result per text take its texts a portion at a time."""

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([step(texts[part]) for part in chunk_slices(texts)])

    run.__name__ = step.__name__
    return run


def chunk_batches(
    batches: Iterable[pa.RecordBatch], text: str | int
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches of one portion of the ``text`` column each."""
    return (batch[part] for batch in batches for part in chunk_slices(batch[text]))
