"""Release unused memory to the operating system.

Spark reuses Python workers, and both Arrow and the C allocator retain freed memory. Without an
explicit release, a worker would hold the peak allocation of each for the rest of the application.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa

from redress.kernels.memory import release_unused_memory

BatchTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing(task: BatchTask) -> BatchTask:
    """Wrap a ``mapInArrow`` function to release unused memory after each partition."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_unused_memory()

    return wrapper
