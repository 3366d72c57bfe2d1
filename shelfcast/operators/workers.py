"""Python worker initialization for workloads with many short NumPy tasks."""

import gc
from functools import cache

import numpy as np

# Just below the upper limit of glibc's dynamic mmap threshold.
_MALLOC_REUSE_BYTES = 31 * 2**20


@cache
def ready_worker() -> None:
    """Reduce garbage collection and allocation overhead, which can exceed a task's compute time. Call inside a task.

    A worker runs garbage collection after every task, which traverses all imported modules unless
    they are frozen. glibc also returns freed arrays to the OS, causing page faults on the next
    allocation, until freeing a larger block raises its mmap threshold.
    """
    gc.collect()
    gc.freeze()
    np.empty(_MALLOC_REUSE_BYTES, np.uint8)
