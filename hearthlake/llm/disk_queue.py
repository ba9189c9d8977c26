"""Task-local arrays and a priority queue that spill to disk.

Spill files are anonymous and are deleted when their arrays are released, much as Spark's own spill
files are deleted when a task ends. Nothing outside the task reads them, so losing an executor only
requires a task retry.
"""

import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Number of sorted runs merged at a time.
FAN_IN = 12


@dataclass(frozen=True)
class MemoryBudget:
    """Per-task memory budget: a fixed number of blocks and of arrays below the spill threshold.

    Attributes:
        block_rows: Number of rows processed at a time.
        spill_bytes: Size above which an array spills to disk.
    """

    block_rows: int = 1 << 15
    spill_bytes: int = 8 << 20

    def blocks(self, count: int) -> Iterator[slice]:
        starts = range(0, count, self.block_rows)
        return (slice(start, min(start + self.block_rows, count)) for start in starts)

    def zeros(self, count: int, dtype: type) -> np.ndarray:
        if count * np.dtype(dtype).itemsize <= self.spill_bytes:
            return np.zeros(count, dtype)
        with _create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=count))

    def store(self, blocks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate one or more blocks, spilling to disk if they exceed ``spill_bytes``."""
        blocks = iter(blocks)
        buffered = []
        total_bytes = 0
        for block in blocks:
            buffered.append(block)
            if (total_bytes := total_bytes + block.nbytes) > self.spill_bytes:
                break
        else:
            return np.concatenate(buffered)
        with _create_spill_file() as file:
            file.writelines(map(np.ascontiguousarray, buffered))
            buffered.clear()
            file.writelines(map(np.ascontiguousarray, blocks))
            file.flush()
            return np.asarray(np.memmap(file, block.dtype, "r+")).reshape(
                -1, *block.shape[1:]
            )


def _create_spill_file():
    """Create an anonymous temporary file in the executor's Spark local directory."""
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    return tempfile.TemporaryFile(dir=spill_dir if os.path.isdir(spill_dir) else None)


def sort_rows(parts: list[np.ndarray], kind: str = "stable") -> np.ndarray:
    """Concatenate and sort by the first column. The default ``kind`` is fastest on sorted parts."""
    rows = np.concatenate(parts)
    return rows.take(np.argsort(rows[:, 0], kind=kind), axis=0)


class DiskPriorityQueue:
    """A min-priority queue of integer rows keyed on the first column, with bulk push and pop.

    Pushed rows are sorted into runs, and the runs of each generation are merged into a single run
    of the next. Each row is written O(log n) times, and all files are read sequentially.

    Args:
        presorted: Blocks of rows in sorted order, treated as already pushed but fetched lazily.
    """

    def __init__(self, workspace: MemoryBudget, presorted: Iterable[np.ndarray] = ()):
        self._workspace = workspace
        self._presorted = iter(presorted)
        self._fetched: list[np.ndarray] = []
        self._generations: list[list[np.ndarray]] = [[]]
        self._pending: list[np.ndarray] = []
        self._pending_rows = 0

    def push(self, rows: np.ndarray) -> None:
        if len(rows):
            self._pending.append(rows)
            self._pending_rows += len(rows)
        if self._pending_rows >= 4 * self._workspace.block_rows:
            self._seal()

    def pop(self, count: int) -> np.ndarray | None:
        """Pop the smallest rows in sorted order, up to ``count`` per run. Return None if empty."""
        self._seal()
        while sum(map(len, self._fetched)) <= count:
            if (block := next(self._presorted, None)) is None:
                break
            self._fetched = [np.concatenate([*self._fetched, block])]
        run_groups = [self._fetched, *self._generations]
        parts = []
        long_runs = (run for runs in run_groups for run in runs if len(run) > count)
        max_key = min(
            (run[count - 1, 0] for run in long_runs), default=np.iinfo(np.int64).max
        )
        for runs in run_groups:
            splits = [run[:count, 0].searchsorted(max_key, "right") for run in runs]
            parts += [run[:split] for run, split in zip(runs, splits) if split]
            runs[:] = [
                self._trim(run[split:])
                for run, split in zip(runs, splits)
                if split < len(run)
            ]
        if len(parts) > 1:
            return sort_rows(parts)
        return parts[0].copy() if parts else None

    def drain(self) -> Iterator[np.ndarray]:
        while (rows := self.pop(self._workspace.block_rows // 4 + 1)) is not None:
            yield rows

    def _trim(self, remaining: np.ndarray) -> np.ndarray:
        """Copy a run's remaining rows out of a mostly consumed spill file so it can be freed."""
        if remaining.base.nbytes <= max(
            2 * remaining.nbytes, self._workspace.spill_bytes
        ):
            return remaining
        return self._workspace.store(
            remaining[block] for block in self._workspace.blocks(len(remaining))
        )

    def _seal(self) -> None:
        if not self._pending:
            return
        self._generations[0].append(sort_rows(self._pending, "quicksort"))
        self._pending, self._pending_rows = [], 0
        for generation, runs in enumerate(self._generations):
            if len(runs) < FAN_IN:
                break
            if runs is self._generations[-1]:
                self._generations.append([])
            merge_queue = DiskPriorityQueue(self._workspace)
            merge_queue._generations[0], self._generations[generation] = runs, []
            self._generations[generation + 1].append(
                self._workspace.store(merge_queue.drain())
            )
