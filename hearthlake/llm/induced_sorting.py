"""Build a shard's suffix and longest common prefix (LCP) arrays by external-memory induced sorting.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
A suffix is *L-type* if it is larger than the next suffix and *S-type* otherwise; an *LMS* suffix is
an S-type suffix directly after an L-type one. LMS suffixes are sorted by recursing on the
lexicographic names of the LMS substrings. Seeded with the sorted LMS suffixes, one pass through a
priority queue induces the order of the L-type suffixes, from which a mirrored pass induces the
order of the S-type suffixes. Each tuple in the queue carries its LCP with the previous suffix and
the symbols that precede it in the text.

Large queues, texts and results spill to disk, and random access goes through memory maps.
The recursion ends when all names are unique.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from hearthlake.llm.disk_queue import DiskPriorityQueue, MemoryBudget, sort_rows

# Columns of a suffix tuple. KEY is the bucket followed by the rank within it. Each symbol has two
# buckets: 2 * symbol for induced suffixes and 2 * symbol + 1 for the seed suffixes of a pass.
# LENGTHS packs the LCP in the low bits and the run length of the first symbol in the high bits.
KEY, PLACE, PRECEDING, LENGTHS = range(4)
_PREFIX_BITS = 15
MAX_PREFIX = (1 << _PREFIX_BITS) - 1


def build_suffix_array(
    text: np.ndarray, alphabet: int, cap: int, workspace: MemoryBudget
) -> np.ndarray:
    """Return one row per suffix in ascending order: its position and LCP with the previous suffix.

    Args:
        text: Fewer than 2**31 symbols below ``alphabet``, of which only the last is 0.
        cap: Value at which LCPs are capped. Must be below ``MAX_PREFIX``.
    """
    rows = workspace.store(descending_suffixes(text, alphabet, cap, workspace))
    return _reverse(rows, workspace)


def descending_suffixes(
    text: np.ndarray, alphabet: int, cap: int, workspace: MemoryBudget
) -> Iterator[np.ndarray]:
    """Like ``build_suffix_array``, but stream blocks in descending order without storing them."""
    if len(text) == 1:
        return iter([np.zeros((1, 2), np.int32)])
    return _RecursionLevel(text, alphabet, cap, workspace).sort()


def _mask(bits: int) -> int:
    return (1 << bits) - 1


def _reverse(rows: np.ndarray, workspace: MemoryBudget) -> np.ndarray:
    """Reverse the rows, shifting the LCPs in the last column to still refer to the previous row."""
    lengths, carry = rows[::-1, -1], 0
    for block in workspace.blocks(len(rows)):
        lcps = np.concatenate([[carry], lengths[block] & MAX_PREFIX])
        lengths[block], carry = (lengths[block] & ~MAX_PREFIX) | lcps[:-1], lcps[-1]
    return rows[::-1]


def _predecessors(
    rows: np.ndarray, sources: np.ndarray, same_symbol: np.ndarray, symbol_bits: int
) -> np.ndarray:
    """Return the tuples one text position before ``rows[sources]``, with key and LCP not yet set."""
    predecessors = rows.take(sources, axis=0)
    predecessors[:, PLACE] -= 1
    predecessors[:, PRECEDING] >>= symbol_bits
    run_lengths = (
        same_symbol * np.minimum(predecessors[:, LENGTHS] >> _PREFIX_BITS, MAX_PREFIX)
        + 1
    )
    predecessors[:, LENGTHS] = run_lengths << _PREFIX_BITS
    return predecessors


@dataclass(frozen=True)
class _RecursionLevel:
    """One recursion level of the induced sort."""

    text: np.ndarray
    alphabet: int
    cap: int
    workspace: MemoryBudget

    @property
    def symbol_bits(self) -> int:
        return self.alphabet.bit_length()

    @property
    def rank_bits(self) -> int:
        return len(self.text).bit_length()

    def sort(self) -> Iterator[np.ndarray]:
        ascending = self._induce(
            DiskPriorityQueue(self.workspace, self._sorted_valleys()), mirrored=False
        )
        l_suffixes = _reverse(
            self.workspace.store(map(self._falling, ascending)), self.workspace
        )
        seeds = (
            self._starts(block, *l_suffixes[block].T)
            for block in self._blocks(l_suffixes)
        )
        for rows in self._induce(
            DiskPriorityQueue(self.workspace, seeds), mirrored=True
        ):
            positions = rows[:, PLACE]
            lcps = rows[:, LENGTHS] & MAX_PREFIX
            positions[-1] %= len(self.text)
            yield np.column_stack([positions, lcps]).astype(np.int32)

    def _blocks(self, array: np.ndarray) -> Iterator[slice]:
        return self.workspace.blocks(len(array))

    def _falling(self, rows: np.ndarray) -> np.ndarray:
        """Return the induced L-type suffixes as compact (mirrored symbol, position, lengths) rows."""
        rows = rows.compress((rows[:, KEY] & (1 << self.rank_bits)) == 0, axis=0)
        symbols = self.alphabet - 1 - (rows[:, KEY] >> (self.rank_bits + 1))
        return np.column_stack([symbols, rows[:, PLACE], rows[:, LENGTHS]]).astype(
            np.int32
        )

    def _starts(
        self,
        ranks: slice,
        symbols: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Build the seed tuples for an induction pass."""
        keys = ((2 * symbols.astype(np.int64) + 1) << self.rank_bits) | np.r_[ranks]
        return np.column_stack(
            [keys, positions, self._preceding(positions.astype(np.int64)), lengths]
        )

    def _valleys(self) -> Iterator[np.ndarray]:
        run_starts = np.zeros(0, np.int64)
        is_increase = np.zeros(0, bool)
        for block in self.workspace.blocks(len(self.text) - 1):
            diffs = np.diff(self.text[block.start : block.stop + 1].astype(np.int32))
            change_idx = np.flatnonzero(diffs)
            run_starts = np.concatenate(
                [run_starts[-1:], change_idx + (block.start + 1)]
            )
            is_increase = np.concatenate([is_increase[-1:], diffs[change_idx] > 0])
            yield run_starts[:-1].compress(is_increase[1:] & ~is_increase[:-1])
        yield run_starts[-1:]

    def _names(self, lms_positions: np.ndarray) -> tuple[np.ndarray, bool]:
        """Return the lexicographic name of each LMS substring, and whether all names are unique.

        A name is the number of smaller substrings. Each round sorts the pending substrings by their
        current name and their next symbols.
        """
        bits, last = self.symbol_bits, len(lms_positions) - 1
        names, num_distinct, offset = (
            self.workspace.zeros(len(lms_positions), np.int32),
            0,
            0,
        )
        pending = self.workspace.store(
            np.r_[block] for block in self.workspace.blocks(last + 1)
        )
        while len(pending):
            width = (63 - (last.bit_length() if offset else 0)) // bits
            queue = DiskPriorityQueue(self.workspace)
            for block in self._blocks(pending):
                lms_idx = pending[block]
                keys = names[lms_idx].astype(np.int64)
                starts, ends = (
                    lms_positions[lms_idx] + offset,
                    lms_positions[np.minimum(lms_idx + 1, last)],
                )
                for step in range(width):
                    symbols = self.text.take(starts + step, mode="clip")
                    keys = (keys << bits) | np.where(
                        starts + step > ends, self.alphabet, symbols
                    )
                queue.push(np.column_stack([keys, lms_idx]))

            def refine_names() -> Iterator[np.ndarray]:
                nonlocal num_distinct
                old_groups, new_groups = (
                    _GroupBoundaryTracker(),
                    _GroupBoundaryTracker(),
                )
                for rows in queue.drain():
                    keys, lms_idx = rows.T
                    old_names, (starts, is_first) = keys >> (
                        width * bits
                    ), new_groups.of(keys)
                    names[lms_idx] = old_names + starts - old_groups.of(old_names)[0]
                    is_complete = (keys & _mask(bits)) == self.alphabet
                    num_distinct += np.count_nonzero(is_complete & is_first)
                    yield lms_idx.compress(~is_complete)

            pending, offset = self.workspace.store(refine_names()), offset + width
        return names, num_distinct == len(lms_positions)

    def _sorted_valleys(self) -> Iterator[np.ndarray]:
        """Yield the sorted LMS suffixes as seed tuples for the ascending pass."""
        lms_positions = self.workspace.store(
            block.astype(np.int32) for block in self._valleys()
        )
        names, all_unique = self._names(lms_positions)
        if all_unique:
            order = self.workspace.zeros(2 * len(names), np.int32).reshape(-1, 2)
            for block in self._blocks(names):
                order[names[block], 0] = np.r_[block]
        else:
            order = build_suffix_array(names, len(names), self.cap, self.workspace)
        last_position = 0
        for block in self._blocks(order):
            lms_idx, name_lcps = order[block].T.astype(np.int64)
            positions = lms_positions[lms_idx].astype(np.int64)
            prev_positions = np.concatenate([[last_position], positions[:-1]])
            last_position = positions[-1]
            lcps = self._extend(
                positions,
                prev_positions,
                lms_positions[lms_idx + name_lcps] - positions,
            )
            run_lengths = self._extend(positions, positions + 1) + 1
            yield self._starts(
                block,
                self.text[positions],
                positions,
                run_lengths << _PREFIX_BITS | lcps,
            )

    def _extend(
        self,
        left: np.ndarray,
        right: np.ndarray,
        min_length: np.ndarray | int = 0,
        direction: int = 1,
    ) -> np.ndarray:
        """Return the capped match length per position pair, given ``min_length`` known matches."""
        lengths = np.minimum(min_length, np.full(len(left), self.cap))
        active, width = (lengths < self.cap).nonzero()[0], 0
        while len(active):
            max_width = self.workspace.block_rows // (8 * len(active)) + 1
            width = min(8 * width + 4, self.cap, max_width)
            offsets = direction * (lengths[active] + np.arange(width)[:, None])
            a, b = (
                self.text.take(side[active] + offsets, mode="wrap")
                for side in (left, right)
            )
            matches = np.logical_and.accumulate(a == b) if width > 1 else a == b
            lengths[active] += matches.sum(axis=0)
            active = active.compress(matches[-1] & (lengths[active] < self.cap))
        return np.minimum(lengths, self.cap)

    def _preceding(self, positions: np.ndarray) -> np.ndarray:
        """Pack up to four symbols before each position as symbol + 1, nearest in the lowest bits."""
        packed = np.zeros_like(positions)
        for offset in range(min(4, 63 // self.symbol_bits), 0, -1):
            symbols = self.text.take(positions - offset, mode="wrap")
            packed = (packed << self.symbol_bits) | (symbols + 1)
        return packed

    def _induce(self, queue: DiskPriorityQueue, mirrored: bool) -> Iterator[np.ndarray]:
        """Pop suffixes in order, pushing each one's predecessor if that sorts after it.

        The text is treated as cyclic, so the mirrored pass ends with the last suffix at position -1.
        """
        state = _InductionState(self)
        batch_size = self.workspace.block_rows
        while (head := queue.pop(batch_size)) is not None:
            while len(head):
                num_candidates = min(batch_size, len(head))
                rows, targets, num_consumed = self._stretch(
                    head[:num_candidates], mirrored
                )
                induced = state.step(rows, rows[:, KEY] >> self.rank_bits, targets)
                # The smallest induced tuples are already included in rows.
                induced = induced[len(rows) - num_consumed :]
                remaining = head[num_consumed:]
                # Merge induced tuples that sort within the current batch, reusing the freed slots.
                num_merged = (
                    induced[:, KEY].searchsorted(remaining[-1, KEY])
                    if len(remaining)
                    else 0
                )
                head = head[num_consumed - num_merged :]
                if num_merged:
                    merge_end = remaining[:, KEY].searchsorted(
                        induced[num_merged - 1, KEY]
                    )
                    head[: num_merged + merge_end] = sort_rows(
                        [remaining[:merge_end], induced[:num_merged]]
                    )
                queue.push(induced[num_merged:])
                batch_size = (
                    batch_size // 4 + 256
                    if num_consumed < num_candidates
                    else batch_size
                )
                batch_size = min(
                    batch_size + num_consumed // 2 + 1, self.workspace.block_rows
                )
                yield rows

    def _stretch(
        self, head: np.ndarray, mirrored: bool
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the next batch of tuples, their target buckets, and the count taken from ``head``.

        The other tuples are induced ones that sort before part of ``head``. They bypass the queue,
        and the batch ends only at the first bucket that one of them pushes into. Ending it at every
        such tuple would take many times more steps on a large alphabet, and one per symbol of a run.
        """
        buckets = head[:, KEY] >> self.rank_bits
        targets = self._targets(head, buckets, mirrored)
        sources = (targets < buckets[-1]).nonzero()[0]
        if not len(sources):
            return head.copy(), targets, len(head)
        induced_buckets = targets[sources]
        same_bucket = induced_buckets == buckets[sources]
        induced = _predecessors(head, sources, same_bucket, self.symbol_bits)
        induced[:, KEY] = induced_buckets << self.rank_bits
        induced, rounds, is_last = self._unroll_runs(induced, same_bucket, mirrored)
        induced_buckets = induced[:, KEY] >> self.rank_bits
        next_targets = self._targets(induced, induced_buckets, mirrored)

        # A continuing run sorts after the tuples already induced in its bucket; other pushes may not.
        limit, run_continues = divmod(
            int((2 * next_targets + (next_targets == induced_buckets))[is_last].min()),
            2,
        )
        order = np.lexsort((rounds, induced_buckets))[
            : np.count_nonzero(induced_buckets < limit + run_continues)
        ]
        num_consumed = int(buckets.searchsorted(limit, "right"))
        slots = buckets.searchsorted(induced_buckets[order], "right") + np.arange(
            len(order)
        )
        increments = np.ones(num_consumed + len(order), np.int64)
        increments[0] = increments[slots] = 0
        head_idx = increments.cumsum()
        rows = head.take(head_idx, axis=0)
        targets = targets.take(head_idx)
        rows[slots], targets[slots] = induced.take(order, axis=0), next_targets[order]
        rows[slots, LENGTHS] |= self._extend(rows[slots, PLACE], rows[slots - 1, PLACE])
        return rows, targets, num_consumed

    def _unroll_runs(
        self, induced: np.ndarray, same_bucket: np.ndarray, mirrored: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand each tuple with its same-symbol predecessors, adding at most one block in total.

        Also returns each tuple's round within its bucket and whether it is the last of its run.
        Runs are interleaved round-robin. A run in the same bucket as its source (``same_bucket``)
        has already used its first round.
        """
        buckets = induced[:, KEY] >> self.rank_bits
        rounds = same_bucket.astype(np.int64)
        runs = (self._targets(induced, buckets, mirrored) == buckets).nonzero()[0]
        if not len(runs):
            return induced, rounds, np.ones(len(induced), bool)
        max_depth = min(self.cap, self.workspace.block_rows // len(runs))
        positions = induced[runs, PLACE]
        lengths = self._extend(positions, positions - 1, direction=-1)
        sizes = np.ones(len(induced), np.int64)
        sizes[runs] += np.minimum(lengths, max_depth - rounds[runs])
        sources = np.repeat(np.arange(len(induced)), sizes)
        offsets = np.arange(len(sources)) - (sizes.cumsum() - sizes)[sources]
        unrolled = induced.take(sources, axis=0)
        unrolled[:, PLACE] -= offsets
        unrolled[:, PRECEDING] *= offsets == 0
        unrolled[:, LENGTHS] += offsets << _PREFIX_BITS
        return unrolled, rounds[sources] + 2 * offsets, offsets == sizes[sources] - 1

    def _targets(
        self, rows: np.ndarray, buckets: np.ndarray, mirrored: bool
    ) -> np.ndarray:
        """Return each tuple's target bucket, or an out-of-range bucket if it induces nothing."""
        exhausted = (rows[:, PRECEDING] == 0).nonzero()[0]
        if len(exhausted):
            rows[exhausted, PRECEDING] = self._preceding(rows[exhausted, PLACE])
        prev_symbols = rows[:, PRECEDING] & _mask(self.symbol_bits)
        num_buckets = 2 * self.alphabet
        targets = num_buckets - 2 * prev_symbols if mirrored else 2 * prev_symbols - 2
        return targets + (targets < buckets) * num_buckets


class _InductionState:
    """Per-pass state about the suffixes popped so far, used to compute LCPs of induced suffixes."""

    def __init__(self, level: _RecursionLevel):
        self._cap = level.cap
        self._shift = level.rank_bits
        self._buckets = 2 * level.alphabet
        self._rank, self._bucket, self._repeats = 0, self._buckets, 0
        # These two arrays store 1-based ranks, so that 0 means not seen yet.
        self._last_push = level.workspace.zeros(level.alphabet, np.int32)
        self._last_at_most = np.zeros(level.cap + 1, np.int32)
        self._symbol_bits = level.symbol_bits

    def step(
        self, rows: np.ndarray, buckets: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Finalize the LCPs of the next ``rows`` and return the tuples they induce, sorted."""
        # At the boundary between a symbol's induced and seed suffixes, the LCP is the shorter run.
        run_lengths = np.concatenate(
            [[self._repeats], rows[:, LENGTHS] >> _PREFIX_BITS]
        )
        boundaries = (
            np.concatenate([[self._bucket], buckets[:-1]]) ^ buckets == 1
        ).nonzero()[0]
        if len(boundaries):
            lcps = np.minimum(
                np.minimum(run_lengths[boundaries], run_lengths[boundaries + 1]),
                self._cap,
            )
            rows[boundaries, LENGTHS] = (
                run_lengths[boundaries + 1] << _PREFIX_BITS | lcps
            )

        sources = (targets < self._buckets).nonzero()[0]
        keys = targets[sources] << self._shift | sources
        keys.sort()
        sources = keys & _mask(self._shift)
        targets = keys >> self._shift
        induced = _predecessors(
            rows, sources, targets == buckets[sources], self._symbol_bits
        )
        induced[:, KEY] = keys + self._rank
        induced[:, LENGTHS] |= self._prefixes(
            rows[:, LENGTHS] & MAX_PREFIX, sources, targets
        )
        self._rank, self._bucket, self._repeats = (
            self._rank + len(rows),
            buckets[-1],
            run_lengths[-1],
        )
        return induced

    def _prefixes(
        self, lcps: np.ndarray, sources: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Compute the LCPs of the suffixes that ``sources`` induce into the sorted ``buckets``.

        Adjacent suffixes in a bucket share their first symbol, so their LCP is 1 plus the minimum
        of the ``lcps`` popped between the two suffixes that induced them.
        """
        rank = self._rank
        padded = np.zeros(len(lcps) + 1, np.int16)
        min_lcps = np.zeros(len(sources), np.int16)
        padded[:-1] = lcps
        if len(sources):
            boundaries = np.concatenate(
                [[True], buckets[1:] != buckets[:-1], [True]]
            ).nonzero()[0]
            first, last = boundaries[:-1], boundaries[1:] - 1
            min_lcps[1:] = np.minimum.reduceat(padded, sources + 1)[:-1]
            symbols = buckets[first] >> 1
            prev_ranks = self._last_push[symbols]
            prev_min_lcps = np.where(
                prev_ranks, self._last_at_most.searchsorted(prev_ranks, "right"), -1
            )
            min_lcps[first] = np.minimum(
                prev_min_lcps, np.minimum.accumulate(padded)[sources[first]]
            )
            self._last_push[symbols] = sources[last] + (rank + 1)
        self._last_at_most[lcps] = np.arange(
            rank + 1, rank + 1 + len(lcps), dtype=np.int32
        )
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        return np.minimum(min_lcps + 1, self._cap)


class _GroupBoundaryTracker:
    """Track where groups of equal values start across the blocks of a sorted stream."""

    def __init__(self):
        self._seen, self._value, self._start = 0, -1, 0

    def of(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the stream offset where each value's group starts, and a mask of group starts."""
        is_first = values != np.concatenate([[self._value], values[:-1]])
        positions = np.arange(self._seen, self._seen + len(values))
        starts = np.maximum(np.maximum.accumulate(positions * is_first), self._start)
        self._seen, self._value, self._start = (
            self._seen + len(values),
            values[-1],
            starts[-1],
        )
        return starts, is_first
