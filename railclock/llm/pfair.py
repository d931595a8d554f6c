"""Proportionate-fair (Pfair) scheduling for any range of a stream, without replaying all preceding slots.

The stream is a sequence of slots, each assigned one block from one source. Block j (zero-based) of a source with
weight w is released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Scheduling released blocks earliest
deadline first meets every deadline, so after t slots each source's block count differs from w * t by less than one
(Baruah et al., "Proportionate progress", 1996).

At the start of a range, each source therefore has at most one *unresolved* block: released but not yet due, so it may
or may not have been scheduled. The *backlog*, the number of pending blocks at a slot, depends only on the weights,
and its minima determine which unresolved blocks are still pending.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np

# The product of these two constants fits comfortably in 64 bits.
SHARE_RESOLUTION = 1 << 40
MAX_CHUNK_SLOTS = 1 << 20


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to integer shares >= 1: exact for simple ratios, otherwise to 12 decimal places."""
    total = math.fsum(weights)
    ratios = [
        Fraction(weight / total).limit_denominator(SHARE_RESOLUTION)
        for weight in weights
    ]
    denominators = (
        ratio.denominator if ratio else SHARE_RESOLUTION for ratio in ratios
    )
    scale = reduce(
        lambda acc, denominator: min(math.lcm(acc, denominator), SHARE_RESOLUTION),
        denominators,
        1,
    )
    return [max(1, round(ratio * scale)) for ratio in ratios]


def _compute_backlogs(shares: Sequence[int], start: int, stop: int) -> np.ndarray:
    """Return the number of pending blocks after each slot in ``[start, stop)``."""
    total = sum(shares)
    releases = np.zeros(stop - start, np.int64)
    backlog = -start
    for share in shares:
        first_block = -(-start * share // total)
        end_block = -(-stop * share // total)
        backlog += first_block
        if first_block < end_block:
            releases[
                (
                    first_block * total
                    - start * share
                    + np.arange(end_block - first_block) * total
                )
                // share
            ] += 1
    return backlog + np.cumsum(releases - 1)


def _max_pending_blocks(
    shares: Sequence[int], slot: int, unresolved: list[tuple[int, int]], step: int
) -> np.ndarray:
    """Return how many blocks in each prefix of ``unresolved`` can still be pending at ``slot``.

    ``unresolved`` holds sorted (release, source) pairs. Each bound is the minimum backlog since the prefix's last
    release. The backward scan stops once the remaining blocks' combined fractional allocation is less than one slot,
    since the backlog can then always accommodate all of them. A very small weight therefore does not prolong the scan.
    """
    total = sum(shares)
    releases = np.array([release for release, _ in unresolved], np.int64)
    cumulative_allocation = np.cumsum(
        [0, *(slot * shares[source] % total for _, source in unresolved)]
    )
    max_pending = np.full(len(unresolved), len(unresolved))
    n_remaining = len(unresolved)
    min_backlog = len(unresolved)
    stop = slot
    while cumulative_allocation[n_remaining] >= total:
        start = max(stop - step, unresolved[0][0])
        suffix_minima = np.minimum(
            np.minimum.accumulate(_compute_backlogs(shares, start, stop)[::-1])[::-1],
            min_backlog,
        )
        n_earlier = np.searchsorted(releases, start)
        max_pending[n_earlier:n_remaining] = suffix_minima[
            releases[n_earlier:n_remaining] - start
        ]
        n_remaining = n_earlier
        min_backlog = suffix_minima[0]
        stop = start
    max_pending[:n_remaining] = min_backlog
    return max_pending


def count_blocks_before(
    shares: Sequence[int], slot: int, step: int = MAX_CHUNK_SLOTS
) -> list[int]:
    """Count the blocks scheduled for each source before ``slot``, scanning backward ``step`` slots at a time."""
    total = sum(shares)
    block_counts = [-(-slot * share // total) for share in shares]
    unresolved = sorted(
        ((block_counts[i] - 1) * total // share, i)
        for i, share in enumerate(shares)
        if slot * share % total
    )
    pending = []
    for (_, source), max_pending in zip(
        unresolved, _max_pending_blocks(shares, slot, unresolved, step)
    ):
        heapq.heappush(
            pending, (-(-block_counts[source] * total // shares[source]), source)
        )
        if len(pending) > max_pending:
            heapq.heappop(pending)
    for _, source in pending:
        block_counts[source] -= 1
    return block_counts


def iter_schedule(
    shares: Sequence[int], start: int, stop: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (slot, source, block, release, deadline) for ``[start, stop)``. Deadline ties go to the first source."""
    total = sum(shares)
    block_counts = count_blocks_before(shares, start)
    ready_queue = []
    release_queue = sorted(
        (block * total // shares[source], source)
        for source, block in enumerate(block_counts)
    )
    for slot in range(start, stop):
        while release_queue and release_queue[0][0] <= slot:
            release, source = heapq.heappop(release_queue)
            heapq.heappush(
                ready_queue,
                (
                    -(-(block_counts[source] + 1) * total // shares[source]),
                    source,
                    release,
                ),
            )
        deadline, source, release = heapq.heappop(ready_queue)
        yield slot, source, block_counts[source], release, deadline
        block_counts[source] += 1
        heapq.heappush(
            release_queue, (block_counts[source] * total // shares[source], source)
        )
