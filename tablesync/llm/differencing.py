"""Multiway number partitioning by largest differencing (Karmarkar and Karp, 1982)."""

import heapq
from collections.abc import Sequence

# A window's total length and the indices of its items.
Window = tuple[int, tuple[int, ...]]


def balance_windows(lengths: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items into ``num_windows`` windows of near-equal length, omitting empty windows.

    Each item starts as its own partial partition. The two with the largest imbalance are merged,
    pairing the longest window of one with the shortest of the other, until one partition remains.
    """
    # Entries are (negated imbalance, tie breaker, maximum window length, heap of windows).
    partials = [
        (-length, i, length, [(length, (i,))]) for i, length in enumerate(lengths)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        _, tie_breaker, max_length, windows = heapq.heappop(partials)
        _, _, other_max_length, other_windows = heapq.heappop(partials)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        shortest = [(0, ())] * min(num_windows - len(windows), len(other_windows))
        shortest += [
            heapq.heappop(windows) for _ in range(len(other_windows) - len(shortest))
        ]
        max_length = max(max_length, other_max_length)
        for (length, items), (other_length, other_items) in zip(
            shortest, sorted(other_windows)[::-1], strict=True
        ):
            heapq.heappush(windows, (length + other_length, items + other_items))
            max_length = max(max_length, length + other_length)
        imbalance = max_length - (windows[0][0] if len(windows) == num_windows else 0)
        heapq.heappush(partials, (-imbalance, tie_breaker, max_length, windows))
    return partials[0][3] if partials else []


def fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into windows of at most ``capacity`` and return each window's item indices.

    No item may exceed ``capacity``. Items are first balanced over the fewest windows that could
    hold their total length. Items in overflowing windows are then rebalanced over more windows,
    while windows that fit are left unchanged.
    """
    packed, pending, num_windows, extra_windows = [], range(len(lengths)), 1, 1
    while pending:
        pending_lengths = [lengths[i] for i in pending]
        overflowing = []
        for length, items in balance_windows(
            pending_lengths, max(num_windows, -(-sum(pending_lengths) // capacity))
        ):
            (packed if length <= capacity else overflowing).append(
                [pending[i] for i in items]
            )
        pending = [i for items in overflowing for i in items]
        num_windows = len(overflowing) + extra_windows
        extra_windows = 2 * extra_windows
    return packed
