"""Best-fit decreasing bin packing for one partition, and a lower bound on the number of bins.

See Fekete and Schepers, "New classes of fast lower bounds for bin packing problems" (2001).
"""

import numpy as np

_N_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items longest first into the tightest bin, and return each item's bin and offset."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = 0  # Bit r is set while some bin has exactly r units free.
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    `counts[n]` is the number of items of length `n`, for every `n` up to the bin capacity.

    A dual feasible function rescales item sizes so that any set that fit in one bin still does, so
    the rescaled total divided by the rescaled capacity is a valid bound. This returns the best
    bound from the identity and the staircase functions, each composed with every threshold
    function. A threshold function drops items below the threshold and rounds up to a full bin
    those that leave less than the threshold free.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large = counts.sum() - counts.cumsum()[capacity - thresholds]
    best_bound = 0
    for sizes in [
        lengths,
        *(
            _apply_dual_feasible_function(lengths, k)
            for k in range(1, _N_DUAL_FEASIBLE_FUNCTIONS + 1)
        ),
    ]:
        cumulative_sizes = (sizes * counts).cumsum()
        medium_totals = (
            cumulative_sizes[capacity - thresholds] - cumulative_sizes[thresholds - 1]
        )
        best_bound = max(
            best_bound, (n_large - (-medium_totals // sizes[capacity])).max()
        )
    return int(best_bound)


def _apply_dual_feasible_function(lengths: np.ndarray, k: int) -> np.ndarray:
    """Map sizes just over j / (k + 1) of a bin to j / k, in units of 1 / (k * (k + 1))."""
    steps, remainder = np.divmod(lengths * (k + 1), lengths[-1])
    return steps * np.where(remainder == 0, k, k + 1)
