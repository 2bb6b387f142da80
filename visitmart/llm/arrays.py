"""A NumPy helper for code that runs on executors."""

from __future__ import annotations

import numpy as np


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate integer ranges, returning each value's range index and the values themselves."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - (np.cumsum(counts) - counts))[range_indices],
    )
