"""Connected components of links between points inside one task."""

from __future__ import annotations

import numpy as np


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add the links (a[i], b[i]) to components in which ``root`` gives each point's smallest member."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(root, shorter := root[root]):
            root = shorter
