"""Groups of linked places within one batch of rows; for links between all rows see schoolgrid.operators.components."""

from __future__ import annotations

import numpy as np


def roots(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the trees of each pair of places, in place; the root of a tree is its smallest place.

    Call it again with further pairs to go on.  Afterwards parent holds roots.
    """
    while True:
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = up
        a, b = parent[left], parent[right]
        apart = a != b
        if not apart.any():
            return parent
        left, right = left[apart], right[apart]
        np.minimum.at(parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
