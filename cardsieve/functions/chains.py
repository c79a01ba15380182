"""Pointer jumping in NumPy, which traverses chains in O(log n) iterations.

`successors[i]` is the index that node i points to. It is always greater than i, and equals the array
length at the end of a chain.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_reachable(successors: np.ndarray, is_source: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the nodes reachable from any source, including the sources."""
    pointers = np.append(successors, len(successors))
    reached = np.append(is_source, True)
    while not reached[targets := pointers[reached]].all():
        reached[targets] = True
        pointers = pointers[pointers]
    return reached[:-1]


def find_chain_ends(successors: np.ndarray) -> np.ndarray:
    """Return the index of the last node in each node's chain."""
    pointers = np.where(
        successors < len(successors), successors, np.arange(len(successors))
    )
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return pointers
