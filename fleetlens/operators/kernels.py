"""The two steps that run as NumPy inside tasks, each on a bounded piece of the data."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# These functions travel with their tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MATCH_BATCH_SIZE = 1 << 21


def union_sets(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Unite the sets of ``one[i]`` and ``other[i]`` in place. ``roots`` maps each index to the least of its set."""
    while (apart := roots[one] != roots[other]).any():
        one = roots[one[apart]]
        other = roots[other[apart]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(roots, above := roots[roots]):
            roots[:] = above


def _count_shared_items(
    left: pd.DataFrame, right: pd.DataFrame, shape: tuple[int, int]
) -> np.ndarray:
    """How many ``item`` values each ``place`` on the left shares with each on the right."""
    right = right.sort_values("item")
    starts = right["item"].searchsorted(left["item"], "left")
    lengths = right["item"].searchsorted(left["item"], "right") - starts
    rows = left["place"].to_numpy()
    columns = right["place"].to_numpy()
    counts = np.zeros(shape[0] * shape[1], np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // _MATCH_BATCH_SIZE)) + 1
    for part in np.split(np.arange(len(left)), cuts):
        sizes = lengths[part]
        matches = np.repeat(starts[part] - np.cumsum(sizes) + sizes, sizes) + np.arange(
            sizes.sum()
        )
        counts += np.bincount(
            np.repeat(rows[part], sizes) * shape[1] + columns[matches],
            minlength=len(counts),
        )
    return counts.reshape(shape)


def link_tile(tile: pd.DataFrame, least_shared: int) -> pd.DataFrame:
    """Compare the left block of a tile with its right block without handing on the linked pairs.

    Rows that are a ``bar`` name a group in which their member was compared before. Returns rows of
    (``member``, ``other``, ``partners``): the summed ``weight`` of each member's partners in this tile,
    and a link to the least member it is connected to.
    """
    members, firsts, nodes = np.unique(
        tile["member"], return_index=True, return_inverse=True
    )
    weights = tile["weight"].to_numpy()[firsts]
    sides = []
    for block in ("left_block", "right_block"):
        on_side = (tile["block"] == tile[block]).to_numpy()
        own, places = np.unique(nodes[on_side], return_inverse=True)
        sides.append((own, tile[on_side].assign(place=places)))
    (ones, left), (others, right) = sides

    shape = len(ones), len(others)
    linked = (
        _count_shared_items(left[~left["bar"]], right[~right["bar"]], shape)
        >= least_shared
    )
    linked &= _count_shared_items(left[left["bar"]], right[right["bar"]], shape) == 0
    if len(left) == len(right) == len(tile):
        linked = np.triu(linked, 1)

    partners = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))
    partners[ones] += linked @ weights[others]
    partners[others] += weights[ones] @ linked
    one, other = np.nonzero(linked)
    union_sets(roots, ones[one], others[other])
    return pd.DataFrame(
        {"member": members, "other": members[roots], "partners": partners}
    )[partners > 0]
