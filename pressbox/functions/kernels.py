"""NumPy routines that tasks run on blocks of a checked size.

This module is pickled by value and imports nothing from the package, so executors need only NumPy
and pandas.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What a block has not solved in so many steps is left to the steps of the whole system.
_MAX_CG_ITERATIONS = 1000


def rebatch(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Regroup a task's batches into chunks of at most ``rows`` rows."""
    pending: list[pd.DataFrame] = []
    for batch in batches:
        for start in range(0, len(batch), rows):
            piece = batch[start : start + rows]
            if sum(map(len, pending)) + len(piece) > rows:
                yield pd.concat(pending)
                pending = []
            pending.append(piece)
    if pending:
        yield pd.concat(pending)


def contract_edges(links: pd.DataFrame, within: list[str]) -> pd.DataFrame:
    """Replace links by equivalent ones that lead from each node to the smallest that it reaches."""
    ends = pd.concat(
        links[[*within, end]].rename(columns={end: "high"}) for end in ("high", "low")
    )
    numbered = ends.groupby(list(ends.columns))
    one, other = numbered.ngroup().to_numpy().reshape(2, -1)
    nodes = numbered.size().index.to_frame(index=False)
    root = np.arange(len(nodes))
    while (root[one] != root[other]).any():
        np.minimum.at(
            root, np.maximum(root[one], root[other]), np.minimum(root[one], root[other])
        )
        while (root[root] != root).any():
            root = root[root]
    return nodes.assign(low=nodes["high"].to_numpy()[root])[
        root != np.arange(len(nodes))
    ]


def solve_block(
    unknowns: pd.DataFrame, entries: pd.DataFrame, tolerance: float
) -> np.ndarray:
    """The changes of a block's unknowns that cancel their ``residual``, by conjugate gradients.

    Only the ``entries`` within the block count. The larger the share of those that lead out of it,
    the less an exact answer is worth, and the sooner this stops.
    """
    places = pd.Index(unknowns["column"])
    row, column = (places.get_indexer(entries[end]) for end in ("row", "column"))
    factor = entries["weight"].to_numpy()
    weight = unknowns["weight"].to_numpy()
    change = np.zeros(len(places))
    residual = unknowns["residual"].to_numpy()
    direction = residual / weight
    error = np.sum(residual * direction)
    leading_out = 1 - len(entries) / unknowns["entries"].sum()
    good_enough = max(tolerance, leading_out * np.abs(direction).max()) / 100
    for _ in range(_MAX_CG_ITERATIONS):
        if (np.abs(residual) <= good_enough * weight).all():
            break
        pull = np.bincount(row, factor * direction[column], len(places))
        curvature = np.sum(direction * pull)
        # No equation responds to this direction, beyond what rounding makes up.
        if curvature <= np.finfo(float).eps * np.sum(weight * direction**2):
            break
        change += error / curvature * direction
        residual = residual - error / curvature * pull
        error, last_error = np.sum(residual**2 / weight), error
        direction = residual / weight + error / last_error * direction
    return change


def find_nearest_neighbors(
    seekers: pd.DataFrame, residents: pd.DataFrame, count: int
) -> pd.DataFrame:
    """For each seeker, up to ``count`` nearest residents of one cell within its ``radius``."""
    if seekers.empty or residents.empty:
        return pd.DataFrame()
    count = min(count, len(residents))
    sought = np.stack(seekers["point"])
    homes = np.stack(residents["point"])
    gap = np.linalg.norm(
        sought - sought.clip(homes.min(axis=0), homes.max(axis=0)), axis=1
    )
    in_reach = gap < seekers["radius"].to_numpy()
    seekers = seekers[in_reach]
    sought = sought[in_reach]

    squares = np.zeros((len(sought), len(homes)))
    for axis in range(homes.shape[1]):
        squares += np.subtract.outer(sought[:, axis], homes[:, axis]) ** 2
    best = np.argpartition(squares, count - 1, axis=1)[:, :count]
    found = pd.DataFrame(
        {
            "id": seekers["id"].to_numpy().repeat(count),
            "neighbor_id": residents["id"].to_numpy()[best].ravel(),
            "distance": np.sqrt(np.take_along_axis(squares, best, axis=1)).ravel(),
        }
    )
    return found[found["distance"] < seekers["radius"].to_numpy().repeat(count)]
