"""From pairwise matches to groups: spanning links inside a task, labels across tasks.

A group of thousands of near copies has millions of matching pairs.  A task
that has compared a block keeps only a spanning forest of its matches, at most
one link per row, which preserves every group; Spark then joins the forests.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphmatch.operators.components import label_components


def spanning_links(rows: np.ndarray, cols: np.ndarray, match: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as the boolean matrix ``match``.

    ``match[i, j]`` says that ``rows[i]`` and ``cols[j]`` belong together.  Every
    row and column is expanded once, so the work is one pass over the matrix.
    """
    if np.count_nonzero(match) <= len(rows) + len(cols):
        i, j = np.nonzero(match)
        return rows[i], cols[j]
    open_rows, open_cols = match.any(axis=1), match.any(axis=0)
    left, right = [], []
    for start in np.flatnonzero(open_rows):
        if not open_rows[start]:
            continue
        open_rows[start] = False
        frontier = np.array([start])
        while len(frontier):
            reached = np.flatnonzero(match[frontier].any(axis=0) & open_cols)
            open_cols[reached] = False
            frontier = np.flatnonzero(match[:, reached].any(axis=1) & open_rows)
            open_rows[frontier] = False
            right += [cols[reached], rows[frontier]]
            left.append(np.full(len(reached) + len(frontier), rows[start]))
    return np.concatenate(left), np.concatenate(right)


def link_forest(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the links ``(x, y)`` that join two ids not joined by the links before them."""
    above: dict[int, int] = {}

    def top(i: int) -> int:
        while (up := above.get(i, i)) != i:
            above[i] = i = above.get(up, up)
        return i

    needed = np.zeros(len(x), bool)
    for k, (a, b) in enumerate(zip(x.tolist(), y.tolist())):
        a, b = top(a), top(b)
        if a != b:
            above[a] = b
            needed[k] = True
    return x[needed], y[needed]


def group_labels(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (x, y)``; the component is its smallest id."""
    ends = links.select(F.explode(F.array("x", "y")).alias("id")).distinct()
    return label_components(ends, links, keys=())
