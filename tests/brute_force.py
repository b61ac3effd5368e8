"""Single-machine reference implementations used to verify the Spark operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import count, groupby

import numpy as np


def kernel_density(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 200-point grid from min to max, and the Gaussian kernel density at each point."""
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    return grid, kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))


def trim(values: Sequence[int]) -> tuple[int, int, int, int, int]:
    """Iteratively remove IQR outliers.

    Return the number of passes that removed outliers, the retained and removed counts, and the
    minimum and maximum retained values.
    """
    retained = list(values)
    for num_passes in count():
        q1, q3 = np.percentile(retained, [25, 75])
        inliers = [
            x for x in retained if q1 - 1.5 * (q3 - q1) <= x <= q3 + 1.5 * (q3 - q1)
        ]
        if inliers == retained:
            break
        retained = inliers
    return (
        num_passes,
        len(retained),
        len(values) - len(retained),
        min(retained),
        max(retained),
    )


def components(edges: Iterable[tuple]) -> list[tuple]:
    """Return each node with the minimum node and the size of its connected component."""
    component_by_node: dict = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def periods(readings: Iterable[tuple]) -> list[tuple]:
    """Collapse one key's (time, value) readings into (start, end, value, length) runs."""
    runs = [
        list(run)
        for _, run in groupby(sorted(readings), key=lambda reading: reading[1])
    ]
    end_times = [run[0][0] for run in runs[1:]] + [None]
    return [(run[0][0], end, run[0][1], len(run)) for run, end in zip(runs, end_times)]
