"""NumPy kernels for connected components and range counts, run on executors over blocks of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit on the distances and histogram cells processed per batch, sized to fit in the CPU cache.
_MAX_CELLS_PER_BATCH = 1 << 17


def label_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the minimum-priority node of its connected component within a block of edges.

    The edges have the columns ``a``, ``b``, ``a_priority`` and ``b_priority``.
    """
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[side] for side in ("a", "b") for batch in batches]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    node_idx = endpoints.indices.to_numpy()
    priority = np.empty(len(nodes), np.int64)
    priority[node_idx] = np.concatenate(
        [batch[f"{side}_priority"] for side in ("a", "b") for batch in batches]
    )

    priority_order = np.argsort(priority)
    src, dst = np.split(np.argsort(priority_order)[node_idx], 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]

    labels = priority_order[root]
    yield pa.record_batch(
        {
            "node": nodes.take(priority_order),
            "label": nodes.take(labels),
            "priority": priority[labels],
        }
    )


def count_block(probes: pa.Table, points: pa.Table, radius: float) -> pa.Table:
    """Add weighted counts of the points in each probe's radius and day range: all, and those with a lower value.

    Probes with the same centre (``view_x``, ``view_y``) share the same points. These are binned once into a
    cumulative 2D histogram over the probes' day and value thresholds, so each result is a lookup.
    Centres with similar histogram shapes are batched together, ordered by season start.
    """
    points = points.sort_by("day")
    x, y, day, value, weight = (
        points[name].to_numpy() for name in ("x", "y", "day", "value", "weight")
    )
    view_x, view_y, first_day, last_day, probe_value = (
        probes[name].to_numpy()
        for name in ("view_x", "view_y", "day_from", "day_to", "value")
    )
    centres, centre_idx = np.unique(view_x + 1j * view_y, return_inverse=True)
    unique_values, value_rank = np.unique(probe_value, return_inverse=True)
    point_rank = unique_values.searchsorted(value, "right")
    day_index = _ThresholdIndex(
        centre_idx,
        np.stack([day.searchsorted(first_day), day.searchsorted(last_day, "right")]),
        len(day),
    )
    value_index = _ThresholdIndex(centre_idx, value_rank, len(unique_values))

    shape_key = np.ceil(np.log2(day_index.counts)) * 64 + np.ceil(
        np.log2(value_index.counts)
    )
    centre_order = np.lexsort((day_index.lowest, shape_key))
    centre_rank = np.argsort(centre_order)[centre_idx]
    probe_order = np.argsort(centre_rank)
    sorted_shapes = shape_key[centre_order]
    sorted_ranks = centre_rank[probe_order]
    # Cumulative weights at the start and end of each probe's day range, for all points and for lower values.
    cum_total, cum_below = np.zeros((2, 2, probes.num_rows), np.int64)
    end = 0
    while (start := end) < len(centre_order):
        cells = max(
            len(day),
            len(unique_values),
            4
            * day_index.counts[centre_order[start]]
            * value_index.counts[centre_order[start]],
        )
        end = min(
            sorted_shapes.searchsorted(sorted_shapes[start], "right"),
            start + max(_MAX_CELLS_PER_BATCH // cells, 1),
        )
        chunk = centre_order[start:end]
        probe_idx = probe_order[slice(*sorted_ranks.searchsorted([start, end]))]
        low = day_index.lowest[chunk].min()
        high = day_index.highest[chunk].max()
        dx = x[low:high] - centres.real[chunk, None]
        dy = y[low:high] - centres.imag[chunk, None]
        match_idx = np.flatnonzero(
            np.square(dx, dx) + np.square(dy, dy) < radius * radius
        )
        match_centre = match_idx // max(high - low, 1)
        point_idx = match_idx - match_centre * (high - low) + low
        height = day_index.counts[chunk].max() + 1
        width = value_index.counts[chunk].max() + 1
        day_bin = day_index.passed(chunk, low, high).take(match_idx + match_centre)
        value_bin = value_index.passed(chunk, -1, len(unique_values) - 1).take(
            match_centre * (len(unique_values) + 1) + point_rank[point_idx]
        )
        bins = (match_centre * height + day_bin) * width + value_bin
        histograms = np.bincount(
            bins, weight[point_idx], len(chunk) * height * width
        ).reshape(-1, height, width)
        histograms = histograms.cumsum(2).cumsum(1)
        hist_idx = centre_rank[probe_idx] - start
        day_bounds = day_index.places[:, probe_idx]
        cum_total[:, probe_idx] = histograms[hist_idx, day_bounds, -1]
        cum_below[:, probe_idx] = histograms[
            hist_idx, day_bounds, value_index.places[probe_idx]
        ]

    size = cum_total[1] - cum_total[0]
    below = cum_below[1] - cum_below[0]
    return (
        probes.append_column("size", pa.array(size))
        .append_column("below", pa.array(below))
        .filter(size > 0)
    )


class _ThresholdIndex:
    """Index of each centre's distinct probe ``thresholds`` (0 to ``max_threshold``) and their ranks."""

    def __init__(
        self, centre_idx: np.ndarray, thresholds: np.ndarray, max_threshold: int
    ) -> None:
        self._stride = max_threshold + 1
        self._keys, inverse = np.unique(
            centre_idx * self._stride + thresholds, return_inverse=True
        )
        self.counts = np.bincount(self._keys // self._stride)
        self._starts = self.counts.cumsum() - self.counts
        self.places = inverse.reshape(thresholds.shape) - self._starts[centre_idx]
        self.lowest, self.highest = (
            self._keys[[self._starts, self._starts + self.counts - 1]] % self._stride
        )

    def passed(self, centre_idx: np.ndarray, low: int, high: int) -> np.ndarray:
        """Count each given centre's thresholds at or below every integer from ``low`` to ``high`` inclusive."""
        counts = self.counts[centre_idx]
        row_idx = np.repeat(np.arange(len(centre_idx)), counts)
        offset = np.arange(len(row_idx)) - (counts.cumsum() - counts)[row_idx]
        indicators = np.zeros((len(centre_idx), high - low + 1), np.int32)
        indicators[
            row_idx,
            self._keys[self._starts[centre_idx][row_idx] + offset] % self._stride - low,
        ] = 1
        return indicators.cumsum(1, np.int32)
