"""Vectorized Viterbi decoding of word lattices for a batch of documents.

This recurrence is the only segmentation step that built-in functions cannot compute in linear time.
The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Segmentations whose log probabilities are within this tolerance are treated as tied.
PATH_TIE_TOLERANCE = 1e-9


def best_edges(spans: pa.Array, gains: pa.Array) -> pa.Array:
    """Return the edge indices of each document's best path. Ties prefer the path with longer words first.

    Edges must be sorted by position and span, and every position must have an edge of span 1. All paths
    pass through the positions that no edge crosses, so the segments between these cut points are
    independent. Segments are solved together, with one step per position in the longest segment.
    """
    edge_offsets = np.append(0, np.cumsum(spans.value_lengths().to_numpy()))
    spans = spans.flatten().to_numpy()
    gains = gains.flatten().to_numpy()
    starts = np.cumsum(spans == 1) - 1
    ends = starts + spans
    unit_edges = np.append(np.flatnonzero(spans == 1), len(spans))
    max_prior_end = np.append(0, np.maximum.accumulate(ends))[unit_edges]
    cut_points = np.flatnonzero(max_prior_end == np.arange(len(unit_edges)))

    suffix_scores = np.zeros(len(unit_edges))
    best_edge = unit_edges[1:] - 1
    positions = cut_points[1:] - 1
    segment_starts = cut_points[:-1]
    while len(positions):
        best_scores = (
            gains[best_edge[positions]] + suffix_scores[ends[best_edge[positions]]]
        )
        active = np.arange(len(positions))
        edges = best_edge[positions] - 1
        while (has_edge := edges >= unit_edges[positions[active]]).any():
            active, edges = active[has_edge], edges[has_edge]
            scores = gains[edges] + suffix_scores[ends[edges]]
            is_better = scores > best_scores[active] + PATH_TIE_TOLERANCE
            best_scores[active[is_better]], best_edge[positions[active[is_better]]] = (
                scores[is_better],
                edges[is_better],
            )
            edges = edges - 1
        in_segment = positions > segment_starts
        suffix_scores[positions[in_segment]] = best_scores[in_segment]
        positions = positions[in_segment] - 1
        segment_starts = segment_starts[in_segment]

    on_path = np.zeros(len(spans), bool)
    positions = cut_points[:-1]
    segment_ends = cut_points[1:]
    while len(positions):
        on_path[best_edge[positions]] = True
        positions = ends[best_edge[positions]]
        positions, segment_ends = (
            positions[positions < segment_ends],
            segment_ends[positions < segment_ends],
        )
    path = np.flatnonzero(on_path)
    path_offsets = np.searchsorted(path, edge_offsets)
    local_indices = path - np.repeat(edge_offsets[:-1], np.diff(path_offsets))
    return pa.ListArray.from_arrays(
        path_offsets.astype(np.int32), local_indices.astype(np.int32)
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
