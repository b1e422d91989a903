"""Per-partition k-means computations on blocks of sparse document vectors and dense centroids.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

BLOCKS = "block binary"
SUMS = "k int, start bigint, cells binary, totals binary"
DISTANCES = "k int, doc_id bigint, cluster_id int, sq_dist double"
FARTHEST = "sq_dist double, draw bigint, indices array<int>, values array<double>"

DOCUMENTS_PER_BLOCK = 1_024
# Partial sums are emitted in chunks of this many cells, so that merging them is spread across many tasks.
CELLS_PER_PIECE = 1 << 16

# The centroid of each non-empty cluster, in ascending cluster ID order.
Centres = dict[int, np.ndarray]
Batches = Iterable[pa.RecordBatch]


def pack(vectors: Batches) -> Iterator[pa.RecordBatch]:
    """Serialize ``doc_id, draw, indices, values`` rows into Arrow IPC blocks, so later passes only copy bytes."""
    for batch in vectors:
        for start in range(0, batch.num_rows, DOCUMENTS_PER_BLOCK):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch.slice(start, DOCUMENTS_PER_BLOCK))
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def unpack(blocks: Batches) -> Iterator[pa.RecordBatch]:
    """Deserialize the blocks written by :func:`pack` into record batches."""
    for batch in blocks:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_py())


def cluster_sums(
    vectors: Batches, centres: Mapping[int, Centres | None], width: int
) -> Iterator[pa.RecordBatch]:
    """Assign a partition's documents to clusters and sum their vectors per cluster, for each ``k`` in ``centres``.

    Yields the non-zero cells of a flattened ``k`` by ``width + 1`` matrix, whose last column holds
    the document counts.
    """
    calculators = {
        k: _DistanceCalculator(k, centroids) for k, centroids in centres.items()
    }
    sums = {k: np.zeros(k * (width + 1)) for k in centres}
    for block in map(_Block, vectors):
        for k, totals in sums.items():
            row_offsets = calculators[k].nearest(block) * (width + 1)
            np.add.at(
                totals,
                np.repeat(row_offsets, block.lengths) + block.indices,
                block.values,
            )
            np.add.at(totals, row_offsets + width, 1.0)
    for k, totals in sums.items():
        for start in range(0, len(totals), CELLS_PER_PIECE):
            yield _partial_sum_batch(k, start, totals[start : start + CELLS_PER_PIECE])


def merge_partial_sums(pieces: Batches) -> dict[tuple[int, int], np.ndarray]:
    """Merge the partial sums from :func:`cluster_sums` by ``k`` and ``start``."""
    sums = {}
    for batch in pieces:
        for row in batch.to_pylist():
            key = row["k"], row["start"]
            if key not in sums:
                sums[key] = np.zeros(CELLS_PER_PIECE)
            sums[key][np.frombuffer(row["cells"], np.uint16)] += np.frombuffer(
                row["totals"]
            )
    return sums


def merge_pieces(pieces: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the result of :func:`merge_partial_sums` as record batches."""
    for (k, start), totals in merge_partial_sums(pieces).items():
        yield _partial_sum_batch(k, start, totals)


def cluster_distances(
    vectors: Batches,
    assignment_centres: Mapping[int, Centres | None],
    target_centres: Mapping[int, Centres],
) -> Iterator[pa.RecordBatch]:
    """Assign clusters using ``assignment_centres``, then compute squared distances to the matching ``target_centres``."""
    calculators = {
        k: (
            _DistanceCalculator(k, assignment_centres[k]),
            _DistanceCalculator(k, centroids),
        )
        for k, centroids in target_centres.items()
    }
    for block in map(_Block, vectors):
        for k, (assignment_calc, target_calc) in calculators.items():
            cluster_ids = assignment_calc.nearest(block)
            distances = target_calc.distances(block)[
                np.searchsorted(target_calc.ids, cluster_ids),
                np.arange(len(cluster_ids)),
            ]
            columns = [
                np.full(len(cluster_ids), k, np.int32),
                block.doc_ids,
                cluster_ids.astype(np.int32),
                distances,
            ]
            yield pa.record_batch(columns, ["k", "doc_id", "cluster_id", "sq_dist"])


def farthest_document(
    vectors: Batches, k: int, centres: Centres
) -> Iterator[pa.RecordBatch]:
    """Yield ``sq_dist, draw, indices, values`` for the document in each block farthest from its nearest centroid."""
    calculator = _DistanceCalculator(k, centres)
    for batch in vectors:
        block = _Block(batch)
        distances = calculator.distances(block).min(axis=0).round(6)
        farthest_idx = np.lexsort((block.draws, distances))[-1:]
        yield batch.take(farthest_idx).drop_columns("doc_id").add_column(
            0, "sq_dist", pa.array(distances[farthest_idx])
        )


def _partial_sum_batch(k: int, start: int, totals: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(totals)
    columns = [
        pa.array([k], pa.int32()),
        [start],
        [indices.astype(np.uint16).tobytes()],
        [totals[indices].tobytes()],
    ]
    return pa.record_batch(columns, ["k", "start", "cells", "totals"])


class _Block:
    """A batch of ``doc_id, draw, indices, values`` rows as flat arrays."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.doc_ids = batch["doc_id"].to_numpy()
        self.draws = batch["draw"].to_numpy()
        self.indices = batch["indices"].flatten().to_numpy().astype(np.intp)
        self.values = batch["values"].flatten().to_numpy()
        self.lengths = batch["indices"].value_lengths().to_numpy()
        self._filled = self.lengths > 0
        self._starts = (np.cumsum(self.lengths) - self.lengths)[self._filled]
        self.sq_lengths = self.dots(self.values)

    def dots(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each document's values with the corresponding ``weights``."""
        sums = np.zeros(len(self.doc_ids))
        sums[self._filled] = np.add.reduceat(self.values * weights, self._starts)
        return sums


class _DistanceCalculator:
    """Computes distances from documents to the centroids of one clustering."""

    def __init__(self, k: int, centres: Centres | None) -> None:
        self._k = k
        self.ids = np.array(list(centres or []), np.int64)
        self._means = [
            (centroid, np.sum(centroid**2)) for centroid in (centres or {}).values()
        ]

    def distances(self, block: _Block) -> np.ndarray:
        """Return squared Euclidean distances, with one row per centroid and one column per document."""
        return np.stack(
            [
                block.sq_lengths - 2 * block.dots(centroid[block.indices]) + sq_norm
                for centroid, sq_norm in self._means
            ]
        )

    def nearest(self, block: _Block) -> np.ndarray:
        """Return each document's nearest cluster ID, comparing distances at nine decimal places.

        Falls back to ``draw % k`` when there are no centroids.
        """
        if not self._means:
            return block.draws % self._k
        return self.ids[self.distances(block).round(9).argmin(axis=0)]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
