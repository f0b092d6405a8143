"""Top level of the cover trees: partitions queries and data vectors into cells around shared, well-separated centres.

Cell pairs are pruned like any other node pair, but before the shuffle, so their rows are never compared.
Centres are chosen from a sample. Radii and scores are computed over all rows, so sampling does not affect results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from flowwarden.llm.cover_tree import BOUND_TOLERANCE, BoundingBalls, score_upper_bounds


def as_matrices(*columns: pa.Array) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(row_lengths.max(initial=0) for row_lengths in lengths)
    matrices = [np.zeros((len(column), width)) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = column.flatten().to_numpy()
    return matrices


@dataclass(frozen=True)
class Canopy:
    """A sample of the data vectors and the cell `centres`. Each vector belongs to the cell of its nearest centre."""

    ids: np.ndarray
    vectors: pa.Array
    centres: pa.Array

    @classmethod
    def over(cls, sample: pa.Table, max_cells: int) -> "Canopy":
        """Select up to `max_cells` centres by farthest-first traversal of the sample, starting from the origin."""
        vectors = sample["vector"].combine_chunks()
        (points,) = as_matrices(vectors)
        centres = [[]]
        min_distances = np.linalg.norm(points, axis=1)
        while len(centres) < max_cells and min_distances.any():
            centres.append(points[min_distances.argmax()])
            min_distances = np.minimum(
                min_distances, np.linalg.norm(points - centres[-1], axis=1)
            )
        return cls(
            sample["vec_id"].to_numpy(),
            vectors,
            pa.array(centres, pa.list_(pa.float64())),
        )

    def place(self, batch: pa.RecordBatch, k: int | None) -> pa.RecordBatch:
        """Assign each row to a `cell` and add its `distance` to the centre, its norm (`length`) and its `floor`.

        `floor` is a lower bound on a query's k-th best score, computed from the sample. It is -inf without `k`.
        """
        points, sample, centres = as_matrices(
            batch["vector"], self.vectors, self.centres
        )
        cells = (2 * points @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)
        norms = np.linalg.norm(points, axis=1)
        lower_bounds = np.full(len(batch), -np.inf)
        if k and k <= len(sample):
            scores = np.where(
                batch["vec_id"].to_numpy()[:, None] == self.ids,
                -np.inf,
                points @ sample.T,
            )
            lower_bounds = (
                np.partition(scores, -k)[:, -k]
                - BOUND_TOLERANCE * norms * np.linalg.norm(sample, axis=1).max()
            )
        distances = np.linalg.norm(points - centres[cells], axis=1)
        new_columns = {
            "cell": cells,
            "distance": distances,
            "length": norms,
            "floor": lower_bounds,
        }
        return pa.record_batch(
            {"vec_id": batch["vec_id"], "vector": batch["vector"], **new_columns}
        )

    def in_reach(self, query_cells: pa.Table, data_cells: pa.Table) -> np.ndarray:
        """Return a mask of the (query cell, data cell) pairs whose score upper bound meets the query cell's `floor`.

        Both tables have one row per non-empty `cell`, with its `radius`, maximum norm (`longest`) and minimum `floor`.
        """
        (centres,) = as_matrices(self.centres)
        query_balls, data_balls = (
            BoundingBalls(
                centres[cells["cell"].to_numpy()],
                cells["radius"].to_numpy(),
                cells["longest"].to_numpy(),
            )
            for cells in (query_cells, data_cells)
        )
        upper_bounds = np.array(
            [score_upper_bounds(*ball, data_balls) for ball in zip(*query_balls)]
        )
        tolerance = (
            BOUND_TOLERANCE
            * max(query_balls.longest.max(), data_balls.longest.max()) ** 2
        )
        return upper_bounds + tolerance >= query_cells["floor"].to_numpy()[:, None]
