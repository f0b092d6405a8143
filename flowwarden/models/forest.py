"""Isolation forest (Liu, Ting and Zhou, 2008): flows isolated by few random splits are anomalous."""

from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowwarden.features import FEATURE_COUNT
from flowwarden.operators.ordering import number_rows
from flowwarden.operators.splits import draw
from flowwarden.session import arrow_schema
from flowwarden.sources.schemas import FOREST_NODE_SCHEMA


def average_path_length(num_samples: int) -> float:
    """Return the expected number of further splits needed to isolate one of `num_samples` samples."""
    if num_samples <= 2:
        return float(num_samples == 2)
    return (
        2 * (log(num_samples - 1) + np.euler_gamma)
        - 2 * (num_samples - 1) / num_samples
    )


@dataclass(frozen=True)
class Forest:
    """A forest stored as flat arrays, roots first. A right child is at `left + 1`, and a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    path_length: np.ndarray
    trees: int
    depth: int
    expected_length: float

    @classmethod
    def from_nodes(cls, nodes: list[dict]) -> "Forest":
        """Build a forest from node records, in breadth-first order."""
        nodes_by_id = {(node["tree"], node["node"]): node for node in nodes}
        roots = [node for node in nodes if node["node"] == 0]
        queue = [(root, ()) for root in roots]
        flat_nodes = []
        for index, (node, ancestors) in enumerate(queue):
            if node["node"] in ancestors:
                raise ValueError(f"tree {node['tree']} of the forest has a cycle")
            if node["feature"] is None:
                flat_nodes.append(
                    (
                        0,
                        np.inf,
                        index,
                        len(ancestors) + average_path_length(node["samples"] or 0),
                    )
                )
            else:
                flat_nodes.append(
                    (node["feature"] - 1, node["threshold"], len(queue), 0.0)
                )
                children = (
                    nodes_by_id[node["tree"], node[side]]
                    for side in ("left_node", "right_node")
                )
                queue += [(child, (*ancestors, node["node"])) for child in children]
        expected_length = sum(
            average_path_length(root["samples"] or 0) for root in roots
        )
        return cls(
            *map(np.array, zip(*flat_nodes)),
            len(roots),
            len(queue[-1][1]),
            expected_length,
        )

    def score(self, inputs: np.ndarray) -> np.ndarray:
        """Score each scaled row from -0.5 (most anomalous) to 0.5. Traversal is vectorised over rows and trees."""
        row_offsets = np.arange(len(inputs))[:, None] * FEATURE_COUNT
        nodes = np.tile(np.arange(self.trees), (len(inputs), 1))
        for _ in range(self.depth):
            goes_left = inputs.take(
                row_offsets + self.feature.take(nodes)
            ) <= self.threshold.take(nodes)
            nodes = self.left.take(nodes) + ~goes_left
        if not self.expected_length:
            return np.zeros(len(inputs))
        return 0.5 - 2 ** (
            -self.path_length.take(nodes).sum(axis=1) / self.expected_length
        )


def _grow_tree(
    tree_id: int, inputs: np.ndarray, rng: np.random.Generator
) -> list[dict]:
    max_depth = ceil(log2(len(inputs)))
    queue, nodes = [(inputs, 0)], []
    for index, (rows, depth) in enumerate(queue):
        node = {"tree": tree_id, "node": index, "samples": len(rows)}
        mins, maxs = rows.min(axis=0), rows.max(axis=0)
        if depth < max_depth and (mins < maxs).any():
            feature = int(rng.choice(np.flatnonzero(mins < maxs)))
            threshold = min(
                rng.uniform(mins[feature], maxs[feature]),
                np.nextafter(maxs[feature], -np.inf),
            )
            node |= {
                "feature": feature + 1,
                "threshold": threshold,
                "left_node": len(queue),
                "right_node": len(queue) + 1,
            }
            queue += [
                (rows[rows[:, feature] <= threshold], depth + 1),
                (rows[rows[:, feature] > threshold], depth + 1),
            ]
        nodes.append(node)
    return nodes


def fit_forest(
    scaled_df: DataFrame, num_rows: int, num_trees: int, rows_per_tree: int, seed: int
) -> list[dict]:
    """Fit a forest on the executors from `num_rows` samples with scaled `features`, and return its nodes.

    A single scan samples a pool of roughly the total size that the trees need. Each tree then subsamples
    the pool, so every row has the same selection probability.
    """
    if num_trees < 1 or rows_per_tree < 2:
        raise ValueError("a forest needs a tree, and two rows per tree")
    sampling_key = draw(seed, "forest")
    in_pool = (
        sampling_key.cast("double") / 2.0**64 + 0.5
        <= (num_trees + 10) * rows_per_tree / num_rows
    )
    pool, pool_size = number_rows(
        scaled_df.where(in_pool).select("sample_id", "features"), [sampling_key]
    )

    rng = np.random.default_rng(seed)
    sample_idx = np.array(
        [
            rng.choice(pool_size, min(rows_per_tree, pool_size), replace=False)
            for _ in range(num_trees)
        ]
    )
    assignments = pa.table(
        {
            "tree": np.repeat(np.arange(num_trees), sample_idx.shape[1]),
            "row_no": sample_idx.ravel() + 1,
        }
    )
    node_schema = arrow_schema(FOREST_NODE_SCHEMA)

    def fit_tree(samples: pa.Table) -> pa.Table:
        tree_id = samples["tree"][0].as_py()
        inputs = np.stack(samples["features"].to_numpy())
        return pa.Table.from_pylist(
            _grow_tree(tree_id, inputs, np.random.default_rng([seed, tree_id])),
            node_schema,
        )

    sampled_df = (
        scaled_df.sparkSession.createDataFrame(assignments)
        .join(pool, "row_no")
        .select("tree", "features")
    )
    nodes = (
        sampled_df.groupBy("tree").applyInArrow(fit_tree, FOREST_NODE_SCHEMA).toArrow()
    )
    return nodes.sort_by([("tree", "ascending"), ("node", "ascending")]).to_pylist()
