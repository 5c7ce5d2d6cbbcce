"""Array representation of fitted trees, evaluated on Arrow batches inside Spark tasks.

Chaining hundreds of Spark ML ``transform`` calls would produce a huge query plan, so a single
vectorised UDF applies all trees. Model size depends only on the settings, not on the data.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

LEAF = -1
TREES_PER_TASK = 40


class Tree(NamedTuple):
    """One boosting round's tree for class ``target``, as arrays indexed by node, root first.

    A row goes ``left`` if its encoded ``feature`` value is at most ``threshold``. A leaf has
    feature ``LEAF`` and is its own child. ``score`` is the leaf value or, for an internal node, the
    weighted mean of its leaf values. ``gain`` is the loss reduction from the split.
    """

    target: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    score: np.ndarray
    gain: np.ndarray


def code_matrix(codes: pa.Array, n_features: int) -> np.ndarray:
    return codes.flatten().to_numpy().reshape(-1, n_features)


def traverse_tree(tree: Tree, codes: np.ndarray) -> list[np.ndarray]:
    """Return every row's node index at each depth. The last entry holds the leaf indices."""
    flat_codes = codes.ravel()
    row_offsets = np.arange(len(codes)) * codes.shape[1]
    children = np.column_stack([tree.left, tree.right]).ravel()
    path = [np.zeros(len(codes), dtype=np.int64)]
    while (features := tree.feature[path[-1]]).max(initial=LEAF) != LEAF:
        goes_right = flat_codes[row_offsets + features] > tree.threshold[path[-1]]
        path.append(children[2 * path[-1] + goes_right])
    return path


def round_scores(trees: Sequence[Tree], codes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each boosting round's contribution to the class scores of every row."""
    n_classes = trees[-1].target + 1
    for start in range(0, len(trees), n_classes):
        round_trees = trees[start : start + n_classes]
        yield np.column_stack(
            [tree.score[traverse_tree(tree, codes)[-1]] for tree in round_trees]
        )


def leaf_nodes(trees: Sequence[Tree], codes: Column, n_features: int) -> Column:
    """Return an array column with the row's leaf index in each tree."""

    @arrow_udf("array<int>")
    def find_leaves(batch: pa.Array) -> pa.Array:
        matrix = code_matrix(batch, n_features)
        leaves = np.column_stack([traverse_tree(tree, matrix)[-1] for tree in trees])
        return _to_list_array(leaves.astype(np.int32))

    return find_leaves(codes)


def class_scores(trees: Sequence[Tree], codes: Column, n_features: int) -> Column:
    """Return an array column of raw class scores. Apply softmax to get class probabilities."""

    @arrow_udf("array<double>")
    def sum_tree_scores(batch: pa.Array) -> pa.Array:
        return _to_list_array(sum(round_scores(trees, code_matrix(batch, n_features))))

    return sum_tree_scores(codes)


def feature_contributions(
    trees: Sequence[Tree], codes: Column, n_features: int
) -> Column:
    """Return an array column of per-feature contributions to the predicted class's margin.

    The margin is the top class score minus the mean class score. Along a row's decision path, each
    change in expected score is attributed to the split feature. The contributions sum to the row's
    margin minus the baseline for an average row.
    """

    @arrow_udf("array<double>")
    def compute_contributions(batch: pa.Array) -> pa.Array:
        matrix = code_matrix(batch, n_features)
        scores = sum(round_scores(trees, matrix))
        predicted = scores.argmax(axis=1)
        rows = np.arange(len(matrix))
        contribs = np.zeros(matrix.shape)
        for tree in trees:
            coef = (predicted == tree.target) - 1 / scores.shape[1]
            path = traverse_tree(tree, matrix)
            for node, child in zip(path, path[1:]):
                contribs[rows, tree.feature[node]] += coef * (
                    tree.score[child] - tree.score[node]
                )
        return _to_list_array(contribs)

    return compute_contributions(codes)


def staged_losses(trees: Sequence[Tree], df: DataFrame, n_features: int) -> DataFrame:
    """Compute partial sums of weighted log ``loss`` and ``weight`` for each ``round_no``.

    ``df`` must have ``codes``, ``target`` and ``weight``. Each batch is aggregated map-side.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            target = batch["target"].to_numpy()
            weight = batch["weight"].to_numpy()
            scores, losses = 0.0, []
            for delta in round_scores(trees, code_matrix(batch["codes"], n_features)):
                scores = scores + delta
                target_score = scores[np.arange(len(target)), target]
                losses.append(
                    (
                        weight * (np.logaddexp.reduce(scores, axis=1) - target_score)
                    ).sum()
                )
            yield pa.record_batch(
                {
                    "round_no": np.arange(1, len(losses) + 1, dtype=np.int32),
                    "loss": np.array(losses),
                    "weight": np.full(len(losses), weight.sum()),
                }
            )

    return df.mapInArrow(sum_batches, "round_no INT, loss DOUBLE, weight DOUBLE")


def trees_to_table(
    spark: SparkSession, trees: Sequence[Tree], offset: int = 0
) -> DataFrame:
    """Serialize each tree to a row of ``tree_no`` (from ``offset``), ``target`` and node arrays."""
    columns = {
        name: [np.array(getattr(t, name)).tolist() for t in trees]
        for name in Tree._fields
    }
    tree_numbers = range(offset, offset + len(trees))
    df = spark.createDataFrame(pa.table({"tree_no": tree_numbers, **columns}))
    return df.coalesce(math.ceil(len(trees) / TREES_PER_TASK))


def trees_from_table(df: DataFrame) -> list[Tree]:
    records = sorted(df.toArrow().to_pylist(), key=lambda record: record["tree_no"])
    return [
        Tree(r["target"], *(np.array(r[name]) for name in Tree._fields[1:]))
        for r in records
    ]


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
