"""Read the nodes of fitted Spark ML trees from the saved model's Parquet data."""

from __future__ import annotations

import itertools
from typing import NamedTuple

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, Row, SparkSession

from kerbstone.runtime import create_scratch_dir

# The subset of Spark ML's saved node schema used by this module.
NODE_SCHEMA = """
    id INT, impurityStats ARRAY<DOUBLE>, leftChild INT, rightChild INT,
    split STRUCT<featureIndex INT, leftCategoriesOrThreshold ARRAY<DOUBLE>>
"""


class Node(NamedTuple):
    """A decision tree node. A row goes ``left`` if its ``feature`` is at most ``threshold``.

    In a classifier, ``statistics`` holds the weighted class counts of the node's training rows.
    """

    feature: int
    threshold: float
    left: int
    right: int
    statistics: list[float]

    @property
    def is_leaf(self) -> bool:
        return self.left < 0


def read_tree(spark: SparkSession, tree: MLWritable) -> list[Node]:
    """Return a decision tree's nodes in pre-order. Assumes numeric features."""
    return [
        _parse_node(row)
        for row in sorted(_read_saved_nodes(spark, tree, NODE_SCHEMA).collect())
    ]


def read_trees(spark: SparkSession, forest: MLWritable) -> list[list[Node]]:
    """Like ``read_tree``, for each tree of a random forest."""
    rows = _read_saved_nodes(
        spark, forest, f"treeID INT, nodeData STRUCT<{NODE_SCHEMA}>"
    ).collect()
    rows_by_tree = itertools.groupby(sorted(rows), key=lambda row: row.treeID)
    return [
        [_parse_node(row.nodeData) for row in tree_rows]
        for _, tree_rows in rows_by_tree
    ]


def _read_saved_nodes(spark: SparkSession, model: MLWritable, schema: str) -> DataFrame:
    path = f"{create_scratch_dir(spark, 'trees')}/model"
    model.write().save(path)
    return spark.read.schema(schema).parquet(f"{path}/data")


def _parse_node(row: Row) -> Node:
    feature, thresholds = row["split"]
    threshold = thresholds[0] if thresholds else 0.0
    return Node(feature, threshold, row.leftChild, row.rightChild, row.impurityStats)
