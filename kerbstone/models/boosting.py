"""Multiclass gradient boosting, built from Spark ML trees and DataFrame aggregations.

Spark's ``GBTClassifier`` only supports binary labels and cannot resume training. Following
Friedman's "Greedy function approximation" (2001), each boosting round adds one tree per class:

1. Spark ML fits a regression tree to the class's weighted softmax residuals, using a per-tree
   sample of rows and columns. Classes are fitted concurrently, as memory allows.
2. A single pass assigns each row to a leaf in every new tree, and one ``groupBy`` sums the
   gradient and Hessian of the log loss per leaf to compute its Newton step.

Cumulative scores are stored with the rows, so the cost per round is constant. Training is
deterministic: partitioning, row order and sampling depend only on the row keys, and values are
quantized before aggregation so that summation order does not affect the result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    posexplode,
    unwrap_udt,
    when,
    xxhash64,
)

from kerbstone.functions.draws import uniform_draw
from kerbstone.models.examples import validate_examples
from kerbstone.models.forest import (
    LEAF,
    Tree,
    class_scores,
    leaf_nodes,
    trees_from_table,
    trees_to_table,
)
from kerbstone.models.nodes import Node, read_tree
from kerbstone.runtime import (
    cached,
    truncate_lineage,
    max_jobs_in_memory,
    run_concurrently,
)
from kerbstone.sources.store import TableStore

log = logging.getLogger(__name__)

# Leaf sums are quantized to 1/LEAF_GRID. Split search also sums squares, so its grid is coarser.
LEAF_GRID = 4096
SEARCH_GRID = 512

# Between checkpoints, each boosting round reads the cached output of the previous round.
ROUNDS_PER_CHECKPOINT = 6

# Each partition builds histograms per tree level, so scale partition size along with the count.
MIN_PARTITION_ROWS = 12_500
MAX_PARTITION_ROWS = 500_000

# Approximate size of Spark ML's cache for each tree being fitted, which it scans once per level.
TREE_BYTES_PER_ROW = 200

# Serialized blocks compress well because vectors of small integers are mostly zero bytes.
STATE_STORAGE = StorageLevel.MEMORY_AND_DISK

# A tree's examples are only needed until they are binned, and must not evict the binned rows.
EXAMPLE_STORAGE = StorageLevel.DISK_ONLY

MATRIX_COLUMNS = ("row_id", "target", "weight", "codes")


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters, defaulting to the severity model's production values.

    ``row_sample`` and ``column_sample`` are the fractions of rows and features sampled per tree.
    """

    rounds: int = 400
    depth: int = 8
    rate: float = 0.05
    row_sample: float = 0.8
    column_sample: float = 0.8
    seed: int = 42
    bins: int = 256
    min_leaf_rows: int = 5
    leaf_penalty: float = 1.0

    def __post_init__(self):
        for name, value in asdict(self).items():
            if name != "seed" and value <= 0:
                raise ValueError(f"{name} must be above 0")
        if max(self.row_sample, self.column_sample) > 1:
            raise ValueError("a sample cannot be larger than 1")


@dataclass(frozen=True)
class TrainingMatrix:
    """Checkpointed training data with deterministic partitioning and row order.

    ``digest`` fingerprints the data. Row ``first_row_id`` is always sampled, so no sample is empty.
    """

    rows: DataFrame
    n_rows: int
    n_features: int
    n_classes: int
    digest: str
    first_row_id: int

    @classmethod
    def lay_out(
        cls,
        rows: DataFrame,
        n_rows: int,
        n_features: int,
        n_classes: int,
        partitions: int | None = None,
    ) -> TrainingMatrix:
        """Repartition, sort and checkpoint the training data.

        ``rows`` must have ``row_id``, a zero-based ``target``, ``weight`` and a ``codes`` array.
        """
        partitions = partitions or math.ceil(
            max(math.sqrt(n_rows / MIN_PARTITION_ROWS), n_rows / MAX_PARTITION_ROWS)
        )
        partitioned = rows.select(*MATRIX_COLUMNS).repartition(partitions, "row_id")
        sorted_df = partitioned.sortWithinPartitions("row_id").withColumn(
            "hash", xxhash64("*")
        )
        checkpointed = truncate_lineage(
            sorted_df.withColumn("codes", array_to_vector("codes"))
        )
        digest, first_row_id = checkpointed.selectExpr(
            "bit_xor(hash)", "min(row_id)"
        ).first()
        origin = f"{digest}/{partitions}"
        return cls(
            checkpointed.drop("hash"),
            n_rows,
            n_features,
            n_classes,
            origin,
            first_row_id,
        )

    @property
    def scores(self) -> list[str]:
        """Names of the cumulative score columns, one per class."""
        return [f"score_{k}" for k in range(self.n_classes)]

    def chance(self, target: int) -> str:
        """Return SQL for a class's softmax probability. Overflow in ``exp`` correctly yields 0."""
        return f"(1 / ({' + '.join(f'exp({s} - {self.scores[target]})' for s in self.scores)}))"


def train_boosted_trees(
    matrix: TrainingMatrix,
    settings: BoostingSettings,
    progress: TableStore | None = None,
) -> list[Tree]:
    """Train for ``settings.rounds`` rounds and return the trees, ordered by round and then class.

    If a ``progress`` store is given, the trees are saved after each round. A later run with the
    same data and settings resumes from them, whether to recover from an interruption or to add
    rounds, and produces exactly the same result as an uninterrupted run.
    """
    trees: list[Tree] = []
    origin = str({**asdict(settings), "rounds": None, "rows": matrix.digest})
    if progress and progress.origin_of("trees") == origin:
        trees = trees_from_table(progress.read("trees"))[
            : settings.rounds * matrix.n_classes
        ]
        log.info("resuming from %d saved trees", len(trees))
    with closing(_iter_boosting_rounds(matrix, settings, tuple(trees))) as rounds:
        for new_trees in rounds:
            if progress:
                _save_round(progress, new_trees, len(trees), origin)
            trees.extend(new_trees)
            log.info(
                "%d of %d trees grown", len(trees), settings.rounds * matrix.n_classes
            )
    return trees


def _save_round(
    progress: TableStore, new_trees: Sequence[Tree], n_saved: int, origin: str
) -> None:
    draft = progress.draft()
    if not n_saved:
        draft.drop("trees")
    draft.append("trees", trees_to_table(progress.spark, new_trees, n_saved), origin)
    draft.publish()


def _iter_boosting_rounds(
    matrix: TrainingMatrix, settings: BoostingSettings, initial_trees: Sequence[Tree]
) -> Iterator[list[Tree]]:
    """Yield the trees of each remaining boosting round, continuing from ``initial_trees``."""
    state = _with_scores(matrix, initial_trees)
    cached_dfs = []
    try:
        for round_no in range(
            len(initial_trees) // matrix.n_classes + 1, settings.rounds + 1
        ):
            search = partial(_search_splits, state, matrix, settings, round_no)
            max_jobs = max_jobs_in_memory(
                state.sparkSession, matrix.n_rows * TREE_BYTES_PER_ROW
            )
            trees = run_concurrently(
                state.sparkSession, search, range(matrix.n_classes), max_jobs
            )
            routed = _with_leaves(state, matrix, trees)
            is_checkpoint = round_no % ROUNDS_PER_CHECKPOINT == 0
            routed = (
                truncate_lineage(routed)
                if is_checkpoint
                else routed.persist(STATE_STORAGE)
            )
            cached_dfs.append(routed)
            sums = _sum_leaves(routed, matrix, settings, round_no)
            new_trees = [
                _compute_node_values(tree, sums[tree.target], settings)
                for tree in trees
            ]
            state = _update_scores(routed, matrix, new_trees).select(*state.columns)
            if len(cached_dfs) > 1:
                cached_dfs.pop(0).unpersist()
            yield new_trees
    finally:
        for df in reversed(cached_dfs):
            df.unpersist()


def _with_features(rows: DataFrame, features: Sequence[int]) -> DataFrame:
    """Add the sampled feature vector. Unlike a projection, slicing reuses codegen across trees."""
    return VectorSlicer(
        inputCol="codes", outputCol="features", indices=features
    ).transform(rows)


def _with_scores(matrix: TrainingMatrix, trees: Sequence[Tree]) -> DataFrame:
    """Return the training rows with one score column per class, computed from ``trees``."""
    if not trees:
        return matrix.rows.selectExpr(
            "*", *[f"0D AS {score}" for score in matrix.scores]
        )
    score_array = class_scores(trees, vector_to_array("codes"), matrix.n_features)
    scores = [f"so_far[{k}] AS {score}" for k, score in enumerate(matrix.scores)]
    scored = matrix.rows.withColumn("so_far", score_array).selectExpr(
        *matrix.rows.columns, *scores
    )
    return truncate_lineage(scored)


def _is_sampled(
    matrix: TrainingMatrix, settings: BoostingSettings, round_no: int, target: int
) -> Column:
    draw = uniform_draw(["row_id"], settings.seed, f"tree {round_no}.{target}")
    return (draw < settings.row_sample) | expr(f"row_id = {matrix.first_row_id}L")


def _search_splits(
    state: DataFrame,
    matrix: TrainingMatrix,
    settings: BoostingSettings,
    round_no: int,
    target: int,
) -> Tree:
    """Fit a regression tree to one class's current residuals and return its split structure."""
    rng = np.random.default_rng([settings.seed % 2**32, round_no, target])
    n_sampled = max(round(settings.column_sample * matrix.n_features), 1)
    features = sorted(rng.choice(matrix.n_features, n_sampled, replace=False).tolist())
    residual = f"int(target = {target}) - {matrix.chance(target)}"
    sampled_df = state.filter(_is_sampled(matrix, settings, round_no, target))
    train_df = _with_features(sampled_df, features).select(
        "features",
        expr(f"rint({SEARCH_GRID} * ({residual})) / {SEARCH_GRID} AS label"),
        expr(f"ceil({SEARCH_GRID} * weight) / {SEARCH_GRID} AS weight"),
    )
    regressor = DecisionTreeRegressor(
        weightCol="weight",
        maxDepth=settings.depth,
        maxBins=settings.bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=int(rng.integers(2**31)),
    )
    with cached(validate_examples(train_df), EXAMPLE_STORAGE):
        model = regressor.fit(train_df)
    return _build_tree_structure(target, features, read_tree(state.sparkSession, model))


def _build_tree_structure(
    target: int, features: Sequence[int], nodes: Sequence[Node]
) -> Tree:
    """Build a ``Tree`` with zero scores and gains from nodes fitted on the sampled ``features``."""
    splits = [
        (
            (LEAF, 0.0, node_id, node_id)
            if node.is_leaf
            else (features[node.feature], node.threshold, node.left, node.right)
        )
        for node_id, node in enumerate(nodes)
    ]
    zeros = np.zeros(len(nodes))
    return Tree(target, *map(np.array, zip(*splits)), score=zeros, gain=zeros)


def _with_leaves(
    state: DataFrame, matrix: TrainingMatrix, trees: Sequence[Tree]
) -> DataFrame:
    """Add leaf indices as ``leaves``, avoiding Spark ML's per-tree copy of the feature vector."""
    # The vectors are dense, so their values field contains every feature.
    codes = unwrap_udt("codes")["values"]
    return state.withColumn("leaves", leaf_nodes(trees, codes, matrix.n_features))


def _sum_leaves(
    routed: DataFrame, matrix: TrainingMatrix, settings: BoostingSettings, round_no: int
) -> list[dict[int, list[float]]]:
    """Sum the weight, residual and Hessian of each tree's sampled rows by class and leaf."""

    def build_terms(k: int) -> Column:
        p = matrix.chance(k)
        terms = expr(
            f"struct(leaves[{k}] AS leaf, int(target = {k}) - {p} AS residual,"
            f" 2 * {p} * (1 - {p}) AS curvature)"
        )
        return when(_is_sampled(matrix, settings, round_no, k), terms)

    classes = range(matrix.n_classes)
    exploded = routed.select(
        "weight", posexplode(array(*map(build_terms, classes))).alias("k", "own")
    )
    sums_sql = ", ".join(
        f"sum(rint({LEAF_GRID} * weight * {term})) / {LEAF_GRID}"
        for term in ("1", "own.residual", "own.curvature")
    )
    by_leaf = exploded.filter("own IS NOT NULL").groupBy("k", "own.leaf")
    sums = [{} for _ in classes]
    for k, leaf, values in by_leaf.agg(expr(f"array({sums_sql})")).collect():
        sums[k][leaf] = values
    return sums


def _compute_node_values(
    tree: Tree, leaf_sums: dict[int, list[float]], settings: BoostingSettings
) -> Tree:
    """Compute each leaf's Newton step, and each internal node's gain and weighted mean score."""
    feature = tree.feature
    left = tree.left
    right = tree.right
    sums = np.zeros((len(feature), 3))
    sums[list(leaf_sums)] = list(leaf_sums.values())
    weight, residual, hessian = sums.T
    score = settings.rate * residual / (hessian + settings.leaf_penalty)
    for node in np.flatnonzero(feature != LEAF)[::-1]:
        children = [left[node], right[node]]
        sums[node] = sums[children].sum(axis=0)
        score[node] = weight[children] @ score[children] / (weight[node] or 1)

    quality = residual**2 / (hessian + settings.leaf_penalty)
    gain = np.where(
        feature == LEAF, 0, np.maximum(quality[left] + quality[right] - quality, 0)
    )
    return tree._replace(score=score, gain=gain)


def _update_scores(
    routed: DataFrame, matrix: TrainingMatrix, trees: Sequence[Tree]
) -> DataFrame:
    """Increment each class's score by the row's leaf value in that class's tree."""

    def leaf_value(tree: Tree) -> Column:
        return lit(tree.score)[col("leaves")[tree.target]]

    return routed.withColumns(
        {
            score: col(score) + leaf_value(tree)
            for score, tree in zip(matrix.scores, trees)
        }
    )
