"""Connected components of graphs of any size and diameter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from kerbstone.operators.joins import lookup_join
from kerbstone.runtime import truncate_lineage, coalesce_by_row_count


def connected_components(edges: DataFrame, max_edges: int | None = None) -> DataFrame:
    """Assign a ``component`` to each ``node``. ``edges`` (a, b) must include both directions.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration relabels
    every node with the lowest-hashing node among itself and its neighbours. On average the graph,
    and hence each checkpoint, shrinks by a constant factor per iteration, regardless of diameter.
    ``max_edges``, if known, determines the partition count of the first checkpoint.
    """
    label_history = []
    edges = edges.filter("a != b").distinct()
    edges = truncate_lineage(
        edges if max_edges is None else coalesce_by_row_count(edges, max_edges)
    )
    while n_edges := edges.count():
        priority_template = "struct(xxhash64('step {0}', {1}) AS draw, {1} AS node)"
        src_priority, dst_priority = (
            priority_template.format(len(label_history), endpoint) for endpoint in "ab"
        )
        representative = expr(
            f"min(least({src_priority}, {dst_priority})).node AS component"
        )
        labels = truncate_lineage(
            coalesce_by_row_count(
                edges.groupBy(expr("a AS node")).agg(representative), n_edges
            )
        )
        label_history.append((labels, n_edges))
        contracted_edges = rename_nodes(rename_nodes(edges, "a", labels), "b", labels)
        edges = truncate_lineage(
            coalesce_by_row_count(contracted_edges.filter("a != b").distinct(), n_edges)
        )

    # Compose the label mappings in reverse so that a whole component never shares one join key.
    components = (
        label_history.pop()[0] if label_history else edges.toDF("node", "component")
    )
    for labels, n_edges in reversed(label_history):
        composed_labels = rename_nodes(labels, "component", components)
        components = truncate_lineage(coalesce_by_row_count(composed_labels, n_edges))
    return components


def rename_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component in ``labels``, if it has one."""
    joined_df = lookup_join(df, labels.toDF(column, "_name"), [column], "left")
    return joined_df.withColumn(column, coalesce("_name", column)).drop("_name")
