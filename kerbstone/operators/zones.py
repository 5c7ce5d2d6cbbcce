"""Merge adjacent grid cells into zones (connected components of any size).

Components are first computed within square tiles, whose size bounds the work per task. These
local components, or patches, are then merged across tile boundaries as nodes of a graph.
"""

import itertools

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kerbstone.operators.graphs import connected_components, rename_nodes
from kerbstone.operators.joins import lookup_join
from kerbstone.runtime import truncate_lineage

TILE_CELLS = 256
CELL = ("cell_lat", "cell_long")
NEIGHBOUR_OFFSETS = [
    offset for offset in itertools.product((-1, 0, 1), repeat=2) if offset != (0, 0)
]


def _with_tile_components(cells: DataFrame, tile_size: int) -> DataFrame:
    """Add a ``patch`` column: the minimum cell of each cell's connected component in its tile."""

    def flood_fill_tile(tile: pd.DataFrame) -> pd.DataFrame:
        coordinates = list(zip(tile["cell_lat"].tolist(), tile["cell_long"].tolist()))
        unvisited = set(coordinates)
        component_by_cell = {}
        for seed in sorted(coordinates):
            stack = [seed]
            while stack:
                lat, long = cell = stack.pop()
                if cell in unvisited:
                    unvisited.remove(cell)
                    component_by_cell[cell] = seed
                    stack.extend(
                        (lat + d_lat, long + d_long)
                        for d_lat, d_long in NEIGHBOUR_OFFSETS
                    )
        patch_lat, patch_long = zip(*(component_by_cell[cell] for cell in coordinates))
        return tile.assign(patch_lat=patch_lat, patch_long=patch_long)

    tiles = cells.groupBy(*[expr(f"floor({axis} / {tile_size})") for axis in CELL])
    labelled_cells = tiles.applyInPandas(
        flood_fill_tile, f"{cells.schema.toDDL()}, patch_lat BIGINT, patch_long BIGINT"
    )
    return labelled_cells.selectExpr(
        *cells.columns,
        "struct(patch_lat AS cell_lat, patch_long AS cell_long) AS patch",
    )


def merge_touching_cells(cells: DataFrame, tile_size: int = TILE_CELLS) -> DataFrame:
    """Merge distinct ``cells`` that share an edge or corner, returning one row per zone.

    Each zone is identified by its minimum (``cell_lat``, ``cell_long``) pair and includes its cell
    count (``n_cells``) and total ``n_accidents``.
    """
    labelled_cells = truncate_lineage(_with_tile_components(cells, tile_size))
    border_cells = labelled_cells.where(
        " OR ".join(f"pmod({axis} + 1, {tile_size}) <= 1" for axis in CELL)
    )
    neighbour_exprs = ", ".join(
        f"cell_lat + {d_lat}, cell_long + {d_long}"
        for d_lat, d_long in NEIGHBOUR_OFFSETS
    )
    neighbours = border_cells.selectExpr(
        f"stack({len(NEIGHBOUR_OFFSETS)}, {neighbour_exprs}) AS (cell_lat, cell_long)",
        "patch AS a",
    )
    edges = lookup_join(
        neighbours, border_cells.selectExpr(*CELL, "patch AS b"), CELL
    ).select("a", "b")

    patch_stats = labelled_cells.groupBy("patch").agg(
        expr("count(*) AS n_cells"), expr("sum(n_accidents) AS n_accidents")
    )
    initial_assignments = patch_stats.withColumn("zone", col("patch"))
    zone_assignments = rename_nodes(
        initial_assignments, "zone", connected_components(edges)
    )
    zones = zone_assignments.groupBy("zone").agg(
        expr("min(patch) AS corner"),
        expr("sum(n_cells) AS n_cells"),
        expr("sum(n_accidents) AS n_accidents"),
    )
    return zones.select("corner.*", "n_cells", "n_accidents")
