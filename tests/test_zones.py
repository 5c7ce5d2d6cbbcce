import random

import pyarrow as pa
import pytest

from kerbstone.operators.zones import merge_touching_cells
from tests.support import multiset, collect_multiset


def brute_force_zones(cells: set[tuple[int, int]]):
    zones: list[set] = []
    for lat, long in cells:
        adjacent = [
            z
            for z in zones
            if any(abs(lat - y) <= 1 and abs(long - x) <= 1 for y, x in z)
        ]
        zones = [zone for zone in zones if zone not in adjacent] + [
            {(lat, long)}.union(*adjacent)
        ]
    return multiset(*[(*min(zone), len(zone), 3 * len(zone)) for zone in zones])


def generate_random_cells() -> set[tuple[int, int]]:
    rng = random.Random(3)
    return {(rng.randint(-15, 15), rng.randint(-15, 15)) for _ in range(420)}


@pytest.mark.parametrize(
    "cells, tile_cells",
    [
        pytest.param(generate_random_cells(), 4, id="scattered over many tiles"),
        pytest.param({(n, -n) for n in range(-300, 300)}, 8, id="one long diagonal"),
        pytest.param({(5, 5), (5, 7), (6, 8)}, 256, id="inside one tile"),
    ],
)
def test_zones_match_brute_force(spark, cells, tile_cells):
    rows = [
        {"cell_lat": lat, "cell_long": long, "n_accidents": 3} for lat, long in cells
    ]
    zones_df = merge_touching_cells(
        spark.createDataFrame(pa.Table.from_pylist(rows)), tile_cells
    )
    assert collect_multiset(zones_df) == brute_force_zones(cells)
