"""Groups of codes by their category mix, on made-up and stored tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.fixtures import counts
from wardstat.operators.similar_codes import category_mixes, group_similar_codes
from wardstat.plans import catalog

KINDS = ["Burglary", "Drugs", "Robbery", "Theft"]


def _table(spark, mixes: dict[str, list]):
    """One row per code and category, and rows that don't count."""
    rows = [(code, "Alder", kind, "x", n, 2014, 1) for code, mix in mixes.items() for kind, n in zip(KINDS, mix)]
    return counts(spark, rows + [("A", "Alder", None, "x", 900, 2014, 1), ("Z", "Alder", "Theft", "x", 0, 2014, 1)])


def test_few_different_mixes_are_groups_of_their_own(spark):
    mixes = {"A": [1, 2, 0, 0], "B": [2, 4, -5, None], "C": [0, 0, 3, 0], "D": [0, 0, 0, -1], "E": [1, 1, 1, 1]}
    found = {r["code"]: r for r in group_similar_codes(_table(spark, mixes)).collect()}
    assert set(found) == {"A", "B", "C", "E"}
    assert found["A"]["group_id"] == found["B"]["group_id"]
    assert {r["group_id"] for r in found.values()} == {1, 2, 3} and all(r["distance"] == 0 for r in found.values())
    assert group_similar_codes(counts(spark, [])).count() == 0


def test_planted_groups_are_found(spark):
    rng = random.Random(4)
    centres = [[90, 4, 3, 3], [3, 90, 4, 3], [3, 3, 90, 4], [4, 3, 3, 90], [50, 50, 0, 0], [0, 50, 50, 0], [0, 0, 50, 50], [25, 25, 25, 25]]
    size = [40, 3, 5, 60, 4, 8, 3, 20]
    mixes = {f"{g}-{i}": [10 * n + rng.randint(0, 30) for n in centre] for g, centre in enumerate(centres) for i in range(size[g])}
    found = {r["code"]: r["group_id"] for r in group_similar_codes(_table(spark, mixes)).collect()}
    assert len({(code[0], group) for code, group in found.items()}) == len(set(found.values())) == 8


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_codes_are_nearest_to_their_own_group(spark, folder):
    table = catalog.standardise_counts(spark, data_dir(folder))
    mixes = {r["code"]: r["mix"] for r in category_mixes(table).collect()}
    found = catalog.group_similar_codes(spark, data_dir(folder)).collect()
    assert sorted(map(str, mixes)) == sorted(str(r["code"]) for r in found)
    points, groups = np.array([mixes[r["code"]] for r in found]), np.array([r["group_id"] for r in found])
    means = np.array([points[groups == g].mean(axis=0) for g in range(1, 9)])
    distances = np.linalg.norm(points[:, None] - means, axis=2)
    own = distances[np.arange(len(found)), groups - 1]
    assert np.allclose(own, [r["distance"] for r in found])
    assert (own <= distances.min(axis=1) + 1e-9).mean() >= 0.99
