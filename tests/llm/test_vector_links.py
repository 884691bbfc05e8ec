"""Links and components against the whole cosine matrix."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from ridestar.llm import vector_links
from ridestar.llm.vector_links import link_vectors
from test_components import union_find

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string"


@pytest.mark.parametrize("tile_rows", [3000, 25])
def test_links_equal_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(vector_links, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(4)
    centre = rng.normal(size=(40, 16))
    vectors = [(centre[i % 40] + rng.normal(size=16) * (0.08 if i % 40 else 0.13)) * rng.uniform(0.5, 3) for i in range(500)]
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 3 == 0)) for i, v in enumerate(vectors)]
    rows += [(500 + i, rows[i][1], rows[i][2]) for i in range(0, 60, 7)] + [(600 + i, rows[9][1], 0) for i in range(30)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cosine = unit @ unit.T
    ids = [r[0] for r in rows]
    links = [(ids[a], ids[b]) for a, b in itertools.combinations(range(len(rows)), 2)
             if rows[a][2] == rows[b][2] and cosine[a, b] >= 0.98]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, rows[0][1], None), (903, [float("nan")] * 16, 1), (904, [], 1),
           (905, [1.0, None], 1), (906, [1.0, 2.0], 1), (907, [2.0, 4.0], 1)]
    links.append((906, 907))
    want = union_find([*ids, *[r[0] for r in odd]], links)
    got = {r["vec_id"]: r for r in link_vectors(spark.createDataFrame(
        [(*r, "x") for r in rows + odd], SCHEMA).repartition(3)).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    count = dict.fromkeys(want, 0)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    assert {i: r["n_links"] for i, r in got.items()} == count
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
