"""Hard negatives against scores of all pairs, on vectors that the tests draw."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def of_all_pairs(rows, every):
    """The expected result by scoring every pair."""
    usable = {r[0]: (r[2], np.floor(256 * np.array(r[1], dtype=np.float32).astype(float)).astype(int)) for r in rows
              if r[1] is not None and r[2] is not None and None not in r[1] and np.isfinite(np.array(r[1], dtype=float)).all()}
    out = []
    for a, (label, vector) in usable.items():
        if a % every:
            continue
        scored = sorted((-int(vector @ v), i, other) for i, (other, v) in usable.items() if i != a)
        for minus, positive, _ in [x for x in scored if x[2] == label][:5]:
            inside = [(i, -s) for s, i, other in scored if other != label and 30 * -minus <= -100 * s <= 90 * -minus]
            out += [(a, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(inside[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("tree, block", [(256, 100_000), (3, 40)])
def test_equals_all_pairs(spark, monkeypatch, tree, block):
    monkeypatch.setattr(mining, "TREE_ANCHORS", tree)
    monkeypatch.setattr(mining, "BLOCK_ROWS", block)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + draw.normal(size=6) * (0.02 if i % 3 else 0.8)).tolist(), int(draw.integers(3)), "x") for i in range(400)]
    rows += [(400 + i, rows[5][1], i % 2, None) for i in range(40)]  # ties
    rows += [(500, None, 1, "x"), (510, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "x"), (520, [float("nan")] * 6, 1, "x"), (530, rows[0][1], None, "x"),
             (540, [float("inf")] + [0.0] * 5, 1, "x"), (550, [0.0] * 6, 9, "x"), (560, [0.0] * 6, 1, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = mining.hard_negatives(df.union(df.limit(20)), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == of_all_pairs(rows, 10)


def test_tree_bounds_hold_and_save_work():
    draw = np.random.default_rng(6)
    anchors = np.floor(256 * (draw.normal(size=8) + draw.normal(size=(50, 8)) * 0.01))
    rows = np.floor(256 * draw.normal(size=(2000, 8)))
    order, parent, length = mining.spanning_tree(anchors)
    assert sorted(order) == list(range(50)) and (parent[1:] < np.arange(1, 50)).all()
    bounds, scored = mining.Bounds(anchors[order], parent, length, rows), 0
    for i in range(50):
        bounds.inherit(i)
        exact = rows @ anchors[order[i]]
        assert (bounds.low[i] <= exact).all() and (exact <= bounds.high[i]).all()
        scored += len(bounds.score(i, (bounds.low[i] < 60_000) & (bounds.high[i] > 50_000))[0])
    assert scored < 0.5 * 50 * 2000


def test_no_rows(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
