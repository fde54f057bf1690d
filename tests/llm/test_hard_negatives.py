"""Hard negatives against scoring every pair."""

from itertools import product
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from profitlens.llm import hard_negatives
from profitlens.llm.hard_negatives import curve_places, mine_hard_negatives

VECTORS = "vec_id bigint, label int, embedding array<float>, score string"


def by_hand(rows, is_anchor, positives=5, negatives=10):
    usable = {
        i: (label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    want = set()
    for anchor in filter(is_anchor, usable):
        label, vector = usable[anchor]
        ranked = sorted((-sum(map(int.__mul__, vector, v)), i, other) for i, (other, v) in usable.items() if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [(n, i) for n, i, other in ranked if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            want |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits[:negatives], 1)}
    return want


@pytest.mark.parametrize("bits, dimensions", [(3, 2), (2, 3), (2, 4)])
def test_curve_visits_every_cell_by_single_steps(bits, dimensions):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    places = curve_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


@pytest.fixture(scope="module")
def rows():
    chance = np.random.default_rng(2)
    centres = chance.normal(0, 0.3, (4, 8))
    made = [(i, i % 4, (centres[i % 4] + chance.normal(0, 0.2, 8)).tolist(), "x") for i in range(900)]
    made += [(i, 3, centres[1].tolist(), "x") for i in range(900, 1200)]  # many equal vectors: ties by id
    odd = [[], [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] + [0.1] * 7, None, [0.0] * 8, [0.5, -0.5], [-300.0] * 8]
    return made + [(2000 + i, 1, v, None) for i, v in enumerate(odd)] + [(3000, None, [0.1] * 8, "x"), (3010, 9, [0.2] * 8, "x")]


def test_negatives_equal_scoring_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    df = spark.createDataFrame(rows, VECTORS)
    got = [tuple(r) for r in mine_hard_negatives(df.union(df.limit(50)), F.col("vec_id") % 10 == 0).collect()]
    assert len(set(got)) == len(got) > 1000
    assert set(got) == by_hand(rows, lambda i: i % 10 == 0)


def test_bounds_leave_blocks_unread():
    def packed(values):
        return [np.array(v, np.int64).tobytes() for v in values]

    bounds = pa.table({  # four blocks of three vectors, of which the second holds the anchor's own label
        "block": [1, 2, 3, 4], "labels": packed([[0] * 3, [1] * 3, [0] * 3, [0] * 3]),
        "low": packed([[5, 5], [8, 8], [6, 6], [1, 1]]), "high": packed([[6, 6], [9, 9], [7, 7], [4, 4]]),
    })
    windows = [{"id": 7, "score": 0, "low": 0, "high": 150}]
    anchors = pa.table({"chunk": [5], "vec_id": [1], "label": [1], "steps": [[10, 10]], "windows": [windows]})
    choose = hard_negatives._choose(2, 2, same_label=False)
    # Scores reach 100-120, 160-180, 120-140 and 20-80: three certain results of 120 or more rule out the last block.
    assert choose(anchors, bounds)["block"].to_pylist() == [1, 3]
    alike = hard_negatives._choose(2, 2, same_label=True)
    assert alike(anchors, bounds)["block"].to_pylist() == []


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, 1, [], "x"), (2, 2, [], "x")], VECTORS), F.lit(True)).count() == 0
