import math

import numpy as np
import pytest

from sessionwatch.llm import hard_negatives as mining


def by_hand(rows, anchors):
    """All pairs, sorted; rows are (vec_id, label, whole vector)."""
    out = set()
    rows = sorted(rows, key=lambda r: r[0])
    whole = np.array([v for _, _, v in rows], dtype=object)
    for at, (anchor, label, vector) in enumerate(rows):
        if anchor not in anchors:
            continue
        scores = (whole @ np.array(vector, dtype=object)).tolist()
        order = sorted(range(len(rows)), key=lambda i: (-scores[i], rows[i][0]))
        for p in [i for i in order if rows[i][1] == label and i != at][:5]:
            window = [i for i in order if rows[i][1] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out |= {(anchor, rows[p][0], rank, rows[i][0], scores[p], scores[i]) for rank, i in enumerate(window[:10], 1)}
    return out


@pytest.mark.parametrize("size", [2, 24])
def test_mined_negatives_equal_all_pairs(spark, monkeypatch, size):
    """Made-up vectors in clusters, with one very frequent vector, in small leaves, cells and blocks."""
    monkeypatch.setattr(mining, "LEAF", 16)
    monkeypatch.setattr(mining, "CELL_ROWS", 120)
    monkeypatch.setattr(mining, "BLOCK_QUERIES", 9)
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(12, size))
    vectors = centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, size)) / 4
    vectors[::3] = vectors[0]
    rows = [(i, int(rng.integers(0, 4)), v.tolist(), "x") for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(2000, None, [1.0] * size, "x"), (2010, 1, None, "x"), (2020, 1, [math.nan] * size, "x"), (2030, 1, [], "x"),
           (2040, 1, [math.inf] * size, "x"), (2050, 1, [None] * size, "x"), (None, 1, [1.0] * size, "x"), rows[4]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>, point string")
    got = [tuple(r) for r in mining.hard_negatives(frame, frame.where("vec_id % 10 = 0")).collect()]
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows]
    assert len(got) == len(set(got)) and set(got) == by_hand(whole, set(range(0, 900, 10)))
    assert mining.hard_negatives(frame.where("false"), frame).count() == 0


def test_large_components_stay_exact():
    vectors = np.array([[2**30 + i, 2**30 - 1] for i in range(40)], dtype=object)
    tree = mining.RTree(vectors, np.arange(40))
    (scores, ids), = mining.best_in_windows([tree], vectors[0], [(-math.inf, math.inf)], 3)
    assert ids.tolist() == [39, 38, 37] and scores[0] == int(vectors[39] @ vectors[0])


def test_boxes_outside_the_window_are_not_opened(monkeypatch):
    monkeypatch.setattr(mining, "LEAF", 16)
    vectors = np.random.default_rng(1).integers(-250, 250, (4000, 2)).astype(float)
    tree = mining.RTree(vectors, np.arange(4000))
    opened = []

    class Leaves(list):
        def __getitem__(self, i):
            opened.append(i)
            return super().__getitem__(i)

    tree.leaves = Leaves(tree.leaves)
    mining.best_in_windows([tree], np.array([200.0, 10.0]), [(-math.inf, math.inf)], 5)
    assert 0 < len(opened) < len(tree.leaves) / 4
