"""How similar documents are brought together: the groups they must share, and the tree over their points."""

import random

import numpy as np
import pyarrow as pa
import pytest

from wikigraph.llm import jaccard

ROWS = "key long, doc_id long, component long, n long, point array<smallint>"


@pytest.mark.parametrize("percent", [80, 85])
def test_alike_texts_share_as_many_groups_as_promised(percent):
    rng, alike = random.Random(percent), 0
    for _ in range(400):
        text = [str(rng.randrange(10_000)) for _ in range(rng.choice([4, 9, 40, 150, 700]))]
        cut = len(text) - rng.randrange(len(text) // 6 + 1)
        copy = [w if rng.random() > 0.01 else "x" for w in text[:cut]]
        runs, bounds = jaccard.run_sets(pa.array([" ".join(text), " ".join(copy)]))
        a, b = (set(runs[i:j].tolist()) for i, j in zip(bounds, bounds[1:]))
        if 100 * len(a & b) < percent * len(a | b):
            continue
        alike += 1
        keys, *common = jaccard.group_keys(runs, bounds, percent)
        both = set(keys[0].as_py()) & set(keys[1].as_py())
        assert any(sum(k % 2 == parity for k in both) >= max(common[parity].to_pylist()) for parity in (0, 1))
    assert alike > 100


def test_tree_finds_all_pairs_whose_points_leave_room(spark):
    """One key has more documents than three leaves hold, of two sizes and many families."""
    rng = np.random.default_rng(3)
    centres = rng.poisson([[1.0]] * 6 + [[4.0]] * 6, (12, jaccard.POINT))
    rows = []
    for doc_id in range(900):
        point = centres[doc_id % 12].copy()
        moved = rng.integers(0, jaccard.POINT, rng.integers(0, 60))
        point[moved] = rng.poisson(1.0, len(moved))
        rows.append((7 if doc_id < 850 else doc_id // 5, doc_id, doc_id % 400, int(point.sum()), point.tolist()))
    expected = set()
    points = np.array([r[4] for r in rows])
    for i, (key, doc_id, component, n, _) in enumerate(rows):
        most = np.minimum(points[:i], points[i]).sum(axis=1)
        for (other_key, other, other_component, m, _), room in zip(rows, most):
            if key == other_key and component != other_component and 100 * min(n, m) >= 85 * max(n, m) and 185 * room >= 85 * (n + m):
                expected.add((doc_id, other))
    found = jaccard.tree_pairs(spark.createDataFrame(rows, ROWS), 85).collect()
    assert len(expected) > 100 and len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert jaccard.tree_pairs(spark.createDataFrame([], ROWS), 85).collect() == []


def test_components_first_meet_in_their_closest_documents(spark):
    """Two large groups of near copies give a pair for each two leaves, not one for every two of their documents."""
    point = np.random.default_rng(5).poisson(1.0, jaccard.POINT)
    rows = []
    for doc_id in range(240):
        moved = point.copy()
        moved[:20 + doc_id % 30] += 1 + doc_id % 2
        rows.append((7, doc_id, doc_id % 2, int(moved.sum()), moved.tolist()))
    rows[100], rows[201] = ((7, doc_id, doc_id % 2, int(point.sum()), point.tolist()) for doc_id in (100, 201))
    rows = spark.createDataFrame(rows, ROWS)
    assert jaccard.tree_pairs(rows, 85).count() == 120 * 120
    found = {tuple(r) for r in jaccard.tree_pairs(rows, 85, closest=True).collect()}
    # The session has four partitions, so there are four leaves at most, and ten pairs of them.
    assert (201, 100) in found and len(found) <= 10
