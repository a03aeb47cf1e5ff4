import numpy as np
import pytest

from tallyrisk.llm.hard_negatives import hard_negatives, spanning_tree


def brute_force(rows, anchors, positives=5, negatives=10, low=30, high=90):
    """The rule stated in Python's whole numbers, over all pairs."""
    out = []
    for a, x, label in anchors:
        score = {i: sum(p * q for p, q in zip(x, v, strict=True)) for i, v, _ in rows}
        order = sorted(rows, key=lambda r: (-score[r[0]], r[0]))
        for p in [r[0] for r in order if r[2] == label and r[0] != a][:positives]:
            near = [r[0] for r in order if r[2] != label and low * score[p] <= 100 * score[r[0]] <= high * score[p]]
            out += [(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(near[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("size", [1, 2**22])  # scores of the larger ones need more digits than a double has
def test_hard_negatives_equal_brute_force(spark, size):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(6, 8))
    x = np.round((centers[rng.integers(0, 6, 600)] + 0.3 * rng.normal(size=(600, 8))) * 64 * size) / 256
    x[50:90] = x[0]
    labels = rng.integers(0, 3, 600)
    made = [(i, v, int(label), "x") for i, (v, label) in enumerate(zip(x.tolist(), labels, strict=True))]
    odd = [(700, None, 1, "x"), (800, [None] * 8, 1, "x"), (900, [float("nan")] * 8, 1, "x"), (1000, [1.0] * 8, None, "x"),
           (1100, [0.0] * 8, 1, "x"), made[0], made[20]]
    df = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>, label int, score string")
    got = hard_negatives(df, df.where("vec_id % 20 = 0"))
    rows = [(i, [int(c * 256 // 1) for c in v], label) for i, v, label, _ in made] + [(1100, [0] * 8, 1)]
    want = brute_force(rows, [r for r in rows if r[0] % 20 == 0])
    assert len(want) > 500 and sorted(tuple(r) for r in got.collect()) == want
    assert hard_negatives(df.limit(0), df.limit(0)).count() == 0


def test_spanning_tree_is_shortest():
    points = np.random.default_rng(0).normal(size=(40, 3))
    tree = spanning_tree(points)
    assert [p for p, _, _ in tree[:1]] == [0] and sorted(p for p, _, _ in tree) == list(range(40))
    edges = sorted((float(np.linalg.norm(points[i] - points[j])), i, j) for i in range(40) for j in range(i))
    group, total = list(range(40)), 0.0
    for length, i, j in edges:  # add the shortest edge that joins two groups
        if group[i] != group[j]:
            group, total = [group[i] if g == group[j] else g for g in group], total + length
    assert sum(d for _, _, d in tree) == pytest.approx(total)
