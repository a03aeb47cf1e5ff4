import numpy as np
import pytest

from tallyrisk.llm import cover_tree, permutation_index


@pytest.fixture(scope="module")
def vectors(spark):
    """Random rows with repeated, zero, short and unsound ones among them."""
    x = np.random.default_rng(1).normal(size=(1500, 16)).astype(np.float32)
    x[100:180] = x[0]
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    rows += [(1500, [0.0] * 16), (1600, None), (1601, [None] * 16), (1700, [float("nan")] * 16), (1800, [1.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>"), x.astype(np.float64)


def test_nearest_vectors_reach_the_recall(vectors):
    df, x = vectors
    found = permutation_index.nearest(df, df.where("vec_id % 100 = 0"), k=10).toPandas()
    hits = 0
    for i in range(0, 1500, 100):
        distance = np.sqrt(((x - x[i]) ** 2).sum(1))
        distance[i] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10]
        hits += len(set(best) & set(found[found.query_id == i].vec_id))
    assert hits >= 0.9 * 150 and len(found) == 150


def test_top_products_are_exact(vectors):
    df, x = vectors
    found = cover_tree.top_k(df, df.where("vec_id % 50 = 0"), k=5).toPandas()
    whole = np.vstack([np.floor(256 * x), np.zeros((1, 16))])
    for i in range(0, 1501, 50):
        score = whole @ whole[i]
        score[i] = -np.inf
        best = np.lexsort((np.arange(1501), -score))[:5]
        rows = found[found.query_id == i].sort_values("rank")
        assert rows.vec_id.tolist() == best.tolist() and rows.score.tolist() == score[best].tolist()


def test_empty_tables(vectors):
    none = vectors[0].limit(0)
    assert permutation_index.nearest(none, none).count() == 0 and cover_tree.top_k(none, none).count() == 0


def test_recall_for_vectors_that_are_hard_to_tell_apart():
    x = np.random.default_rng(3).normal(size=(20_000, 256))
    sample = x[:2048]
    landmarks = permutation_index.spread_out(sample, 256)
    share = permutation_index.needed_share(sample, landmarks, 128, 10, 0.98)
    hits = 0
    for start in range(0, 20_000, 4000):  # blocks, as tasks see them
        block = x[start:start + 4000]
        files = permutation_index.InvertedFiles(permutation_index.nearest_pivots(block, landmarks, 128), 256)
        for i in range(0, 20_000, 1000):
            away = ((x - x[i]) ** 2).sum(1)
            away[i] = np.inf
            true = np.argsort(away)[:10] - start
            order = permutation_index.nearest_pivots(x[i:i + 1], landmarks, 128)[0]
            near = np.argsort(-files.closeness(order))[:int(np.ceil(share * len(block)))]
            hits += len(set(near) & set(true))
    assert hits >= 0.9 * 200


def test_repeated_rows_and_large_scores(spark):
    big = [float(2**28), 1.0, 0.0]
    rows = [(0, big), (0, big), (50, big), (1, [float(2**20), 3.0, 5.0]), (2, [1.0, 1.0, 1.0]), (2, [1.0, 1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = cover_tree.top_k(df, df.where("vec_id = 0"), k=3, scale=1.0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(50, 2**56 + 1), (1, 2**48 + 3), (2, 2**28 + 1)]
    near = permutation_index.nearest(df, df.where("vec_id = 0"), k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.rank) for r in near] == [(50, 1), (1, 2), (2, 3)]
