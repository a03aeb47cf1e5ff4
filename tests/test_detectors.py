import numpy as np
import pytest

from tallyrisk.operators.detectors import isolation_forest as iforest
from tallyrisk.operators.detectors import neighbours
from tallyrisk.operators.detectors.neighbours import knn


def points(spark, n=180, outliers=4, seed=3, dims=6):
    """Made-up standardised vectors: a dense cluster, a sparse shell, planted outliers and repeats."""
    rng = np.random.default_rng(seed)
    X = np.vstack([
        rng.normal(0, 0.3, size=(n // 2, dims)),
        rng.normal(0, 1.0, size=(n - n // 2, dims)),
        rng.normal(8, 0.5, size=(outliers, dims)),
    ])
    X = np.vstack([X, X[:3]])  # exact repeats
    ids = [f"S{i:04d}" for i in range(len(X))]
    df = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in zip(ids, X)], "subscriber_id string, z array<double>")
    return df, np.array(ids), X


def brute_lof(X, ids, k, novelty=False):
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    n = len(X)
    nb, kd = [], np.zeros(n)
    for i in range(n):
        cand = [j for j in range(n) if novelty or j != i]
        order = sorted(cand, key=lambda j: (D[i, j], ids[j]))[:k]
        nb.append(order)
        kd[i] = D[i, order[-1]]
    return D, nb, kd


def test_knn_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 12)
    df, ids, X = points(spark)
    D, nb, _ = brute_lof(X, ids, 7)
    got = knn(df, df, 7).toPandas()
    idx = {s: i for i, s in enumerate(ids)}
    for s, grp in got.groupby("subscriber_id"):
        assert [idx[x] for x in grp.sort_values("nrank")["nid"]] == nb[idx[s]]


def test_isolation_forest_flags_planted_outliers_and_reloads(spark, scratch_dir):
    df, ids, X = points(spark)
    from tallyrisk.operators.detectors.standardize import Scaler
    scaler = Scaler(tuple(f"f{i}" for i in range(6)), (0.0,) * 6, (1.0,) * 6)
    model, scored = iforest.fit_isolation_model(spark, df, scaler, trees=50, contamination=0.03)
    got = iforest.with_isolation_scores(scored, model).toPandas().set_index("subscriber_id")
    planted = [s for s, x in zip(ids, X) if x.mean() > 4]
    assert got.loc[planted, "label"].sum() == len(planted)
    assert got.raw_score.between(-1, 0).all() and got.ml_raw.between(0, 1).all()
    path = f"{scratch_dir}/model"
    iforest.save_model(spark, model, path)
    again = iforest.load_model(spark, path)
    re = iforest.raw_scores(spark, df, again.forest()).toPandas().set_index("subscriber_id")
    assert np.allclose(re.loc[ids, "raw_score"], got.loc[ids, "raw_score"])


def test_forest_sampling_is_bounded_and_seeded(spark):
    df, _, _ = points(spark)
    a = iforest.sample_trees(df, "subscriber_id", 10, 16, df.count(), 42).toPandas()
    b = iforest.sample_trees(df.repartition(5), "subscriber_id", 10, 16, df.count(), 42).toPandas()
    assert len(a) == 160 and a.groupby("tree").size().eq(16).all()
    assert sorted(map(tuple, a[["tree", "subscriber_id"]].values)) == sorted(map(tuple, b[["tree", "subscriber_id"]].values))


def exact_svm(X, nu):
    """One-class SVM scores and offset on the full kernel, by moving weight between the most unequal pair."""
    K = np.exp(-((X[:, None] - X) ** 2).sum(-1) / (X.shape[1] * X.var()))
    most = 1 / (nu * len(X))
    a = np.full(len(X), 1 / len(X))
    score = K @ a
    while True:
        i = int(np.where(a < most, score, np.inf).argmin())
        j = int(np.where(a > 0, score, -np.inf).argmax())
        if score[j] - score[i] < 1e-6 * score[i]:
            return score, (score[i] + score[j]) / 2, a @ K @ a
        move = min((score[j] - score[i]) / max(K[i, i] + K[j, j] - 2 * K[i, j], 1e-12), most - a[i], a[j])
        a[i], a[j] = a[i] + move, max(a[j] - move, 0.0)
        score += move * (K[i] - K[j])
