from tallyrisk.config import store_dir
from tallyrisk.plans import jobs
from tallyrisk.sources.stores import Store, list_dirs


def test_calibrated_rule_set_is_stored_with_vote_rule(spark, data_dir):
    out = {r.rule: r for r in jobs.calibrate_rule_set_job(spark, f"{data_dir}/sf0.001").collect()}
    assert sorted(out) == [f"rule_{i:02d}" for i in range(1, 8)]
    assert [out[f"rule_{i:02d}"].points for i in range(1, 8)] == [15, 15, 10, 10, 10, 10, 10]
    for r in out.values():
        assert r.upper_limit == r.q3 + 1.5 * r.iqr
    root = f"{store_dir(spark)}/calibrate_rule_set"
    stored = Store(spark, f"{root}/{list_dirs(spark, root)[-1]}").read_current("rule_sets")
    rows = {r.rule: r for r in stored.collect()}
    assert set(rows) == set(out) | {"rule_08"}
    assert {r.max_raw_score for r in rows.values()} == {100.0}
    assert rows["rule_08"].points == 20 and rows["rule_08"].minimum_detectors == 3
