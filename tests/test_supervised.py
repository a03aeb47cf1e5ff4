from pyspark.sql import functions as F

from tallyrisk.operators.supervised import behaviour_features, class_weights, stratified_split, train_fraud_classifier
from tallyrisk.sources.tables import read_table


def test_split_shares_and_determinism(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("row_id"), (F.col("id") % 25 == 0).cast("int").alias("label"))
    a = stratified_split(df)
    b = stratified_split(df.repartition(7))
    counts = {(r.label, r.split): r["count"] for r in a.groupBy("label", "split").count().collect()}
    assert abs(counts[(0, "test")] - round(0.2 * 960)) <= 1 and abs(counts[(1, "test")] - round(0.2 * 40)) <= 1
    assert sorted(map(tuple, a.select("row_id", "split").collect())) == \
        sorted(map(tuple, b.select("row_id", "split").collect()))


def test_class_weights_and_behaviour(spark):
    df = spark.createDataFrame([(1, 0, 10.0, 0.0, 23), (2, 1, 5.0, 2.0, 6), (3, 0, None, 2.0, None), (4, 0, 1.0, 2.0, 0)],
                               "row_id long, label int, usage_mb double, avg_usage_mb double, login_hour int")
    bal, weighted = class_weights(df)
    r = bal.first()
    assert (r.negatives, r.positives, r.pos_weight, r.fraud_rate) == (3, 1, 3.0, 0.25)
    assert {x.row_id: x.weight for x in weighted.collect()} == {1: 1.0, 2: 3.0, 3: 1.0, 4: 1.0}
    out = {x.row_id: (x.usage_ratio, x.is_odd_hour) for x in behaviour_features(df).collect()}
    assert out == {1: (0.0, 1), 2: (2.5, 0), 3: (0.0, 0), 4: (0.5, 1)}


def test_classifier_beats_chance_on_held_out_rows(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.01", "training_rows")
    run = train_fraud_classifier(rows, trees=20)
    assert run.auc > 0.5
    assert run.predictions.where("probability < 0 OR probability > 1").count() == 0
    assert {r["class"] for r in run.report.collect()} >= {"0", "1", "accuracy"}
