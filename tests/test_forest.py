"""Forest jobs: held-out accuracy, importance properties and the saved model."""

import pytest
from pyspark.sql import functions as F

from profitlens.operators import models
from profitlens.plans import modelling


def test_forest_beats_least_squares_on_the_same_hold_out(spark, small_dir):
    rows = {(r["model"], r["Metric"]): r["Value"] for r in modelling.model_comparison(spark, small_dir).collect()}
    assert rows[("forest", "R2")] >= rows[("linear", "R2")]
    for model in ("linear", "forest"):
        assert rows[(model, "RMSE")] ** 2 == pytest.approx(rows[(model, "MSE")])
        assert rows[(model, "R2")] < 1


def test_session_metrics_and_predictions_in_training_range(spark, small_dir):
    metrics = {r["Metric"]: r["Value"] for r in modelling.forest_training_session(spark, small_dir).collect()}
    assert metrics["RMSE"] ** 2 == pytest.approx(metrics["MSE"]) and metrics["R2"] < 1
    lines = modelling.exact_split_lines(spark, small_dir)
    lo, hi = lines.where("split = 'train'").agg(F.min("profit"), F.max("profit")).first()
    pairs = modelling.forest_actual_vs_predicted_view(spark, small_dir).collect()
    assert len(pairs) == lines.where("split = 'test'").count()
    assert all(lo <= r["prediction"] <= hi for r in pairs)


def test_importance_is_a_ranked_distribution(spark, small_dir):
    rows = modelling.forest_importance_view(spark, small_dir).collect()
    assert sorted(r["feature"] for r in rows) == ["discount", "quantity", "sales"]
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert all(r["importance"] >= 0 for r in rows)
    ordered = sorted(rows, key=lambda r: (r["importance"], r["feature"]))
    assert [r["rank"] for r in ordered] == [1, 2, 3]
    assert all(r["label"] == f"{r['importance']:.3f}" for r in rows)


def test_noise_feature_ranks_last(spark):
    # Made-up data for the test: y depends on a and b, z is noise.
    rows = [(i, float(i % 17), float((i * 7) % 13), float((i * 31) % 11), float(3 * (i % 17) + (i * 7) % 13)) for i in range(400)]
    df = spark.createDataFrame(rows, "row_id long, a double, b double, z double, y double")
    model = models.fit_forest(df, ["a", "b", "z"], "y", num_trees=20, max_depth=5)
    imp = dict(models.feature_importance(model))
    assert imp["z"] == min(imp.values())


def test_saved_forest_reloads_and_predicts_alike(spark, small_dir):
    saved = modelling.forest_model_fit(spark, small_dir).first()
    assert saved["num_trees"] == 200 and saved["features"] == ["sales", "quantity", "discount"]
    model, lines = modelling.forest_with_split(spark, small_dir)
    test = lines.where("split = 'test'")
    again = models.FittedModel.load(spark, saved["saved_to"])
    assert again.features == model.features and again.label == "profit" and again.params == model.params
    a = {r["row_id"]: r["prediction"] for r in model.predict(test, keep=["row_id"]).collect()}
    b = {r["row_id"]: r["prediction"] for r in again.predict(test, keep=["row_id"]).collect()}
    assert a == b


def test_forest_does_not_depend_on_shuffle_partitions(spark):
    # Made-up data for the test.
    rows = [(i, float(i % 23), float((i * 5) % 7), float(2 * (i % 23) - (i * 5) % 7)) for i in range(500)]
    df = spark.createDataFrame(rows, "row_id long, a double, b double, y double")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            model = models.fit_forest(df, ["a", "b"], "y", num_trees=10, max_depth=4)
            out.append(sorted((r["row_id"], r["prediction"]) for r in model.predict(df, keep=["row_id"]).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert out[0] == out[1]


def test_tasks_of_a_fit_do_not_grow_with_the_table():
    """A row takes about two kilobytes in a task, so 1.5 GB hold at most 750,000 rows."""
    assert models.forest_partitions(100) == 8
    assert all(rows / models.forest_partitions(rows) <= 500_000 for rows in (10**6, 10**7, 10**9))
