"""Explanations and ranges of predictions."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from profitlens.operators import explain, models, ranges
from profitlens.plans import modelling


@pytest.fixture(scope="module")
def lines(spark):
    chance = np.random.default_rng(8)
    rows = [(i, float(a), int(b), 1.0, float(a * b + b)) for i, (a, b) in enumerate(zip(chance.normal(size=300), chance.integers(0, 4, 300)))]
    return spark.createDataFrame(rows, "row_id bigint, a double, b int, same double, y double")


def expected(tree, x, known):
    """The tree's output when only the features in ``known`` are known."""
    def visit(node):
        if node.numDescendants() == 0:
            return node.prediction()
        f, left, right = node.split().featureIndex(), node.leftChild(), node.rightChild()
        if f in known:
            return visit(left if x[f] <= node.split().threshold() else right)
        n, m = left.impurityStats().count(), right.impurityStats().count()
        return (n * visit(left) + m * visit(right)) / (n + m)

    return visit(tree._call_java("rootNode"))


def test_effects_equal_the_average_over_all_orders(spark, lines):
    model = models.fit_forest(lines, ["a", "b", "same"], "y", num_trees=4, max_depth=3)
    asked = [(1, 0.3, 2.0, 1.0, True), (2, -0.7, 0.0, 5.0, True), (3, 0.3, 2.0, 1.0, True), (4, None, 1.0, 1.0, False)]
    parsed = spark.createDataFrame(asked, "request_id bigint, a double, b double, same double, valid boolean")
    got = {r["request_id"]: r for r in explain.explain_forest(model, parsed).collect()}
    trees = model.pipeline.stages[-1].trees
    for request, *x, _ in asked[:2]:
        effects = np.zeros(3)
        for order in permutations(range(3)):
            for i, f in enumerate(order):
                effects[f] += np.mean([expected(t, x, order[: i + 1]) - expected(t, x, order[:i]) for t in trees]) / 6
        assert [got[request][f"{f}_effect"] for f in ("a", "b", "same")] == pytest.approx(list(effects), abs=1e-9)
        assert got[request]["same_effect"] == pytest.approx(0, abs=1e-12)
    predicted = {r["request_id"]: r["prediction"] for r in model.predict(parsed.where("valid"), ["request_id"]).collect()}
    assert all(got[i]["prediction"] == pytest.approx(predicted[i]) for i in (1, 2, 3))
    assert tuple(got[1])[1:] == tuple(got[3])[1:]
    assert tuple(got[4]) == (4, None, None, None, None, None, "invalid input")


def test_ranges_hold_for_small_and_large_lines(spark, test_data_root):
    data_dir = f"{test_data_root}/sf0.01"
    got = modelling.profit_prediction_ranges(spark, data_dir).toPandas().merge(
        modelling.hash_split_lines(spark, data_dir).where("split = 'test'").select("row_id", "sales", "quantity", "discount").toPandas(), on="row_id", how="outer"
    )
    assert not got.isna().any().any() and ((got.low <= got.prediction) & (got.prediction <= got.high)).all()
    hit = ((got.low <= got.profit) & (got.profit <= got.high)).to_numpy()
    for part in [np.arange(len(got)), *np.array_split(np.argsort(got.sales.to_numpy()), 5)]:
        assert abs(hit[part].mean() - 0.9) <= 0.02 + len(part) ** -0.5
    assert (got.high - got.low).median() <= 2 * (got.profit - got.prediction).abs().quantile(0.9)
    assert (got.groupby(["sales", "quantity", "discount"])[["low", "high"]].nunique() == 1).all().all()


def test_ranges_of_few_rows_and_after_loading(spark, tmp_path):
    unseen = spark.createDataFrame([(float(i), 1.0, float(i % 7)) for i in range(250)], "size double, prediction double, actual double")
    fitted = ranges.fit_ranges(unseen, "actual", "size")
    assert len(fitted.edges) == 1 and fitted.low[0] == -1 and fitted.high[1] == 5
    fitted.save(spark, str(tmp_path / "r"))
    assert ranges.ErrorRanges.load(spark, str(tmp_path / "r")) == fitted
    none = ranges.fit_ranges(unseen.limit(0), "actual", "size")
    assert [tuple(r) for r in none.apply(unseen.limit(1)).select("low", "high").collect()] == [(1.0, 1.0)]
    assert fitted.apply(unseen).where(F.col("low") > F.col("high")).count() == 0
