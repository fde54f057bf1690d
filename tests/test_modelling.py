import pytest
from pyspark.sql import functions as F

from profitlens.operators import features, models, split
from profitlens.plans import modelling

JOBS = [
    "weighted_split",
    "exact_split",
    "assemble_features",
    "scaler_statistics",
    "standardize_features",
    "target_encoding_fit",
    "target_encoding_apply",
    "cleaned_table_build",
    "linear_fit_coefficients",
    "standardized_linear_coefficients",
    "linear_predict",
    "identity_lines",
    "profit_regression_script",
]


def test_exact_linear_fit_recovers_coefficients(spark):
    rows = [(1, 100.0, 1, 0.0, 23.0), (2, 200.0, 2, 0.1, 31.0), (3, 300.0, 1, 0.2, 43.0),
            (4, 400.0, 4, 0.0, 77.0), (5, 500.0, 3, 0.3, 69.0), (6, 600.0, 5, 0.1, 105.0)]
    df = spark.createDataFrame(rows, "row_id long, Sales double, Quantity int, Discount double, Profit double")
    model = models.fit_linear(df, ["Sales", "Quantity", "Discount"], "Profit")
    terms = dict(models.linear_terms(model))
    assert terms["intercept"] == pytest.approx(5.0, abs=1e-8)
    assert terms["Sales"] == pytest.approx(0.2, abs=1e-10)
    assert terms["Quantity"] == pytest.approx(-2.0, abs=1e-8)
    assert terms["Discount"] == pytest.approx(-100.0, abs=1e-6)
    two = split.exact_split(df, "row_id", 42, 0.2).where(F.col("split") == "test").count()
    assert two == 2


def test_assembly_refuses_missing_feature(spark):
    df = spark.createDataFrame([(1, 1.0, None, 2.0)], "row_id long, a double, b double, y double")
    with pytest.raises(Exception):
        features.assemble(df, ["a", "b"], "y").collect()


def test_metrics_small_case(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5), (4.0, 5.0)], "actual double, prediction double")
    m = {r["Metric"]: r["Value"] for r in models.regression_metrics(df).collect()}
    assert m["MSE"] == pytest.approx(0.375) and m["RMSE"] == pytest.approx(0.612372, abs=1e-6)
    assert m["R2"] == pytest.approx(0.7)
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "actual double, prediction double")
    assert {r["Metric"]: r["Value"] for r in models.regression_metrics(const).collect()}["R2"] is None


def test_splits_stable_under_repartitioning(spark, small_dir):
    lines = modelling.clean_lines(spark, small_dir)
    a = {r["row_id"]: r["split"] for r in split.weighted_split(lines).collect()}
    b = {r["row_id"]: r["split"] for r in split.weighted_split(lines.repartition(3)).collect()}
    assert a == b
    c = {r["row_id"]: r["split"] for r in split.exact_split(lines.repartition(5)).collect()}
    d = {r["row_id"]: r["split"] for r in split.exact_split(lines.coalesce(1)).collect()}
    assert c == d and set(c) == set(a)


def test_target_encoding_small_case(spark):
    df = spark.createDataFrame([("a", 1.0), ("A ", 3.0), ("b", 8.0)], "category string, y double")
    enc = features.fit_target_encoding(df, ["category"], "y")
    got = {r["category"]: r["encoding"] for r in enc.collect()}
    assert got == {"a": 2.0, "b": 8.0, None: 4.0}
    new = spark.createDataFrame([("a",), ("c",), (None,)], "category string")
    out = features.apply_target_encoding(new, enc, ["category"]).collect()
    assert sorted(r["te_category"] for r in out) == [2.0, 4.0, 4.0]


def test_role_choice_is_checked(spark):
    from profitlens.operators.roles import RoleError, select_roles

    df = spark.createDataFrame([(1, 1.0, 2, "a", 3.0)], "row_id long, sales double, quantity int, segment string, profit double")
    assert select_roles(df, ["sales", "quantity"], "profit", key="row_id").columns == ["row_id", "sales", "quantity", "profit"]
    for feats, target in ([], "profit"), (["sales", "profit"], "profit"), (["segment"], "profit"), (["sales"], "segment"), (["nope"], "profit"), (["sales", "sales"], "profit"):
        with pytest.raises(RoleError):
            select_roles(df, feats, target)
    with pytest.raises(RoleError):
        models.fit_forest(df, ["profit"], "profit")
