"""Jobs that choose, train and judge models: backtest by year, depth sweep, uploads, chosen columns."""

import hashlib

import numpy as np
import pytest

from profitlens.operators.roles import RoleError
from profitlens.plans import modelling, profiling

FEATURES = ["sales", "quantity", "discount"]


def least_squares_errors(train, test):
    """RMSE and R2 on the test rows, by numpy."""
    def inputs(rows):
        return np.column_stack([np.ones(len(rows)), rows[FEATURES].to_numpy(float)])

    terms, *_ = np.linalg.lstsq(inputs(train), train["profit"].to_numpy(float), rcond=None)
    actual = test["profit"].to_numpy(float)
    mse = np.mean((actual - inputs(test) @ terms) ** 2)
    return np.sqrt(mse), 1 - mse / actual.var()


def test_backtest_trains_on_earlier_years_only(spark, small_dir):
    lines = modelling.clean_lines(spark, small_dir, keep=["order_date"]).toPandas()
    years = lines["order_date"].dt.year
    rows = {r["test_year"]: r for r in modelling.yearly_backtest(spark, small_dir, trees=5, depth=3).collect()}
    assert set(rows) == set(years) - {years.min()}
    for year, row in rows.items():
        train, test = lines[years < year], lines[years == year]
        assert (row["train_rows"], row["test_rows"]) == (len(train), len(test))
        assert (row["linear_rmse"], row["linear_r2"]) == pytest.approx(least_squares_errors(train, test), rel=1e-6)
        assert row["forest_rmse"] > 0 and row["forest_r2"] < 1


def test_depth_sweep_marks_the_best_depth(spark, small_dir):
    n = modelling.exact_split(spark, small_dir).where("split = 'train'").count()
    rows = modelling.forest_depth_sweep(spark, small_dir, depths=(1, 4), trees=5).collect()
    assert [r["max_depth"] for r in rows] == [1, 4]
    assert all(r["heldout_rows"] == -(-n // 5) and r["fit_rows"] + r["heldout_rows"] == n for r in rows)
    assert [r["r2"] for r in rows if r["chosen"]] == [max(r["r2"] for r in rows)]


@pytest.mark.parametrize("job", [modelling.forest_training_session])
@pytest.mark.parametrize("features, target", [([], "profit"), (["segment"], "profit"), (["sales", "profit"], "profit")])
def test_unfit_choices_are_rejected(spark, small_dir, job, features, target):
    with pytest.raises(RoleError):
        job(spark, small_dir, features=features, target=target)


def test_session_takes_other_columns(spark, small_dir):
    out = modelling.forest_training_session(spark, small_dir, features=["quantity", "discount"], target="sales", trees=5, depth=3)
    assert {r["Metric"] for r in out.collect()} == {"MSE", "RMSE", "R2"}


def test_segment_report_against_plain_statistics(spark, odd_dir):
    lines = profiling.order_lines(spark, odd_dir).select("row_id", "segment", "market_region", "profit").toPandas()
    lines = lines.drop_duplicates("row_id")
    for name in ("segment", "market_region"):
        lines[name] = lines[name].str.strip(" ").str.replace(" +", " ", regex=True).str.lower()
    groups = {
        tuple(None if isinstance(k, float) else k for k in key): np.sort(values.dropna().to_numpy(float))
        for key, values in lines.groupby(["segment", "market_region"], dropna=False)["profit"]
    }
    report = {}
    for r in profiling.profit_by_segment_report(spark, odd_dir).collect():
        report.setdefault((r["segment"], r["market_region"]), {})[r["summary"]] = r["profit"]
    assert set(report) == set(groups)
    for key, values in groups.items():
        got, n = report[key], len(values)
        assert len(got) == 8 and got["count"] == n
        if n > 1:
            want = (values.mean(), values.std(ddof=1), values[0], values[-1])
            assert (got["mean"], got["stddev"], got["min"], got["max"]) == pytest.approx(want)
            for name, share in (("Q1", 0.25), ("Q2", 0.5), ("Q3", 0.75)):
                low, high = np.searchsorted(values, got[name], "left") + 1, np.searchsorted(values, got[name], "right")
                assert low - 0.01 * n <= np.ceil(share * n) <= high + 0.01 * n


def test_preview_filters_the_scan_by_key(spark, small_dir):
    plan = profiling.preview(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(row_id" in plan
