import pytest

from profitlens.operators import distribution
from profitlens.plans import distribution as jobs

JOBS = ["profit_histogram", "numeric_histograms", "profit_kde_exact", "numeric_kde_profiles", "target_distribution_view"]


def test_binned_kde_within_one_percent_of_peak(spark, odd_dir):
    exact = {r["i"]: r["density"] for r in jobs.profit_kde_exact(spark, odd_dir).collect()}
    binned = {r["i"]: r["density"] for r in jobs.profit_kde_binned(spark, odd_dir).collect()}
    peak = max(exact.values())
    assert sorted(binned) == list(range(500))
    assert all(abs(binned[i] - exact[i]) <= 0.01 * peak for i in exact)


def _values(spark, rows):
    return spark.createDataFrame([("x", float(v)) for v in rows], "column string, value double")


def test_histogram_small_cases(spark):
    rows = {r["bin"]: r for r in distribution.density_histogram(_values(spark, [1, 2, 3, 4]), 3).collect()}
    assert [rows[i]["count"] for i in range(3)] == [1, 1, 2]
    assert [round(rows[i]["density"], 9) for i in range(3)] == [0.25, 0.25, 0.5]
    const = {r["bin"]: r for r in distribution.density_histogram(_values(spark, [5, 5, 5, 5]), 2).collect()}
    assert (const[0]["lo"], const[1]["hi"]) == (4.5, 5.5)
    assert [const[0]["count"], const[1]["count"]] == [0, 4]


def test_kde_small_case_and_degenerate_inputs(spark):
    rows = {r["i"]: r for r in distribution.gaussian_kde(_values(spark, [1, 2, 3, 4]), 3).collect()}
    assert rows[0]["density"] == pytest.approx(0.175945, abs=1e-6)
    assert rows[1]["density"] == pytest.approx(0.241865, abs=1e-6)
    assert rows[2]["density"] == pytest.approx(0.175945, abs=1e-6)
    one = distribution.gaussian_kde(_values(spark, [7]), 500).collect()
    assert len(one) == 500 and all(r["density"] is None for r in one)
    const = distribution.gaussian_kde(_values(spark, [3, 3, 3]), 500).collect()
    assert all(r["density"] is None and r["x"] == 3.0 for r in const)
    assert distribution.gaussian_kde(_values(spark, []), 500).count() == 0
