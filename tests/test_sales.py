"""Sales jobs against SQL and small hand-made cases."""

from collections import Counter
import datetime as dt
from itertools import combinations
import math

import pytest
from pyspark.sql import functions as F

from profitlens.operators import baskets, breakdown, forecast
from profitlens.plans import sales, stated_sql
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["profit_drilldown", "customer_value_scores"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sales_job_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches(getattr(sales, name)(spark, data_dir), data_dir, stated_sql.statement(name), rel=1e-8, abs_tol=1e-7)


def test_scores_of_ties_few_rows_and_none(spark):
    rows = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 7.0)], "k int, v double")
    got = {r["k"]: r["s"] for r in breakdown.rank_scores(rows, {"v": "s"}).collect()}
    assert got == {1: 1, 2: 1, 3: 1 + 5 * 2 // 3}
    assert breakdown.rank_scores(rows.limit(0), {"v": "s"}).count() == 0


def test_drilldown_of_no_lines_is_empty(spark):
    empty = spark.createDataFrame([], "a string, b string, v double")
    assert breakdown.drilldown(empty, ["a", "b"], {"v": F.sum("v")}).count() == 0


def _by_hand(orders, fewest):
    counts = Counter()
    for order in orders:
        for size in range(1, len(order) + 1):
            counts.update(combinations(sorted(order), size))
    return {
        (left, also): (n, n / counts[left], n / counts[left] / (counts[(also,)] / len(orders)))
        for found, n in counts.items() if n >= fewest and len(found) > 1
        for also in found for left in [tuple(x for x in found if x != also)]
    }


def test_bought_together_equals_counting_all_sets(spark):
    orders = [["a", "b", "c", "é"], ["b", "a", "c"], ["a", "b"], ["d"], ["a", "é", "b", "c"], ["d", "e"], ["Z", "d", "e"]]
    df = spark.createDataFrame([(o,) for o in orders], "items array<string>")
    got = {(tuple(r["bought"]), r["also"]): (r["orders"], r["confidence"], r["lift"]) for r in baskets.bought_together(df).collect()}
    want = _by_hand(orders, 2)
    assert set(got) == set(want) and len(got) > 20
    for key, values in want.items():
        assert all(math.isclose(a, b) for a, b in zip(got[key], values))
    assert baskets.bought_together(df.limit(1)).count() == 0


def test_many_groups_of_baskets_give_the_same_rules(spark, monkeypatch):
    df = spark.createDataFrame([([f"p{i % 3}", f"p{3 + i % 5}", "p9"],) for i in range(60)], "items array<string>")
    few = sorted(baskets.bought_together(df).collect())
    monkeypatch.setattr(baskets, "BASKETS_IN_TASK", 2)
    assert sorted(baskets.bought_together(df).collect()) == few and len(few) > 20


def test_pairs_bought_together_match_a_self_join(spark, odd_dir):
    got = {(r["bought"][0], r["also"]): r["orders"] for r in sales.products_bought_together(spark, odd_dir).where("size(bought) = 1").collect()}
    lines = spark.read.parquet(f"{odd_dir}/order_lines.parquet").select("order_code", "product_code").distinct()
    other = lines.select("order_code", F.col("product_code").alias("also"))
    n = lines.select("order_code").distinct().count()
    pairs = lines.join(other, "order_code").where("product_code != also").groupBy("product_code", "also").count()
    assert got == {(a, b): k for a, b, k in pairs.where(F.col("count") >= max(2, math.ceil(n / 10_000))).collect()}


def test_forecasts_add_up_and_beat_repeating_last_year(spark, test_data_root):
    table = sales.monthly_profit_forecast(spark, f"{test_data_root}/sf0.01").collect()
    by = {(r["level"], r["category"], r["sub_category"], r["month"]): r for r in table}
    months = sorted({r["month"] for r in table})
    assert len(by) == len(table) == 24 * (1 + 3 + 15) and all(r["forecast"] is not None for r in table)
    for month in months:
        for column in ("actual", "forecast"):
            parts = {level: math.fsum(r[column] or 0 for r in table if r["level"] == level and r["month"] == month) for level in ("total", "category", "sub_category")}
            assert parts["total"] == pytest.approx(parts["category"]) == pytest.approx(parts["sub_category"])
    total = {r["month"]: r for r in table if r["level"] == "total"}
    lines = spark.read.parquet(f"{test_data_root}/sf0.01/order_lines.parquet").dropDuplicates(["row_id"]).where("NOT isnan(profit)")
    sums = {r[0]: r[1] for r in lines.groupBy(F.trunc("order_date", "month")).agg(F.sum("profit")).collect()}
    past = [m for m in months if total[m]["actual"] is not None]
    assert len(past) == 12 and all(total[m]["actual"] == pytest.approx(sums[m]) for m in past)
    naive = sum(abs(sums[m] - sums[m.replace(year=m.year - 1)]) for m in past)
    assert sum(abs(sums[m] - total[m]["forecast"]) for m in past) <= 1.2 * naive


def test_forecasts_know_only_earlier_months(spark):
    days = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(30)]
    def run(last):
        rows = [("a", d, 10.0 + i) for i, d in enumerate(days[:-1])] + [("a", days[-1], last), ("b", days[3], 5.0)]
        got = forecast.forecast_levels(spark.createDataFrame(rows, "kind string, month date, v double"), ["kind"], "v").collect()
        return {(r["level"], r["kind"], r["month"]): r["forecast"] for r in got}
    one, other = run(1.0), run(1e6)
    assert {k: v for k, v in one.items() if k[2] <= days[-1]} == {k: v for k, v in other.items() if k[2] <= days[-1]}
    assert one[("total", None, dt.date(2023, 1, 1))] != other[("total", None, dt.date(2023, 1, 1))]
    short = forecast.forecast_levels(spark.createDataFrame([("a", days[0], 6.0)], "kind string, month date, v double"), ["kind"], "v").where("level = 'total'").orderBy("month").collect()
    assert [r["forecast"] for r in short] == [0.0] * 12 + [6.0] * 12 and short[11]["actual"] == 6.0
    assert forecast.forecast_levels(spark.createDataFrame([], "kind string, month date, v double"), ["kind"], "v").count() == 0
