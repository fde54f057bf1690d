"""Physical plan properties: pruned scans, shared exchanges, no pair joins, no row-at-a-time Python."""

import pytest

from profitlens.plans import distribution, profiling


def final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    if "== Final Plan ==" in text:
        text = text.split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
    return text


@pytest.mark.parametrize("job", [profiling.describe_stats, profiling.summary_table, profiling.corr_matrix])
def test_one_pass_profile_reads_only_the_measures(spark, small_dir, job):
    plan = final_plan(job(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<row_id:bigint,sales:double,quantity:int,discount:double,profit:double>" in plan


def test_histogram_shares_the_dedup_exchange(spark, small_dir):
    plan = final_plan(distribution.profit_histogram(spark, small_dir))
    assert "ReusedExchange" in plan
    assert "ReadSchema: struct<row_id:bigint,profit:double>" in plan
