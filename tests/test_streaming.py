"""Streaming jobs checked against their batch counterparts across restarts."""

import math
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from profitlens.operators import cleaning, profile
from profitlens.plans import modelling, stated_sql, whatif
from profitlens.sources.tables import MEASURES, WHATIF_REQUESTS_SCHEMA, order_lines
from profitlens.streaming import order_lines as lines_stream
from profitlens.streaming import whatif as whatif_stream
from tests.oracle import assert_matches


def _land(src_file, folder, start, stop, parts):
    """Write rows [start, stop) of a table as ``parts`` files, in stored order."""
    table = pq.read_table(src_file)
    n = table.num_rows
    lo, hi = int(n * start), int(n * stop)
    step = max(1, math.ceil((hi - lo) / parts))
    for i, off in enumerate(range(lo, hi, step)):
        pq.write_table(table.slice(off, min(step, hi - off)), os.path.join(folder, f"part-{start:.2f}-{i:03d}.parquet"))


def _norm_rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=lambda t: t[0])


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_ingest_resumes_without_loss_or_duplicates(spark, odd_dir, work):
    src, landing = os.path.join(odd_dir, "order_lines.parquet"), os.path.join(work, "landing")
    os.makedirs(landing)
    _land(src, landing, 0.0, 0.5, 3)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")

    def run():
        lines_stream.start_ingest(lines_stream.read_stream(spark, landing, max_files=1), table, ckpt).awaitTermination()

    run()
    first = spark.read.parquet(table).count()
    _land(src, landing, 0.5, 1.0, 3)
    run()
    run()
    got = spark.read.parquet(table)
    assert 0 < first < got.count()
    assert got.select("row_id").distinct().count() == got.count()
    assert _norm_rows(got) == _norm_rows(cleaning.distinct_lines(order_lines(spark, odd_dir)))


def test_running_stats_equal_batch_describe(spark, odd_dir, work):
    src, landing = os.path.join(odd_dir, "order_lines.parquet"), os.path.join(work, "landing")
    os.makedirs(landing)
    table, ckpt = os.path.join(work, "stats"), os.path.join(work, "ckpt")
    for start, stop in ((0.0, 0.6), (0.6, 1.0)):
        _land(src, landing, start, stop, 2)
        lines_stream.start_stats(lines_stream.read_stream(spark, landing, max_files=1), table, ckpt).awaitTermination()
    got = {r["summary"]: r for r in spark.read.parquet(table).collect()}
    want = {r["summary"]: r for r in profile.describe(cleaning.measures_of_lines(order_lines(spark, odd_dir), MEASURES), MEASURES).collect()}
    assert set(got) == set(want)
    for k in want:
        for m in MEASURES:
            assert got[k][m] == pytest.approx(want[k][m], rel=1e-9)


def test_streamed_scores_equal_batch_scores(spark, odd_dir, work):
    src, landing = os.path.join(odd_dir, "whatif_requests.parquet"), os.path.join(work, "landing")
    os.makedirs(landing)
    model = modelling.linear_model(spark, odd_dir)
    table, ckpt = os.path.join(work, "scores"), os.path.join(work, "ckpt")
    for start, stop in ((0.0, 0.3), (0.3, 1.0)):
        _land(src, landing, start, stop, 2)
        stream = lines_stream.read_stream(spark, landing, schema=WHATIF_REQUESTS_SCHEMA)
        whatif_stream.start_scoring(model, stream, whatif.WHATIF_INPUTS, table, ckpt).awaitTermination()
    got = _norm_rows(spark.read.parquet(table))
    assert got == _norm_rows(whatif.whatif_linear_scoring(spark, odd_dir))


def test_daily_totals_are_corrected_across_restarts(spark, odd_dir, work):
    src, landing = os.path.join(odd_dir, "order_lines.parquet"), os.path.join(work, "landing")
    os.makedirs(landing)
    table, ckpt = os.path.join(work, "daily"), os.path.join(work, "ckpt")
    days = []
    with lines_stream.state_on_disk(spark):
        for start, stop in ((0.5, 1.0), (0.0, 0.5), (0.0, 0.1)):  # late lines, then copies only
            _land(src, landing, start, stop, 2)
            lines_stream.start_daily_totals(lines_stream.read_stream(spark, landing, max_files=1), table, ckpt).awaitTermination()
            days.append(lines_stream.read_daily_totals(spark, table).count())
    assert days[0] < days[1] == days[2]
    assert_matches(lines_stream.read_daily_totals(spark, table), odd_dir, stated_sql.statement("daily_profit_stream"))
