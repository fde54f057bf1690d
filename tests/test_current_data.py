"""Jobs read the table as it is now, whether it is one file or a folder of part files."""

from pyspark.sql import functions as F

from profitlens.plans import modelling, streams
from profitlens.session import table_path
from profitlens.sources.export_lines import split_fields


def test_growing_folder_table(spark, small_dir, tmp_path):
    lines = spark.read.parquet(table_path(small_dir, "order_lines")).repartition(3)
    table = f"file:{tmp_path}/order_lines.parquet"
    lines.where("row_id % 2 = 0").write.parquet(table)
    before = modelling.exact_split(spark, f"file:{tmp_path}").count()
    lines.where("row_id % 2 = 1").write.mode("append").parquet(table)
    assert modelling.exact_split(spark, f"file:{tmp_path}").count() == modelling.clean_lines(spark, small_dir).count() > before
    ingested = streams.order_lines_stream_ingest(spark, f"file:{tmp_path}")
    assert ingested.count() == lines.select("row_id").distinct().count()


def test_quotes_are_read_from_the_left(spark):
    """Broken lines made up for the test."""
    long = '"' + '""' * 100_000 + '"'
    cases = {'a,"b,c",d': 3, 'a,b,"c,d': 3, '"a,b,c': 1, 'a,"b,c': 2, 'a,b,c"': 3, "a,": 2, f"a,{long},b": 3, '"",': 2}
    rows = spark.createDataFrame([(line,) for line in cases], "line string").select("line", F.size(split_fields(F.col("line"))).alias("n"))
    assert {r.line: r.n for r in rows.collect()} == cases
