import os

import corpus_pipeline


def test_every_stage_takes_effect(spark, documents, test_data_root, odd_texts, prose):
    """Texts made up for the test, with real labels and benchmark passages."""
    folder = os.path.join(test_data_root, "sf0.01")
    benchmark = spark.read.parquet(os.path.join(folder, "benchmark.parquet")).where("length(text) > 150").first().text
    passage = prose(70, 80)
    texts = [(10, prose(10, 90)), (11, prose(10, 90)), (12, f"{prose(12, 60)} {passage}"), (13, f"{prose(13, 60)} {passage}"), (14, f"{prose(14, 60)} {benchmark}"), *odd_texts]
    docs, left = documents(texts), []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        if name != "token_ids":
            assert docs.schema.names == documents([]).schema.names
        docs = docs.persist()
        left.append((name, {r.doc_id for r in docs.collect()}))
        if name == "repeated_passages":
            by_id = {r.doc_id: r.text for r in docs.collect()}
            assert by_id[12].startswith(prose(12, 60)) and passage[:60] not in by_id[12] and by_id[10] == prose(10, 90)
    found = dict(left)
    assert found["toxicity"] == {i for i, _ in texts}
    assert found["near_duplicates"] == {None, 1, 3, 4, 5, 6, 7, 8, 10, 12, 13, 14}
    assert found["benchmark_leaks"] == found["token_ids"] == found["near_duplicates"] - {14}


def test_run_over_a_whole_folder(spark, small_dir):
    result = corpus_pipeline.run(spark, small_dir)
    assert result.where("restored").count() == result.count() > 50


def test_run_without_documents(spark, small_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
