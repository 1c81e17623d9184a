"""The pipeline over the small tables: every stage follows from the one before."""

import corpus_pipeline


def test_stages_follow_each_other(spark, data_dir, work_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, texts = docs.columns, {row.text for row in docs.collect()}
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{work_dir}/{number}")
        docs = spark.read.parquet(f"{work_dir}/{number}")
        assert docs.columns[: len(columns)] == columns
        assert {row.text for row in docs.select("text").collect()} <= texts
    assert {"shard", "shard_bytes"} <= set(docs.columns)
    assert not docs.isEmpty()


def test_rows_that_come_from_no_file_have_places_too(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, None, None), (2, None, None)], "doc_id long, text string, position string")
    sharded = corpus_pipeline.shard(spark, docs, "")
    assert [r.doc_id for r in sharded.orderBy("position").collect()] == [1, 2, 2]
    assert corpus_pipeline.shard(spark, docs.limit(0), "").isEmpty()
