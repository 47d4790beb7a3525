import corpus_pipeline
from reviewlake.llm.storage import stored


def test_stages_keep_the_columns_and_shard_every_document(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage")
        counts.append(docs.count())
        assert docs.columns == columns + ["shard"] * (name == "sharding")
    assert counts[0] > counts[1] > counts[2] >= counts[3] > counts[5] // 2 > 0
    assert counts[4] == counts[5] and docs.filter("shard IS NULL OR shard < 0 OR shard > 39").count() == 0


def test_stages_take_an_empty_table(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables_dir).count() == 0


def test_repeated_and_missing_ids_lose_no_text(spark, data_root):
    own = {name: " ".join(f"{name}{k * k % 61}" for k in range(40)) for name in "abcde"}
    rows = [(1, own["a"]), (2, own["a"] + " x"), (2, own["b"]), (None, own["c"]), (None, own["c"]), (None, own["d"]), (5, own["e"]), (5, own["e"])]
    docs = spark.createDataFrame([(*r, 0.5, "en") for r in rows], "doc_id long, text string, toxicity double, lang string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted({r.text.split()[0][0] for r in kept}) == list("abcde") and len(kept) == 5
    labelled = corpus_pipeline.drop_toxic(spark, docs, f"{data_root}/sf0.001")
    assert labelled.columns == docs.columns and {r.toxicity for r in labelled.collect()} == {0.5}
