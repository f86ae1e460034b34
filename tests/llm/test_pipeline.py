import corpus_pipeline
from rinkcast.session import stash


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    text = lambda k: " ".join(f"word{(i * k) % 97}" for i in range(1, 80))
    leak = "which of these seven rivers flows north past the old granite harbour wall"
    # The credential is made up.
    texts = [text(3), text(3), text(5) + " password=hunter2222", text(7) + " " + leak, text(11), None, "", "123"]
    rows = [(i, t, "en", 0) for i, t in enumerate(texts)]
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, lang string, row int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stash(stage(spark, docs, str(tmp_path)), "test")
        assert after.columns == docs.columns, name
        docs = after
    found = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert docs.count() == 3 and set(found) - {0, 1} == {2, 4}
    assert found[2] == text(5) + " [SECRET]" and found[4] == text(11)
    assert corpus_pipeline.encode(spark, docs, str(tmp_path)).count() == 3
