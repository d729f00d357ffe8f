"""The stages one after the other, on small made-up documents and on a whole table."""

import corpus_pipeline
from feedloom.llm import secret_scan


def test_stages(spark, tmp_path):
    words = [f"word{i}" for i in range(300)]
    item, secret = " ".join(f"item{i}" for i in range(20)), "password = hunter2hunter2"  # made up
    rows = [
        (1, " ".join(words[:100]), "en"), (2, " ".join(words[:99]), "en"), (3, " ".join(words[:99]), None), (4, f"Some words {item}", "en"),
        (5, " ".join(words[150:]) + f" {secret}.", "en"), (6, None, "en"), (7, "123 456", "en"), (8, "", None), (None, "no id here", "en"),
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'s' as source", "cast(length(text) as long) as n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append(sorted((r.doc_id or 0) for r in docs.collect()))
    assert kept == [[0, 1, 2, 3, 4, 5], [0, 1, 4, 5], [0, 1, 5], [0, 1, 5]]
    texts = {r.doc_id: r for r in docs.collect()}
    assert secret not in texts[5].text
    assert secret_scan.PLACEHOLDER in texts[5].text
    assert texts[5].n_chars == len(texts[5].text)
    assert {r.doc_id for r in corpus_pipeline.packed(spark, docs, str(tmp_path)).collect()} == {None, 1, 5}


def test_run(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 100
