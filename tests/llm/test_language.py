"""Language samples. All texts are made up for the tests."""

from pyspark.sql import functions as F

from feedloom.llm.language import labelled_excerpts


def test_copies_do_not_thin_out_the_sample(spark):
    copies = spark.range(20000).select(F.concat(F.lit("text "), F.col("id") % 5).alias("text"), F.lit("en").alias("lang"))
    others = spark.range(300).select(F.concat(F.lit("texte "), "id").alias("text"), F.lit("fr").alias("lang"))
    texts, labels = labelled_excerpts(copies.union(others), per_label=100)
    assert sorted(t for t, x in zip(texts, labels, strict=True) if x == "en") == [f"text {i}" for i in range(5)]
    assert labels.count("fr") == len(set(texts)) - 5 == 100
