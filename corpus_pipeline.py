"""From raw documents to packed training sequences, one written stage after the other.

Each stage takes the documents that the stage before it kept. A document
without an id cannot be named by a decision and stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import contamination, language, packing, secret_scan, shingle_join
from feedloom.llm.queries import table, tokenizer_file
from feedloom.session import run_dir


SENT_IDS = 1_000_000  # ids sent to all tasks at most; more are joined by a shuffle


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not among the dropped ones. Their texts stay where they are unless very many go."""
    folder = run_dir(docs.sparkSession, "dropped-documents")
    dropped.select("doc_id").distinct().write.parquet(folder)
    ids = docs.sparkSession.read.parquet(folder)
    return docs.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; those without one (no text, no letters) go."""
    model = language.train(*language.labelled_excerpts(docs))
    found = language.identify_languages(docs, model)
    return without(docs, found.where(F.col("lang_pred") == language.UNDETERMINED))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    return without(docs, shingle_join.link_documents(docs).where("doc_id != component_id"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no benchmark passage contaminates."""
    found = contamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))
    return without(docs, found.where("contaminated"))


def free_of_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a placeholder for every credential."""
    clean = secret_scan.redact_secrets(docs, secret_scan.train(*secret_scan.made_up_findings()))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", free_of_benchmarks),
    ("secrets", free_of_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs, folder = table(spark, sf_dir, "documents"), run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
