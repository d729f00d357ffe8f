"""Taking over the old stored table: posts with real text and fresh tags, and counters apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions import text as X
from feedloom.operators import entities
from feedloom.plans.store import write_posts_table
from feedloom.sources.posts import counter_rows, non_counter_rows
from feedloom.tables import POST_COLUMNS


def migrate_posts(store: DataFrame, lexicon: DataFrame, out: str) -> DataFrame:
    """Write the posts of the old table to ``out/posts``, by day, and its counters to ``out/counts``; returns the posts.

    Texts that were stored as printed bytes become the text that they stand
    for, and tags are detected again in it. All else is copied, hidden posts
    and earlier versions included.
    """
    spark = store.sparkSession
    counter_rows(store).select(F.col("name").alias("blogsource"), "articlecount").write.parquet(f"{out}/counts")
    decoded = non_counter_rows(store).select(*POST_COLUMNS).withColumn("fulltxt", X.printed_bytes(F.col("fulltxt"))).drop("tag", "lower_tag")
    decoded.write.parquet(f"{out}/staging/decoded")
    decoded = spark.read.parquet(f"{out}/staging/decoded")
    texts = decoded.select("guid", "timest", X.tagging_text(F.col("title"), F.col("fulltxt")).alias("tagging_text"))
    tags = entities.entity_tags(decoded, entities.detect_entities(texts, lexicon))
    return write_posts_table(decoded.join(tags, ["guid", "timest"]).select(*POST_COLUMNS), f"{out}/posts").select(*POST_COLUMNS)
