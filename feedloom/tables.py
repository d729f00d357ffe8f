"""Explicit schemas of the monitor's tables and a reader for a folder of them.

Every table is read with a declared schema, never inferred. A table lives at
``<folder>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_REGISTRY_LINES = _schema(("line_no", L), ("line", S))

FEED_POLLS = _schema(
    ("poll_id", L), ("blogsource", S), ("url", S), ("polled_at", TS),
    ("http_status", I), ("body", S),
)

ARTICLE_FETCHES = _schema(
    ("url", S), ("fetched_at", TS), ("http_status", I), ("content_type", S), ("html", S),
)

POST_STORE = _schema(
    ("guid", S), ("timest", L), ("blogsource", S), ("title", S), ("description", S),
    ("link", S), ("author", S), ("category", S), ("datestr", S), ("fulltxt", S),
    ("rawhtml", S), ("tag", S), ("lower_tag", S), ("visible", S), ("articlecount", L),
)

SNAPSHOT_FILES = _schema(("path", S), ("snapshot", S), ("body", S), ("written_at", TS))

ENTITY_LEXICON = _schema(("text", S), ("type", S))

SCHEMAS = {
    "feed_registry_lines": FEED_REGISTRY_LINES,
    "feed_polls": FEED_POLLS,
    "article_fetches": ARTICLE_FETCHES,
    "post_store": POST_STORE,
    "snapshot_files": SNAPSHOT_FILES,
    "entity_lexicon": ENTITY_LEXICON,
}

# Columns of a stored post, in record order.
POST_COLUMNS = [
    "guid", "timest", "blogsource", "title", "description", "link", "author",
    "category", "datestr", "fulltxt", "rawhtml", "tag", "lower_tag", "visible",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_in_table_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the file and row position of every row.

    ``_file`` and ``_row`` locate the row in storage; together they give the
    table order without a global sort (see ``sources.order.table_positions``).
    """
    return (
        read_table(spark, folder, name)
        .withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_row", F.col("_metadata.row_index"))
    )
