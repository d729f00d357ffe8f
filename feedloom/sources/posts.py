"""The stored table: post rows keyed by ``(guid, timest)`` and counter rows.

Counter rows have ``timest = 0`` and name their source (or ``all``) in
``guid``; post rows have ``timest > 1``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def post_rows(store: DataFrame) -> DataFrame:
    """Post rows, hidden ones included (``timest > 1``)."""
    return store.where(F.col("timest") > 1)


def non_counter_rows(store: DataFrame) -> DataFrame:
    """Every row that is not a counter (``timest != 0``)."""
    return store.where(F.col("timest") != 0)


def counter_rows(store: DataFrame) -> DataFrame:
    """Stored counters as ``name, articlecount, incomplete``.

    ``incomplete`` marks counters written by increments, which lack the
    source and visibility attributes of a recount.
    """
    return store.where(F.col("timest") == 0).select(
        F.col("guid").alias("name"),
        "articlecount",
        (F.col("blogsource").isNull() | F.col("visible").isNull()).alias("incomplete"),
    )


SCAN_COLUMNS = ["guid", "timest", "blogsource", "title", "link", "author", "category", "datestr", "description", "visible"]


def scan_posts(store: DataFrame, columns=SCAN_COLUMNS) -> DataFrame:
    """All non-counter rows with a column list; hidden rows and versions kept."""
    return non_counter_rows(store).select(*columns)


# Expected-result SQL (DuckDB) for the scan.
SCAN_POSTS_SQL = f"SELECT {', '.join(SCAN_COLUMNS)} FROM post_store WHERE timest <> 0"
