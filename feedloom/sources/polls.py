"""Feed polls: one row per fetch of a registered feed.

A poll can be delivered more than once (identical rows under one ``poll_id``)
and some arrive late. These operators remove repeats and describe arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.sources.order import running_max_before, with_positions


def unique_polls(polls_in_order: DataFrame) -> DataFrame:
    """One row per poll: first arrival position, deliveries and lateness.

    ``polls_in_order`` carries ``_file`` and ``_row`` (see
    ``tables.read_in_table_order``). ``late`` is true when a row stored before
    the poll's first occurrence has a later ``polled_at``.
    """
    narrow = polls_in_order.select("poll_id", "blogsource", "polled_at", "http_status", "_file", "_row")
    placed = running_max_before(with_positions(narrow, "arrival"), "polled_at", "_seen_max")
    first = F.min_by(F.struct("arrival", "blogsource", "polled_at", "http_status", "_seen_max"), F.col("arrival"))
    return (
        placed.groupBy("poll_id")
        .agg(first.alias("f"), F.count(F.lit(1)).cast("int").alias("deliveries"))
        .select(
            "poll_id", "f.blogsource", "f.polled_at", "f.http_status", "f.arrival", "deliveries",
            F.coalesce(F.col("f._seen_max") > F.col("f.polled_at"), F.lit(False)).alias("late"),
        )
    )
