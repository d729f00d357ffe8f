"""Entry-level operators: epoch times, validation and the freshness filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom import params
from feedloom.functions import dates, text
from feedloom.sources import feeds

# Reject reasons, in the order the checks run.
MISSING_GUID = "missing_guid"
MISSING_TIME = "missing_time"
MISSING_LINK = "missing_link"
MISSING_TITLE = "missing_title"
MISSING_DESCRIPTION = "missing_description"
BAD_DOCUMENT = "bad_document"
PAGE_MISSING = "page_missing"


def with_epoch(entries: DataFrame) -> DataFrame:
    """Add ``timest``: the entry's date text as UTC epoch seconds, or null."""
    return entries.withColumn("timest", dates.entry_epoch(F.col("updated")))


def reject_reason(guid="guid", timest="timest", link="link", title="title", description="description"):
    """The first failing required-field check, or null for a valid entry."""
    g, t, lk, ti, d = (F.col(c) for c in (guid, timest, link, title, description))
    return (
        F.when(g.isNull() | (g == ""), F.lit(MISSING_GUID))
        .when(t.isNull(), F.lit(MISSING_TIME))
        .when(lk.isNull() | (lk == ""), F.lit(MISSING_LINK))
        .when(ti.isNull(), F.lit(MISSING_TITLE))
        .when(d.isNull(), F.lit(MISSING_DESCRIPTION))
    )


def checked_entries(parsed: DataFrame) -> DataFrame:
    """Every entry of a well-formed feed with ``timest`` and ``reject_reason``."""
    return with_epoch(feeds.entries(parsed)).withColumn("reject_reason", reject_reason())


def validate_entries(parsed: DataFrame, keep=()) -> DataFrame:
    """One row per entry with its reject reason (null when valid), plus one
    ``bad_document`` row per 200 poll whose body is not a well-formed feed.

    ``keep`` names further columns of ``parsed`` to return."""
    is_feed = F.col("kind").isin(feeds.RSS, feeds.ATOM)
    # A feed's own row is none of its entries; any other document has no entries.
    rows = with_epoch(parsed.where(F.col("entry_pos").isNotNull() == is_feed))
    return rows.select(
        "poll_id", "entry_pos", "blogsource", "guid", "timest",
        F.when(is_feed, reject_reason()).otherwise(F.lit(BAD_DOCUMENT)).alias("reject_reason"), *keep,
    )


def valid_entries(parsed: DataFrame) -> DataFrame:
    """Entries that pass every required-field check."""
    return checked_entries(parsed).where(F.col("reject_reason").isNull()).drop("reject_reason")


def fresh(entries: DataFrame, as_of: int, days=1) -> DataFrame:
    """Entries newer than the lookback cutoff (strict); future dates pass."""
    return entries.where(F.col("timest") > F.lit(params.cutoff(as_of, days)))


def fresh_entries(parsed: DataFrame, as_of: int = params.DEFAULT_AS_OF, days=1) -> DataFrame:
    return fresh(valid_entries(parsed), as_of, days).select(
        "poll_id", "entry_pos", "blogsource", "guid", "timest", "link"
    )


def entry_epoch(parsed: DataFrame) -> DataFrame:
    return with_epoch(feeds.entries(parsed)).select("poll_id", "entry_pos", "updated", "timest")


def format_datestr(parsed: DataFrame) -> DataFrame:
    return (
        entry_epoch(parsed)
        .where(F.col("timest").isNotNull())
        .select("poll_id", "entry_pos", "timest", dates.format_datestr(F.col("timest")).alias("datestr"))
    )


def clean_title(parsed: DataFrame) -> DataFrame:
    return feeds.entries(parsed).where(F.col("title").isNotNull()).select(
        "poll_id", "entry_pos", text.clean_title(F.col("title")).alias("title_clean")
    )


def clean_description(parsed: DataFrame, legacy: bool = False) -> DataFrame:
    return feeds.entries(parsed).where(F.col("description").isNotNull()).select(
        "poll_id", "entry_pos",
        text.clean_description(F.col("description"), legacy=legacy).alias("description_clean"),
    )


def default_author(parsed: DataFrame) -> DataFrame:
    return feeds.entries(parsed).select(
        "poll_id", "entry_pos", text.default_author(F.col("author")).alias("author_out")
    )


def join_categories(parsed: DataFrame) -> DataFrame:
    return feeds.entries(parsed).select(
        "poll_id", "entry_pos", text.join_categories(F.col("terms")).alias("category")
    )
