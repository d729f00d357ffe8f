"""Articles whose main text changed between two fetches of their page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions import html as H
from feedloom.operators.content import main_content
from feedloom.sources.order import ranked_within


def page_versions(fetches: DataFrame) -> DataFrame:
    """``url, fetched_at, method, digest`` of every successful fetch, ``digest`` being that of its main text.

    The text is reduced to its digest where the page is read, so no page is moved.
    """
    good = fetches.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    text = H.html_to_text(F.col("rawhtml"))
    return main_content(good).select("url", "fetched_at", "method", F.sha2(text, 256).alias("digest")).dropDuplicates(["url", "fetched_at"])


def page_revisions(fetches: DataFrame) -> DataFrame:
    """Every successful fetch whose main text differs from that of the one before it.

    Changes in the markup, or outside the main content, don't count. A change
    that is undone later is two revisions.
    """
    ranked = ranked_within(page_versions(fetches), ["url"], ["fetched_at"], "version")
    before = ranked.select("url", (F.col("version") + 1).alias("version"), F.col("fetched_at").alias("prev_fetched_at"),
                           F.col("method").alias("prev_method"), F.col("digest").alias("prev_digest"))
    return ranked.join(before, ["url", "version"]).where("digest != prev_digest").select(
        "url", "fetched_at", "prev_fetched_at", "prev_method", "method")
