"""How feeds behave over time: posts per day, missed entries, rising tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom import params
from feedloom.functions import dates
from feedloom.functions.text import strip_unicode_space
from feedloom.sources.order import ranked_within
from feedloom.sources.posts import post_rows


def feed_activity(store: DataFrame, as_of: int = params.DEFAULT_SNAPSHOT_AS_OF) -> DataFrame:
    """Posts per source and UTC day, days without any included, and the days since the last one.

    A source's days run from its first post to its last one or to ``as_of``.
    """
    daily = post_rows(store).where("blogsource is not null").groupBy("blogsource", dates.utc_day(F.col("timest")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"))
    spans = daily.groupBy("blogsource").agg(F.min("day").alias("first"), F.greatest(F.max("day"), dates.utc_day(F.lit(as_of))).alias("last"))
    calendar = spans.select("blogsource", F.explode(F.sequence("first", "last")).alias("day"))
    # One row per day: a source's window is as long as the calendar.
    before = Window.partitionBy("blogsource").orderBy("day")
    latest = F.last(F.when(F.col("posts").isNotNull(), F.col("day")), ignorenulls=True).over(before)
    return calendar.join(daily, ["blogsource", "day"], "left").select(
        "blogsource", "day", F.coalesce("posts", F.lit(0)).alias("posts"), F.date_diff("day", latest).alias("days_since_last"))


def feed_gaps(entries: DataFrame) -> DataFrame:
    """Polls that share no entry with the poll of the same URL before them.

    ``entries`` are parsed feed entries. Posts that came and went between two
    such polls may never have been seen.
    """
    seen = entries.where("guid != ''").select("poll_id", "url", "blogsource", "polled_at", "guid").distinct()
    polls = seen.groupBy("poll_id", "url", "blogsource", "polled_at").agg(F.count(F.lit(1)).cast("int").alias("entries"))
    ranked = ranked_within(polls, ["url"], ["polled_at", "poll_id"], "rank")
    before = ranked.select("url", (F.col("rank") + 1).alias("rank"), F.col("poll_id").alias("prev_poll_id"), F.col("polled_at").alias("prev_polled_at"))
    pairs = ranked.join(before, ["url", "rank"])
    guids = seen.select("poll_id", "guid")
    common = pairs.select("poll_id", "prev_poll_id").join(guids, "poll_id").join(guids.toDF("prev_poll_id", "guid"), ["prev_poll_id", "guid"], "left_semi")
    return pairs.join(common.select("poll_id"), "poll_id", "left_anti").select(
        "poll_id", "url", "blogsource", "polled_at", "prev_poll_id", "prev_polled_at", "entries")


def tag_trends(store: DataFrame) -> DataFrame:
    """Posts per tag and week against the week before, ranked by rise.

    Versions of a post in one week count once. A tag that vanishes has one
    more row, with no posts.
    """
    tags = post_rows(store).where("lower_tag != 'none'").select(
        "guid", F.to_date(F.date_trunc("week", dates.utc_day(F.col("timest")))).alias("week"), F.explode(F.split("lower_tag", ",")).alias("tag"))
    tags = tags.withColumn("tag", strip_unicode_space(F.col("tag"))).where("tag != ''")
    weekly = tags.distinct().groupBy("week", "tag").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")
    both = weekly.select("week", "tag", F.col("n").alias("posts"), none.alias("prev_posts")).union(
        weekly.select(F.date_add("week", 7), "tag", none, "n"))
    summed = both.groupBy("week", "tag").agg(F.sum("posts").alias("posts"), F.sum("prev_posts").alias("prev_posts"))
    return ranked_within(summed, ["week"], [(F.col("posts") - F.col("prev_posts")).desc(), F.desc("posts"), F.col("tag")], "rank").select(
        "week", "tag", "posts", "prev_posts", "rank")


# Expected-result SQL (DuckDB) for the default parameters.
FEED_ACTIVITY_SQL = f"""WITH daily AS (
    SELECT blogsource, CAST(epoch_ms(timest * 1000) AS DATE) AS day, count(*) AS posts
    FROM post_store WHERE timest > 1 AND blogsource IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT blogsource, CAST(unnest(generate_series(min(day), greatest(max(day),
           CAST(epoch_ms({params.DEFAULT_SNAPSHOT_AS_OF}000) AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM daily GROUP BY blogsource
)
SELECT c.blogsource, c.day, coalesce(d.posts, 0) AS posts,
       CAST(c.day - (SELECT max(e.day) FROM daily e WHERE e.blogsource = c.blogsource AND e.day <= c.day) AS INTEGER) AS days_since_last
FROM calendar c LEFT JOIN daily d USING (blogsource, day)"""

TAG_TRENDS_SQL = """WITH tags AS (
    SELECT guid, CAST(date_trunc('week', epoch_ms(timest * 1000)) AS DATE) AS week, trim(unnest(string_split(lower_tag, ','))) AS tag
    FROM post_store WHERE timest > 1 AND lower_tag <> 'none'
), weekly AS (
    SELECT week, tag, count(DISTINCT guid) AS n FROM tags WHERE tag <> '' GROUP BY ALL
), summed AS (
    SELECT week, tag, CAST(sum(posts) AS BIGINT) AS posts, CAST(sum(prev) AS BIGINT) AS prev_posts
    FROM (SELECT week, tag, n AS posts, 0 AS prev FROM weekly
          UNION ALL SELECT CAST(week + INTERVAL 7 DAY AS DATE), tag, 0, n FROM weekly) GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY week ORDER BY posts - prev_posts DESC, posts DESC, tag) AS INTEGER) AS rank FROM summed"""
