"""The incremental core of an ingest run: which entries are new, which row
survives when a key repeats, which page belongs to each post, and the record
that is stored.

Entries are matched to stored posts on the exact guid string across sources,
only inside the lookback window; an entry whose guid is stored only with an
older time becomes a second version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom import params
from feedloom.functions import dates, text
from feedloom.operators import entries as E
from feedloom.sources import feeds
from feedloom.sources.posts import post_rows

MISSING, OK = "missing", "ok"


def known_guids(store: DataFrame, as_of: int = params.DEFAULT_AS_OF, days=1, visible_only: bool = True) -> DataFrame:
    """Distinct guids of stored posts inside the lookback window."""
    rows = post_rows(store).where(F.col("timest") > F.lit(params.cutoff(as_of, days)))
    if visible_only:
        rows = rows.where(F.col("visible") == "y")
    return rows.select("guid").distinct()


def new_entries(parsed: DataFrame, store: DataFrame, as_of: int = params.DEFAULT_AS_OF, days=1) -> DataFrame:
    """Fresh valid entries whose guid is not stored inside the lookback.

    Hidden posts count as stored, so a hidden post is not ingested again. The
    known set is bounded by the lookback window; it is broadcast when its size
    allows and shuffled otherwise.
    """
    known = known_guids(store, as_of, days, visible_only=False)
    fresh = E.fresh(E.valid_entries(parsed), as_of, days)
    return fresh.join(known, "guid", "left_anti")


def _registry_rank(rows: DataFrame, feeds_df: DataFrame) -> DataFrame:
    ranks = feeds_df.select("blogsource", F.col("line_no").alias("_line"))
    return rows.join(ranks, "blogsource", "left").withColumn("_line", F.coalesce("_line", F.lit(-1)))


def last_write_wins(rows: DataFrame, feeds_df: DataFrame, keep=None) -> DataFrame:
    """One row per ``(guid, timest)``: the later registry line wins, then the
    later poll time, the larger poll id and the larger entry position.

    A two-phase ``max_by`` aggregate, so repeated keys combine inside each map
    task before the shuffle.
    """
    keep = keep or [c for c in rows.columns if c not in ("guid", "timest")]
    ranked = _registry_rank(rows, feeds_df)
    order = F.struct("_line", "polled_at", "poll_id", "entry_pos")
    winner = F.max_by(F.struct(*keep), order)
    return ranked.groupBy("guid", "timest").agg(winner.alias("w")).select("guid", "timest", "w.*")


def latest_pages(fetches: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """The latest successful fetch of every URL: ``url, fetched_at, html``.

    With ``links``, only URLs among them are considered, so a batch touches
    only the pages of its own posts.
    """
    ok = fetches.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    if links is not None:
        ok = ok.join(links.select(F.col("link").alias("url")).distinct(), "url", "left_semi")
    latest = F.max_by(F.struct("fetched_at", "html"), F.col("fetched_at"))
    return ok.groupBy("url").agg(latest.alias("p")).select("url", "p.fetched_at", "p.html")


def attach_pages(posts: DataFrame, fetches: DataFrame) -> DataFrame:
    """Each post with the HTML of its link's latest successful fetch, or
    ``page_status = 'missing'`` when there is none."""
    pages = latest_pages(fetches, posts.select("link"))
    return (
        posts.join(pages, posts["link"] == pages["url"], "left")
        .drop("url")
        .withColumn("page_status", F.when(F.col("fetched_at").isNull(), F.lit(MISSING)).otherwise(F.lit(OK)))
    )


def posts_with_page(posts: DataFrame, fetches: DataFrame) -> DataFrame:
    """The posts that an ingest stores: those whose link was fetched successfully. No page is read."""
    fetched = fetches.where((F.col("http_status") == 200) & F.col("html").isNotNull()).select(F.col("url").alias("link"))
    return posts.join(fetched, "link", "left_semi")


def record_columns() -> list:
    """The stored record built from an entry row (see ``functions.text``)."""
    return [
        "guid", "timest", "blogsource",
        text.clean_title(F.col("title")).alias("title"),
        text.clean_description(F.col("description")).alias("description"),
        "link",
        text.default_author(F.col("author")).alias("author"),
        text.join_categories(F.col("terms")).alias("category"),
        dates.format_datestr(F.col("timest")).alias("datestr"),
        F.lit("y").alias("visible"),
    ]


ENTRY_KEEP = ["blogsource", "poll_id", "entry_pos", "polled_at", "link", "title", "description", "author", "terms"]


def build_post_records(parsed: DataFrame, feeds_df: DataFrame) -> DataFrame:
    """Every valid entry of every poll as a stored record, one per key."""
    survivors = last_write_wins(E.valid_entries(parsed), feeds_df, ENTRY_KEEP)
    return survivors.select(*record_columns())


UPSERT_COLUMNS = ["guid", "timest", "blogsource", "title", "description", "link", "author", "category", "datestr", "visible"]


def upsert_posts(stored: DataFrame, new_rows: DataFrame, columns=UPSERT_COLUMNS) -> DataFrame:
    """New rows replace stored rows of the same key; other stored rows stay."""
    kept = post_rows(stored).join(new_rows.select("guid", "timest"), ["guid", "timest"], "left_anti")
    return kept.select(*columns).unionByName(new_rows.select(*columns))


def edited_entries(parsed: DataFrame, store: DataFrame, as_of: int = params.DEFAULT_AS_OF, days=1) -> DataFrame:
    """Entry versions whose guid is stored with another time, and what the
    lookback rule does with them: ``new_version``, ``ignored_recent`` or ``stale``."""
    keys = E.valid_entries(parsed).select("guid", "timest").distinct()
    # One row per stored guid (a two-phase aggregate), so a guid with many
    # versions joins once per entry key instead of once per stored version.
    stored = post_rows(store).groupBy("guid").agg(F.min("timest").alias("_lo"), F.max("timest").alias("prev_timest"))
    other_time = (F.col("_lo") != F.col("timest")) | (F.col("prev_timest") != F.col("timest"))
    versions = keys.join(stored, "guid").where(other_time).select("guid", "timest", "prev_timest")
    known = known_guids(store, as_of, days, visible_only=False).withColumn("_known", F.lit(True))
    is_fresh = F.col("timest") > F.lit(params.cutoff(as_of, days))
    return versions.join(known, "guid", "left").select(
        "guid", "timest", "prev_timest",
        F.when(~is_fresh, F.lit("stale"))
        .when(F.col("_known").isNull(), F.lit("new_version"))
        .otherwise(F.lit("ignored_recent")).alias("outcome"),
    )


def cross_feed_entries(parsed: DataFrame, feeds_df: DataFrame) -> DataFrame:
    """Entry keys carried by two or more registry names, and the winning name."""
    valid = E.valid_entries(parsed)
    names = (
        valid.groupBy("guid", "timest")
        .agg(F.sort_array(F.collect_set("blogsource")).alias("names"))
        .where(F.size("names") > 1)
    )
    winners = last_write_wins(valid.join(names.select("guid", "timest"), ["guid", "timest"], "left_semi"), feeds_df, ["blogsource"])
    return names.join(winners, ["guid", "timest"]).select("guid", "timest", "names", F.col("blogsource").alias("winner"))


def feed_run_report(parsed: DataFrame, store: DataFrame, as_of: int = params.DEFAULT_AS_OF, days=1) -> DataFrame:
    """Per well-formed poll: entries seen, whether any was new, and one
    ``source title guid`` line per new entry in feed order."""
    docs = feeds.documents(parsed).where(F.col("kind").isin(feeds.RSS, feeds.ATOM))
    fresh_new = new_entries(parsed, store, as_of, days)
    line = F.concat_ws(" ", F.col("blogsource"), text.clean_title(F.col("title")), F.col("guid"))
    lines = fresh_new.groupBy("poll_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("entry_pos", line.alias("l")))), lambda x: x["l"]).alias("new_lines")
    )
    return docs.join(lines, "poll_id", "left").select(
        "poll_id", "blogsource", F.col("n_entries").cast("int").alias("entries_seen"),
        F.coalesce(F.size("new_lines") > 0, F.lit(False)).alias("any_new"),
        F.coalesce("new_lines", F.array().cast("array<string>")).alias("new_lines"),
    )


def poll_health(polls: DataFrame, parsed: DataFrame, feeds_df: DataFrame) -> DataFrame:
    """Per registered feed: polls, successes, 304s, failures, unparsable bodies,
    the last good poll and the entries seen over good polls."""
    kinds = feeds.documents(parsed).select("poll_id", "kind", "n_entries")
    distinct = polls.select("poll_id", "blogsource", "polled_at", "http_status").dropDuplicates(["poll_id"])
    joined = distinct.join(kinds, "poll_id", "left")
    good = (F.col("http_status") == 200) & F.col("kind").isin(feeds.RSS, feeds.ATOM)
    stats = joined.groupBy("blogsource").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(good).alias("ok"),
        F.count_if(F.col("http_status") == 304).alias("not_modified"),
        F.count_if((F.col("http_status") != 200) & (F.col("http_status") != 304)).alias("failed"),
        F.count_if((F.col("http_status") == 200) & ~F.coalesce(good, F.lit(False))).alias("bad_body"),
        F.max(F.when(good, F.col("polled_at"))).alias("last_ok_at"),
        F.sum(F.when(good, F.col("n_entries")).otherwise(0)).alias("entries"),
    )
    zero = F.lit(0).cast("bigint")
    return feeds_df.select("blogsource").join(stats, "blogsource", "left").select(
        "blogsource",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("polls", "ok", "not_modified", "failed", "bad_body")],
        "last_ok_at",
        F.coalesce(F.col("entries").cast("bigint"), zero).alias("entries"),
    )


# Expected-result SQL (DuckDB) for the known guids with the default clock and lookback.
KNOWN_GUIDS_SQL = f"""SELECT DISTINCT guid FROM post_store
WHERE timest > 1 AND timest > {params.DEFAULT_AS_OF - params.SECONDS_PER_DAY} AND visible = 'y'"""
