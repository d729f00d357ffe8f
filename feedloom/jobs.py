"""Jobs: each query of the engine as a function of a session and a folder of tables.

Every job reads the tables it needs from ``folder`` with their declared
schemas and returns a DataFrame; jobs with sinks write under the cluster's
shared checkpoint folder (see ``session.run_dir``) and return what they wrote.
Parameters default to the values the monitor's operators document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import params
from feedloom.operators import activity, content, counts, entities, ingest, publish, reads, revisions, search
from feedloom.operators import entries as E
from feedloom.plans import ingest as plan
from feedloom.plans import migrate
from feedloom.plans import runs as schedule
from feedloom.plans import store as posts_table
from feedloom.session import run_dir
from feedloom.sources import feeds, fetch, polls, registry, snapshots
from feedloom.sources import posts as P
from feedloom.tables import read_in_table_order, read_table


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _parsed(spark, folder):
    return feeds.parse_polls(_t(spark, folder, "feed_polls"))


def _parsed_once(spark, folder):
    """The parsed polls as a written copy, for jobs that go over them several times."""
    return plan.stage_table(_parsed(spark, folder), run_dir(spark, "parsed"))


def _feeds(spark, folder):
    return registry.read_feed_registry(_t(spark, folder, "feed_registry_lines"))


def _store(spark, folder):
    return _t(spark, folder, "post_store")


# Sources -------------------------------------------------------------------

def read_feed_registry(spark: SparkSession, folder: str, file: str | None = None) -> DataFrame:
    """The feed list: one row per feed name with the URL and line number of its last line.

    ``file`` is a text file to read the list from instead of the table.
    """
    return registry.read_feed_registry(registry.read_registry_file(spark, file)) if file else _feeds(spark, folder)


def registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed names listed with several URLs, and URLs that several names point to."""
    return registry.registry_conflicts(_t(spark, folder, "feed_registry_lines"))


def unique_polls(spark: SparkSession, folder: str) -> DataFrame:
    """One row per poll: where it first arrived, how often it was delivered, and whether it came late."""
    return polls.unique_polls(read_in_table_order(spark, folder, "feed_polls"))


def parse_feed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of every well-formed RSS or Atom poll, with its raw fields.

    Polls with another body are written beside them as rejects with a reason.
    """
    rows = feeds.entries_and_rejects(_parsed(spark, folder))
    written = posts_table.split_rejects(rows, F.col("reason").isNotNull(), run_dir(spark, "entries"))
    return written.where("not rejected").select(*feeds.ENTRY_COLUMNS)


def parse_rss_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of the RSS 2.0 polls only."""
    return feeds.entries(_parsed(spark, folder), kinds=(feeds.RSS,)).drop("url", "polled_at")


def parse_atom_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of the Atom polls only, in the same shape as RSS entries."""
    return feeds.entries(_parsed(spark, folder), kinds=(feeds.ATOM,)).drop("url", "polled_at")


def scan_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored post with the export column list; hidden posts and all versions included."""
    return P.scan_posts(_store(spark, folder))


def read_snapshots(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """The objects of every published snapshot file with their array positions.

    Files whose body is not a valid JSON array give no rows; they are written
    as ``path, snapshot, reason`` rows to ``report`` (a new folder under the
    shared folder by default) so that they can be republished.
    """
    files = _t(spark, folder, "snapshot_files")
    snapshots.unreadable_snapshots(files).write.mode("overwrite").parquet(report or run_dir(spark, "unreadable-snapshots"))
    return snapshots.read_snapshots(files)


# Entry functions -----------------------------------------------------------

def entry_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Each entry's date text as UTC epoch seconds (null when unparseable)."""
    return E.entry_epoch(_parsed(spark, folder))


def format_datestr(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated entry's time written as dd-MM-yyyy HH:mm in UTC."""
    return E.format_datestr(_parsed(spark, folder))


def clean_title(spark: SparkSession, folder: str) -> DataFrame:
    """Entry titles with double quotes turned into single quotes."""
    return E.clean_title(_parsed(spark, folder))


def clean_description(spark: SparkSession, folder: str) -> DataFrame:
    """Entry descriptions without markup, edge &nbsp; tokens and newlines; '...' when empty."""
    return E.clean_description(_parsed(spark, folder))


def clean_description_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Entry descriptions cleaned the old way, trimming the characters of '&nbsp;' as a set."""
    return E.clean_description(_parsed(spark, folder), legacy=True)


def default_author(spark: SparkSession, folder: str) -> DataFrame:
    """Entry authors, with 'blank' where an entry has no author element."""
    return E.default_author(_parsed(spark, folder))


def join_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Entry categories joined by ', ', or 'none' where an entry has none."""
    return E.join_categories(_parsed(spark, folder))


def validate_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry with the first required field it lacks, plus one row per unparsable feed document.

    Rejects and valid entries are written apart.
    """
    checked = E.validate_entries(_parsed(spark, folder))
    return posts_table.split_rejects(checked, F.col("reject_reason").isNotNull(), run_dir(spark, "validated")).drop("rejected")


def fresh_entries(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_AS_OF, days=1) -> DataFrame:
    """Valid entries newer than the lookback cutoff."""
    return E.fresh_entries(_parsed(spark, folder), as_of, days)


# Incremental core ----------------------------------------------------------

def known_guids(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_AS_OF, days=1, visible_only: bool = True) -> DataFrame:
    """Guids already stored inside the lookback (visible posts only by default)."""
    return ingest.known_guids(_store(spark, folder), as_of, days, visible_only)


def new_entries(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_AS_OF, days=1) -> DataFrame:
    """Fresh entries whose guid is not stored inside the lookback; these are the posts to ingest."""
    return ingest.new_entries(_parsed(spark, folder), _store(spark, folder), as_of, days).select(
        "poll_id", "entry_pos", "blogsource", "guid", "timest"
    )


def last_write_wins(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_AS_OF, days=1) -> DataFrame:
    """One row per new post key, chosen by registry line, poll time, poll id and entry position."""
    fresh_new = ingest.new_entries(_parsed(spark, folder), _store(spark, folder), as_of, days)
    return ingest.last_write_wins(fresh_new, _feeds(spark, folder), ["blogsource", "poll_id", "entry_pos", "link"])


def attach_pages(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_AS_OF, days=1) -> DataFrame:
    """Each new post with the HTML of its link's latest successful fetch, or marked missing.

    Posts without a page are written apart, as rejects.
    """
    survivors = last_write_wins(spark, folder, as_of, days)
    rows = ingest.attach_pages(plan.stage_table(survivors, run_dir(spark, "new-posts")), _t(spark, folder, "article_fetches"))
    rows = rows.withColumn("reject_reason", F.when(F.col("page_status") == ingest.MISSING, F.lit(E.PAGE_MISSING)))
    written = posts_table.split_rejects(rows, F.col("reject_reason").isNotNull(), run_dir(spark, "pages"))
    return written.select("guid", "timest", "link", "fetched_at", "html", "page_status")


def fetch_queue(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_AS_OF, days=7) -> DataFrame:
    """Links of the last ``days`` days' new entries that still need a page, per host."""
    fresh_new = ingest.new_entries(_parsed(spark, folder), _store(spark, folder), as_of, days)
    return fetch.fetch_queue(fresh_new, _t(spark, folder, "article_fetches"))


def build_post_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid entry normalized into the stored record shape, one row per post key."""
    return ingest.build_post_records(_parsed(spark, folder), _feeds(spark, folder))


def upsert_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the records of every valid entry into a day-partitioned copy of
    the stored posts, rewriting only the days that change; returns the table."""
    out = run_dir(spark, "upsert")
    columns = ingest.UPSERT_COLUMNS
    posts_table.create_posts_table(_store(spark, folder), f"{out}/posts", columns)
    new_rows = ingest.build_post_records(_parsed(spark, folder), _feeds(spark, folder))
    return posts_table.upsert(spark, f"{out}/posts", new_rows, f"{out}/stage", columns).select(*columns)


def migrate_posts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Take over the old stored table into the store ``out``, by default a new one; returns its posts."""
    return migrate.migrate_posts(_store(spark, folder), _t(spark, folder, "entity_lexicon"), out or run_dir(spark, "migrated"))


def edited_entries(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_AS_OF, days=1) -> DataFrame:
    """Entries seen with another time than a stored version of their guid, and what the lookback does with them."""
    return ingest.edited_entries(_parsed(spark, folder), _store(spark, folder), as_of, days)


def cross_feed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Post keys carried by several feed names, with the name whose entry is kept."""
    return ingest.cross_feed_entries(_parsed_once(spark, folder), _feeds(spark, folder))


def feed_run_report(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_AS_OF, days=1) -> DataFrame:
    """Per poll of this run: entries seen, whether any was new, and a line per new entry."""
    return ingest.feed_run_report(_parsed_once(spark, folder), _store(spark, folder), as_of, days)


def poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered feed: polls, successes, 304s, failures, unparsable bodies, last good poll and entries."""
    polls_df = _t(spark, folder, "feed_polls")
    return ingest.poll_health(polls_df, feeds.parse_polls(polls_df), _feeds(spark, folder))


def reject_summary(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_AS_OF, days=1) -> DataFrame:
    """Rejected entries, documents and missing pages of this run, counted per source and reason."""
    parsed = _parsed_once(spark, folder)
    survivors = ingest.last_write_wins(
        ingest.new_entries(parsed, _store(spark, folder), as_of, days), _feeds(spark, folder), ingest.ENTRY_KEEP
    )
    attached = ingest.attach_pages(survivors, _t(spark, folder, "article_fetches"))
    missing = attached.where(F.col("page_status") == ingest.MISSING)
    return plan.reject_summary(plan.rejects(parsed, missing))


# Content and entities ------------------------------------------------------

def extract_main_content(spark: SparkSession, folder: str) -> DataFrame:
    """The main-content HTML of every fetched article page, with the method that found it."""
    return content.extract_main_content(_t(spark, folder, "article_fetches"))


def html_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Plain text of the main content of pages cut by <article> or <main>."""
    return content.html_to_text(_t(spark, folder, "article_fetches"))


def tagging_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text handed to entity detection for every stored post: title, a space, the text, cut to 5,000 UTF-8 bytes."""
    return entities.tagging_text(_store(spark, folder))


def detect_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon entities mentioned in every stored post's tagging text, longest match first, with positions."""
    texts = entities.tagging_text(_store(spark, folder))
    return entities.detect_entities(texts, _t(spark, folder, "entity_lexicon"))


def entity_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored post's tag string of organizations, titles, commercial items and persons."""
    store = _store(spark, folder)
    mentions = entities.detect_entities(entities.tagging_text(store), _t(spark, folder, "entity_lexicon"))
    return entities.entity_tags(P.post_rows(store), mentions)


def page_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Articles that were edited between two fetches of their page."""
    return revisions.page_revisions(_t(spark, folder, "article_fetches"))


# Counts --------------------------------------------------------------------

def count_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posts per registered source, hidden ones included; 0 for a source without posts."""
    return counts.count_by_source(_store(spark, folder), _feeds(spark, folder))


def count_visible_total(spark: SparkSession, folder: str) -> DataFrame:
    """The number of visible stored posts, labelled 'all'."""
    return counts.count_visible_total(_store(spark, folder))


def rebuild_counts(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Recount every registered source and ``all`` and overwrite the counts
    table at ``table`` as a whole (a new folder under the shared folder by
    default); returns the table as written. A rerun writes the same table."""
    out = table or run_dir(spark, "counts")
    counts.rebuild_counts(_store(spark, folder), _feeds(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def counts_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored counter, in the counter shape of the count queries."""
    return counts.counts_all(_store(spark, folder))


def count_for_source(spark: SparkSession, folder: str, s: str = params.ALL) -> DataFrame:
    """The stored counter of one source, or of 'all'."""
    return counts.count_for_source(_store(spark, folder), s)


def counter_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored counters next to a fresh recount, to find stale, missing and orphaned counters."""
    return counts.counter_drift(_store(spark, folder), _feeds(spark, folder))


# Reads ---------------------------------------------------------------------

def latest_visible(spark: SparkSession, folder: str, v: str = "y", t: int = params.DEFAULT_LIST_SINCE) -> DataFrame:
    """The 25 newest posts with visibility v after time t, across sources."""
    return reads.latest_visible(_store(spark, folder), v, t)


def latest_by_source(spark: SparkSession, folder: str, s: str = "cloudferry", t: int = params.DEFAULT_LIST_SINCE) -> DataFrame:
    """The 25 newest posts of source s after time t, hidden ones included."""
    return reads.latest_by_source(_store(spark, folder), s, t)


def latest_by_source_all(spark: SparkSession, folder: str, t: int = params.DEFAULT_LIST_SINCE) -> DataFrame:
    """The 25 newest posts of every source after time t, computed at once."""
    return reads.latest_by_source_all(_store(spark, folder), t)


DEFAULT_LIST_FILTERS = ([("blogsource", "ne", "cloudferry")], [("timest", "le", 1709251200)])


def latest_visible_filtered(
    spark: SparkSession, folder: str, v: str = "y", t: int = params.DEFAULT_LIST_SINCE,
    string_conditions=DEFAULT_LIST_FILTERS[0], int_conditions=DEFAULT_LIST_FILTERS[1],
) -> DataFrame:
    """The latest visible posts with string and integer filters applied before the limit."""
    return reads.latest_visible_filtered(_store(spark, folder), v, t, string_conditions, int_conditions)


def next_page(spark: SparkSession, folder: str, ct: int | None = None, cg: str | None = None, v="y", s=None,
              t: int = params.DEFAULT_LIST_SINCE) -> DataFrame:
    """The page after ``(ct, cg)``; by default the page after the first page."""
    store = _store(spark, folder)
    if ct is None or cg is None:
        first = reads._first_page(reads._list_rows(store, t, v=v, s=s))
        last = first.orderBy(F.col("rank").desc()).select("timest", "guid").first()
        if last is None:
            ct, cg = -1, ""
        else:
            ct, cg = last["timest"], last["guid"]
    return reads.next_page(store, ct, cg, t, v=v, s=s)


def page_through_visible(spark: SparkSession, folder: str, v: str = "y", t: int = 0) -> DataFrame:
    """Every visible post after time t with its position, page and slot in pages of 25."""
    return reads.page_through_visible(_store(spark, folder), v, t)


def post_detail(spark: SparkSession, folder: str, g: str | None = None) -> DataFrame:
    """Versions of guid ``g``; by default of the guid stored in most versions."""
    store = _store(spark, folder)
    if g is None:
        top = (
            P.non_counter_rows(store).groupBy("guid").count()
            .orderBy(F.col("count").desc(), F.col("guid").desc()).select("guid").first()
        )
        g = "" if top is None else top["guid"]
    return reads.post_detail(store, g)


def post_detail_many(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows of every guid that is stored in more than one version."""
    return reads.post_detail_many(_store(spark, folder))


def posts_by_source_since(spark: SparkSession, folder: str, s: str = "cloudferry", t: int = params.DEFAULT_LIST_SINCE) -> DataFrame:
    """Every stored post of source s after time t, hidden ones included."""
    return reads.posts_by_source_since(_store(spark, folder), s, t)


def posts_visible_since(spark: SparkSession, folder: str, v: str = "y", t: int = params.DEFAULT_LIST_SINCE) -> DataFrame:
    """Every stored post with visibility v after time t, across sources."""
    return reads.posts_visible_since(_store(spark, folder), v, t)


def filter_string(spark: SparkSession, folder: str, conditions=(("blogsource", "beginsWith", "c"), ("visible", "eq", "y"))) -> DataFrame:
    """Stored posts meeting string conditions on blogsource, guid or visible."""
    return reads.filter_string(_store(spark, folder), conditions)


def filter_int(spark: SparkSession, folder: str, conditions=(("timest", "between", (1708732800, 1709251200)),)) -> DataFrame:
    """Stored posts meeting integer conditions on timest."""
    return reads.filter_int(_store(spark, folder), conditions)


# Publishing ----------------------------------------------------------------

def snapshot_rows(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_SNAPSHOT_AS_OF, days=1) -> DataFrame:
    """Recent stored posts as snapshot rows, routed to their source and, if visible, to 'all'."""
    return publish.snapshot_rows(_store(spark, folder), as_of, days)


def _old_snapshots(spark, folder):
    return snapshots.read_snapshots(_t(spark, folder, "snapshot_files"))


def snapshot_delta(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_SNAPSHOT_AS_OF, days=1) -> DataFrame:
    """Recent snapshot rows whose guid is not yet in that snapshot's published file."""
    return publish.snapshot_delta(publish.snapshot_rows(_store(spark, folder), as_of, days), _old_snapshots(spark, folder))


def merge_snapshot(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_SNAPSHOT_AS_OF, days=1) -> DataFrame:
    """The new content of every snapshot: its published rows plus the delta, ranked newest first."""
    old = _old_snapshots(spark, folder)
    delta = publish.snapshot_delta(publish.snapshot_rows(_store(spark, folder), as_of, days), old)
    return publish.merge_snapshot(old, delta)


def order_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every published snapshot ranked newest first by numeric time, then guid, then position."""
    return publish.order_snapshot(_old_snapshots(spark, folder))


def write_snapshots(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_SNAPSHOT_AS_OF, days=1) -> DataFrame:
    """Write every merged snapshot file and return them as read back."""
    bodies = publish.snapshot_bodies(merge_snapshot(spark, folder, as_of, days))
    out = run_dir(spark, "snapshots")
    publish.write_snapshot_files(bodies, out)
    return _read_back_snapshots(spark, out)


def _read_back_snapshots(spark, out):
    files = snapshots.read_written_snapshots(spark, out)
    n_rows = F.size(F.from_json("body", snapshots.SNAPSHOT_ARRAY)).cast("bigint")
    return files.select("snapshot", "path", n_rows.alias("n_rows"), "body")


def snapshot_lines(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_SNAPSHOT_AS_OF, days=1) -> DataFrame:
    """Write every merged snapshot as ordered JSON Lines parts and return the
    rows as read back (``pos`` from 0, newest first)."""
    out = run_dir(spark, "snapshot-lines")
    publish.write_snapshot_lines(merge_snapshot(spark, folder, as_of, days), out)
    return snapshots.read_snapshot_lines(spark, out)


def refresh_snapshots(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_SNAPSHOT_AS_OF, days=1) -> DataFrame:
    """Rewrite only the snapshots that gained a post (and ``all``)."""
    old = _old_snapshots(spark, folder)
    delta = publish.snapshot_delta(publish.snapshot_rows(_store(spark, folder), as_of, days), old)
    out = run_dir(spark, "snapshots")
    publish.write_snapshot_files(publish.refresh_snapshots(old, delta), out)
    return _read_back_snapshots(spark, out)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build the search documents, write them as JSON lines and read them back."""
    out = run_dir(spark, "search")
    publish.search_documents(_store(spark, folder)).write.mode("overwrite").json(out)
    schema = "objectID string, timest bigint, title string, description string, link string, blogsource string, author string, guid string"
    return spark.read.schema(schema).json(out)


def search_posts(spark: SparkSession, folder: str, queries=search.QUERIES, k: int = 10) -> DataFrame:
    """Index the stored posts and return the ``k`` best of them for every query."""
    index = run_dir(spark, "search-index")
    search.build_index(publish.search_documents(_store(spark, folder)), index)
    return search.search(spark, index, queries, k)


def export_search_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the CSV export and return it as read back."""
    out = publish.export_search_csv(_store(spark, folder), run_dir(spark, "csv"))
    return publish.read_search_csv(spark, out)


# Ingest --------------------------------------------------------------------

def _inputs(spark, folder) -> plan.IngestInputs:
    return plan.IngestInputs(
        polls=_t(spark, folder, "feed_polls"),
        fetches=_t(spark, folder, "article_fetches"),
        store=_store(spark, folder),
        feeds=_feeds(spark, folder),
        lexicon=_t(spark, folder, "entity_lexicon"),
        snapshot_files=_t(spark, folder, "snapshot_files"),
    )


def ingest_batch(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_AS_OF, days=1, send_mail: bool = False,
                 out: str | None = None) -> DataFrame:
    """One full ingest run into ``out``, by default a new folder; returns its new posts.

    Runs into the same folder build on one another.
    """
    return plan.run_ingest(spark, _inputs(spark, folder), out or run_dir(spark, "ingest"), as_of, days, send_mail)


def ingest_runs(spark: SparkSession, folder: str, runs=schedule.WEEKLY, days=7, out: str | None = None) -> DataFrame:
    """Ingest at each of the given times into the store ``out``, by default a new one; returns the log of all its runs.

    A later call with the same ``out`` goes on from what the earlier ones stored.
    """
    return schedule.run_schedule(spark, _inputs(spark, folder), out or run_dir(spark, "store"), runs, days)


def increment_counts(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_AS_OF, days=1) -> DataFrame:
    """Stored counters plus one for each post that an ingest run stores, per source and for 'all'."""
    new_posts = ingest.posts_with_page(last_write_wins(spark, folder, as_of, days), _t(spark, folder, "article_fetches"))
    return counts.increment_counts(_store(spark, folder), plan.stage_table(new_posts.select("blogsource"), run_dir(spark, "new-posts")))


def notification_outbox(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_AS_OF, days=1,
                        recipient: str = publish.DEFAULT_RECIPIENT, sender: str = publish.DEFAULT_SENDER) -> DataFrame:
    """Run an ingest with mail enabled and return the outbox it appended to."""
    out = run_dir(spark, "ingest")
    plan.run_ingest(spark, _inputs(spark, folder), out, as_of, days, send_mail=True, recipient=recipient, sender=sender)
    return spark.read.parquet(f"{out}/outbox")


# Feeds over time -------------------------------------------------------------

def feed_activity(spark: SparkSession, folder: str, as_of: int = params.DEFAULT_SNAPSHOT_AS_OF) -> DataFrame:
    """Posts per source and day, and how long each source has been quiet."""
    return activity.feed_activity(_store(spark, folder), as_of)


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Polls so far apart that entries in between may have been missed."""
    return activity.feed_gaps(feeds.entries(_parsed_once(spark, folder)))


def tag_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Tags by week, the fastest rising first."""
    return activity.tag_trends(_store(spark, folder))


# Streaming -----------------------------------------------------------------

def _stream_context(spark, folder, out, days, with_snapshots=False, with_counters=False):
    from feedloom.streaming.ingest import StreamContext

    return StreamContext(
        out=out, store=_store(spark, folder), fetches=_t(spark, folder, "article_fetches"),
        lexicon=_t(spark, folder, "entity_lexicon"), snapshot_files=_t(spark, folder, "snapshot_files"),
        days=days, snapshots=with_snapshots, feeds=_feeds(spark, folder) if with_counters else None,
    )


def _run_stream_ingest(spark, folder, days, with_snapshots=False, with_counters=False) -> str:
    from feedloom.streaming import ingest as S

    out = run_dir(spark, "stream")
    query = S.start_ingest(spark, S.poll_stream(spark, folder), _stream_context(spark, folder, out, days, with_snapshots, with_counters))
    query.awaitTermination()
    return out


def stream_ingest(spark: SparkSession, folder: str, days=1) -> DataFrame:
    """Ingest the polls as a stream to completion, with counters and snapshots; returns the posts it added."""
    from feedloom.streaming import ingest as S

    return S.added_posts(spark, _run_stream_ingest(spark, folder, days, with_snapshots=True, with_counters=True))


def stream_counts(spark: SparkSession, folder: str, days=1) -> DataFrame:
    """Running totals of the stream's new posts per source and for ``all``."""
    from feedloom.streaming import ingest as S

    out = _run_stream_ingest(spark, folder, days)
    query = S.start_counts(spark, out)
    query.awaitTermination()
    totals = spark.read.schema("blogsource string, articlecount bigint").parquet(f"{out}/counts") if S.has_counts(spark, out) else spark.createDataFrame([], "blogsource string, articlecount bigint")
    anchor = spark.range(1).select(F.lit(params.ALL).alias("blogsource"), F.lit(0).cast("bigint").alias("articlecount"))
    missing_all = anchor.join(totals, "blogsource", "left_anti")
    return totals.select("blogsource", F.col("articlecount").cast("bigint")).unionByName(missing_all)


def stream_snapshots(spark: SparkSession, folder: str, days=1) -> DataFrame:
    """Snapshots rewritten while the polls stream in, as finally written."""
    from pyspark.errors import AnalysisException

    out = _run_stream_ingest(spark, folder, days, with_snapshots=True)
    try:
        return _read_back_snapshots(spark, f"{out}/json")
    except AnalysisException:
        # No micro-batch stored a post, so no snapshot was rewritten.
        return spark.createDataFrame([], "snapshot string, path string, n_rows bigint, body string")


def stream_dedup(spark: SparkSession, folder: str, days=1) -> DataFrame:
    """First sightings of each guid within the lookback, as the polls stream in."""
    from feedloom.streaming import dedup as D
    from feedloom.streaming import ingest as S

    out = run_dir(spark, "dedup")
    query = (
        D.dedup_entries(S.poll_stream(spark, folder), days).writeStream.format("parquet")
        .option("path", f"{out}/rows").option("checkpointLocation", f"{out}/checkpoint")
        .outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(D.OUTPUT).parquet(f"{out}/rows")
