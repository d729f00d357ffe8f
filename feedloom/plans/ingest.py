"""One ingest run: feed polls, article pages and stored posts in; new posts,
rejects, counts, a run report, snapshots, search documents and mail out.

The run's new posts are computed once and written to a staging folder named
after the batch before any sink runs; every sink then reads that copy and is
idempotent (keyed appends or overwrites of the batch's own partition), so a
failed sink can be replayed without counting or storing a post twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedloom import params
from feedloom.functions import dates
from feedloom.functions import html as H
from feedloom.functions import text as X
from feedloom.operators import content, counts, entities, ingest, publish
from feedloom.operators import entries as E
from feedloom.plans.store import same_days
from feedloom.sources import feeds, snapshots
from feedloom.tables import POST_COLUMNS, POST_STORE

NEW_POST_COLUMNS = POST_COLUMNS + ["day"]
# What a record holds before its content, text and tags are known.
RECORD_COLUMNS = [c for c in POST_COLUMNS if c not in ("fulltxt", "rawhtml", "tag", "lower_tag")]
NEW_POSTS = T.StructType([*(POST_STORE[c] for c in POST_COLUMNS), T.StructField("day", T.DateType())])


@dataclass
class IngestInputs:
    polls: DataFrame
    fetches: DataFrame
    store: DataFrame
    feeds: DataFrame
    lexicon: DataFrame
    snapshot_files: DataFrame


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once under ``path`` and continue from the written copy.

    Later steps read the copy instead of recomputing the plan that made it,
    and a failed step is retried from the copy rather than from the inputs.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def enrich(posts: DataFrame, fetches: DataFrame, lexicon: DataFrame, stage: str) -> tuple[DataFrame, DataFrame]:
    """Attach pages, extract content and text, and tag entities.

    ``posts`` are entry rows, one per key. Returns ``(records, missing)``:
    stored records of posts whose page exists, and rows whose page is missing.
    The posts with their pages, and then the records with their text, are
    staged under ``stage`` so that every later step reads them once.
    """
    attached = stage_table(ingest.attach_pages(posts, fetches), f"{stage}/pages")
    missing = attached.where(F.col("page_status") == ingest.MISSING).drop("html")
    ok = attached.where(F.col("page_status") == ingest.OK)
    # Every post lies beside its page, so its content is cut out in place.
    pages = ok.select(*ingest.record_columns(), F.col("link").alias("url"), "fetched_at", "html")
    extracted = content.main_content(pages, keep=RECORD_COLUMNS)
    records = stage_table(
        extracted.select(*RECORD_COLUMNS, "rawhtml", H.html_to_text(F.col("rawhtml")).alias("fulltxt")), f"{stage}/records"
    )
    texts = records.select("guid", "timest", X.tagging_text(F.col("title"), F.col("fulltxt")).alias("tagging_text"))
    tags = entities.entity_tags(records, entities.detect_entities(texts, lexicon))
    full = records.join(tags, ["guid", "timest"], "left").select(
        *POST_COLUMNS, dates.utc_day(F.col("timest")).alias("day")
    )
    return full, missing


def new_posts(parsed: DataFrame, inputs: IngestInputs, as_of: int, days, stage: str) -> tuple[DataFrame, DataFrame]:
    """New post records of a run and the rows whose page is missing."""
    fresh_new = ingest.new_entries(parsed, inputs.store, as_of, days)
    survivors = ingest.last_write_wins(fresh_new, inputs.feeds, ingest.ENTRY_KEEP)
    return enrich(survivors, inputs.fetches, inputs.lexicon, stage)


def rejects(parsed: DataFrame, missing: DataFrame) -> DataFrame:
    """Rejected documents and entries with their reasons, plus missing pages."""
    return rejects_of(E.validate_entries(parsed), missing)


def rejects_of(validated: DataFrame, missing: DataFrame) -> DataFrame:
    """``rejects`` of entries that are already validated."""
    checked = validated.where(F.col("reject_reason").isNotNull()).select(
        "poll_id", "entry_pos", "blogsource", "guid", "timest", "reject_reason"
    )
    pages = missing.select(
        "poll_id", "entry_pos", "blogsource", "guid", "timest", F.lit(E.PAGE_MISSING).alias("reject_reason")
    )
    return checked.unionByName(pages)


def reject_summary(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("blogsource", F.col("reject_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("guid").alias("n_guids")
    )


def _posts_table(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table written by an earlier run, or None before the first run."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# Snapshot file forms: one JSON array per snapshot, or ordered JSON Lines parts.
ARRAY, LINES = "array", "lines"


def published_snapshots(spark: SparkSession, path: str, initial: DataFrame, snapshot_format: str) -> DataFrame:
    """Rows of every published snapshot: as earlier runs wrote it under
    ``path``, or else as in the ``initial`` files. Runs write only the
    snapshots that they change."""
    first = snapshots.read_snapshots(initial)
    try:
        names = snapshots.written_files(spark, path).select("snapshot").distinct()
        if snapshot_format == LINES:
            written = snapshots.read_snapshot_lines(spark, path)
        else:
            written = snapshots.read_snapshots(snapshots.read_written_snapshots(spark, path))
    except AnalysisException:
        return first
    return written.unionByName(first.join(names, "snapshot", "left_anti"))


def run_ingest(
    spark: SparkSession,
    inputs: IngestInputs,
    out: str,
    as_of: int = params.DEFAULT_AS_OF,
    days=1,
    send_mail: bool = False,
    recipient: str = publish.DEFAULT_RECIPIENT,
    sender: str = publish.DEFAULT_SENDER,
    batch_id: str | None = None,
    snapshot_format: str = ARRAY,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """Run one ingest into the folder ``out`` and return the batch's new posts.

    Tables under ``out``: ``posts`` (partitioned by day), ``staging``,
    ``rejects``, ``counts``, ``report``, ``json`` (snapshots), ``search`` and
    ``outbox``. Posts already in ``out/posts`` count as stored. Running a
    batch id again replays it from its staged posts: every sink is rewritten
    or appended to idempotently, so a run that failed part way is finished
    without storing, counting or mailing a post twice.
    ``snapshot_format`` is ``array`` (one JSON array per snapshot) or
    ``lines`` (ordered JSON Lines parts, for snapshots too large for one
    task); a folder keeps one form across runs. ``parsed`` holds the polls as
    already parsed, if several runs share them.
    """
    batch = batch_id or f"{as_of}-{params.lookback_days(days)}"
    posts_path = f"{out}/posts"
    stage = f"{out}/staging/batch={batch}"
    existing = _posts_table(spark, posts_path)
    # A batch whose new posts were staged by an earlier attempt is a replay:
    # its sinks are driven from that copy, and its posts do not count as
    # stored before it, so every sink sees the batch as the first attempt did.
    replay = _posts_table(spark, f"{stage}/posts")
    before = existing
    if replay is not None and existing is not None:
        before = existing.join(replay.select("guid", "timest"), ["guid", "timest"], "left_anti")
    store = inputs.store
    if before is not None:
        store = store.unionByName(before.drop("day"), allowMissingColumns=True)
    inputs = IngestInputs(inputs.polls, inputs.fetches, store, inputs.feeds, inputs.lexicon, inputs.snapshot_files)

    own = None
    if parsed is None:
        own = parsed = feeds.parse_polls(inputs.polls).persist(StorageLevel.MEMORY_AND_DISK)
    if replay is None:
        fresh_posts, missing = new_posts(parsed, inputs, as_of, days, f"{stage}/steps")
        staged = stage_table(fresh_posts, f"{stage}/posts")
    else:
        staged = replay
        pages = spark.read.parquet(f"{stage}/steps/pages")
        missing = pages.where(F.col("page_status") == ingest.MISSING).drop("html")

    to_add = staged
    if existing is not None:
        to_add = staged.join(same_days(existing, staged).select("guid", "timest", "day"), ["guid", "timest", "day"], "left_anti")
    to_add.select(*NEW_POST_COLUMNS).write.mode("append").partitionBy("day").parquet(posts_path)

    rejects(parsed, missing).write.mode("overwrite").parquet(f"{out}/rejects/batch={batch}")

    stored_now = inputs.store.unionByName(staged.drop("day"), allowMissingColumns=True)
    counts.rebuild_counts(stored_now, inputs.feeds).write.mode("overwrite").parquet(f"{out}/counts")

    ingest.feed_run_report(parsed, inputs.store, as_of, days).write.mode("overwrite").parquet(f"{out}/report/batch={batch}")

    json_path = f"{out}/json"
    old = published_snapshots(spark, json_path, inputs.snapshot_files, snapshot_format)
    delta = publish.snapshot_delta(publish.snapshot_rows(stored_now, as_of, days), old)
    # Staged first: the published folder is read above and rewritten here.
    if snapshot_format == LINES:
        publish.write_snapshot_lines(stage_table(publish.refreshed_rows(old, delta), f"{stage}/snapshots"), json_path)
    else:
        publish.write_snapshot_files(stage_table(publish.refresh_snapshots(old, delta), f"{stage}/snapshots"), json_path)

    publish.search_documents(staged).write.mode("overwrite").json(f"{out}/search/batch={batch}")

    if send_mail:
        messages = publish.notification_outbox(staged, sender, recipient)
        outbox_path = f"{out}/outbox"
        sent = _posts_table(spark, outbox_path)
        if sent is not None:
            messages = messages.join(sent.select("guid", "timest", "recipient"), ["guid", "timest", "recipient"], "left_anti")
        messages.write.mode("append").parquet(outbox_path)

    if own is not None:
        own.unpersist()
    return staged.select(*NEW_POST_COLUMNS)
