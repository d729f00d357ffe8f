"""Publishing: JSON snapshots per source and for ``all``, search documents,
the CSV export and notification messages."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom import params
from feedloom.functions import text as X
from feedloom.session import run_dir
from feedloom.sources.order import ranked_within
from feedloom.sources.posts import non_counter_rows, post_rows
from feedloom.sources.snapshots import SNAPSHOT_FIELDS, SNAPSHOT_ITEMS_CTE, written_files

SNAPSHOT_ROW = ["snapshot", "guid", "timest", "blogsource", "title", "datestr", "link", "description", "author"]


def snapshot_rows(store: DataFrame, as_of: int = params.DEFAULT_SNAPSHOT_AS_OF, days=1) -> DataFrame:
    """Recent posts as snapshot rows: one for the post's source and, when the
    post is visible, one more for ``all``."""
    recent = post_rows(store).where(F.col("timest") > F.lit(params.cutoff(as_of, days)))
    route = F.array(F.col("blogsource"), F.when(F.col("visible") == "y", F.lit(params.ALL)))
    return (
        recent.select("*", F.explode(route).alias("snapshot"))
        .where(F.col("snapshot").isNotNull())
        .select(
            "snapshot", "guid", F.col("timest").cast("string").alias("timest"), "blogsource", "title", "datestr",
            "link", X.strip_unicode_space(F.col("description")).alias("description"), "author",
        )
    )


def snapshot_delta(rows: DataFrame, old: DataFrame) -> DataFrame:
    """Snapshot rows, or only keys of them, whose guid is not yet in that snapshot's file."""
    columns = [c for c in SNAPSHOT_ROW if c in rows.columns]
    return rows.join(old.select("snapshot", "guid"), ["snapshot", "guid"], "left_anti").select(*columns)


def _newest_first():
    return [F.col("timest").try_cast("bigint").desc_nulls_last(), F.col("guid").desc_nulls_last()]


def merge_snapshot(old: DataFrame, delta: DataFrame) -> DataFrame:
    """Old rows unchanged plus the delta, ranked newest first per snapshot.

    Old rows never expire and win for a known guid (the delta has none).
    """
    merged = old.select(*SNAPSHOT_ROW, F.lit(0).alias("_src"), F.col("pos").alias("_pos")).unionByName(
        delta.select(*SNAPSHOT_ROW, F.lit(1).alias("_src"), F.lit(0).alias("_pos"))
    )
    order = _newest_first() + [F.col("_src"), F.col("_pos"), F.col("title"), F.col("link")]
    ranked = ranked_within(merged, ["snapshot"], order, "rank")
    return ranked.select("snapshot", "rank", "guid", "timest", "blogsource", "title", "datestr", "link", "description", "author")


def order_snapshot(old: DataFrame) -> DataFrame:
    """Each whole snapshot newest first by numeric time, then guid, then array position."""
    ranked = ranked_within(old, ["snapshot"], _newest_first() + [F.col("pos")], "rank")
    return ranked.select("snapshot", "rank", "pos", "timest", "guid")


def snapshot_path(snapshot) -> F.Column:
    return F.concat(F.lit("json/"), snapshot, F.lit(".json"))


def snapshot_bodies(merged: DataFrame) -> DataFrame:
    """One JSON array body per snapshot, objects in rank order."""
    obj = F.struct(*[F.col(f) for f in SNAPSHOT_FIELDS])
    grouped = merged.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_list(F.struct(F.col("rank"), obj.alias("o")))).alias("rs"),
    )
    return grouped.select(
        "snapshot", snapshot_path(F.col("snapshot")).alias("path"), F.col("n_rows").cast("bigint").alias("n_rows"),
        F.to_json(F.transform("rs", lambda r: r["o"]), {"ignoreNullFields": "false"}).alias("body"),
    )


def changed_snapshots(delta: DataFrame) -> DataFrame:
    """Snapshots with at least one new row, plus ``all`` when there is any."""
    touched = delta.select("snapshot").distinct()
    anchor = touched.limit(1).select(F.lit(params.ALL).alias("snapshot"))
    return touched.unionByName(anchor).distinct()


def refreshed_rows(old: DataFrame, delta: DataFrame) -> DataFrame:
    """Ranked rows of the snapshots that gained a row (and ``all``)."""
    changed = changed_snapshots(delta)
    keep_old = old.join(changed, "snapshot", "left_semi")
    return merge_snapshot(keep_old, delta)


def refresh_snapshots(old: DataFrame, delta: DataFrame) -> DataFrame:
    """New bodies of the snapshots that gained a row (and ``all``); others are untouched."""
    return snapshot_bodies(refreshed_rows(old, delta))


def write_snapshot_lines(merged: DataFrame, folder: str) -> None:
    """Write each ranked snapshot as JSON Lines under ``<folder>/snapshot=<name>/``.

    The array form holds a whole snapshot in one value, so ``all``, which keeps
    every visible post that was ever published, ends up in one task. Here the
    rows are range-partitioned by ``(snapshot, rank)`` instead: a large
    snapshot is split over many tasks, and its part files, in name order, list
    the objects newest first. Only the snapshots present in ``merged`` are
    replaced.
    """
    obj = F.to_json(F.struct(*[F.col(f) for f in SNAPSHOT_FIELDS]), {"ignoreNullFields": "false"})
    (
        merged.select("snapshot", "rank", obj.alias("value"))
        .repartitionByRange("snapshot", "rank")
        .sortWithinPartitions("snapshot", "rank")
        .select("value", "snapshot")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot")
        .text(folder)
    )


def write_snapshot_files(bodies: DataFrame, folder: str) -> None:
    """Write each body as ``<folder>/snapshot=<name>/``, replacing only
    snapshots whose body differs from the published one (dynamic partition
    overwrite). Published bodies are compared by digest, where they lie; a file
    ends with a line break. Every body is a row and a file of its own, so it is
    written where it is and only digests, one per snapshot, are sent around."""
    changed = bodies.select("body", "snapshot")
    try:
        published = written_files(bodies.sparkSession, folder).select("snapshot", F.sha2("value", 256).alias("digest"))
        changed = changed.withColumn("digest", F.sha2(F.concat("body", F.lit("\n")), 256)).join(F.broadcast(published), ["snapshot", "digest"], "left_anti").select("body", "snapshot")
    except AnalysisException:  # nothing is published yet
        pass
    (
        changed
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot")
        .text(folder)
    )


SEARCH_COLUMNS = ["objectID", "timest", "title", "description", "link", "blogsource", "author", "guid"]


def search_documents(store: DataFrame) -> DataFrame:
    """One search document per guid from its newest version, hidden ones included."""
    fields = ["timest", "title", "description", "link", "blogsource", "author"]
    latest = F.max_by(F.struct(*fields), F.col("timest"))
    return (
        non_counter_rows(store)
        .groupBy("guid")
        .agg(latest.alias("d"))
        .select(F.col("guid").alias("objectID"), "d.*", "guid")
        .select(*SEARCH_COLUMNS)
    )


CSV_HEADER = ["ObjectID", "guid", "timest", "datestr", "blogsource", "category", "link", "description", "author", "title"]

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def search_csv_rows(store: DataFrame) -> DataFrame:
    """The export rows: every field as text, a missing value as an empty string.

    In a file where every field is quoted an empty string and a missing value
    look the same, so missing values are written as empty strings.
    """
    fields = [
        F.col("guid").alias("ObjectID"), F.col("guid"), F.col("timest").cast("string").alias("timest"),
        *[F.col(c) for c in ("datestr", "blogsource", "category", "link", "description", "author", "title")],
    ]
    return non_counter_rows(store).select(
        *[F.coalesce(c, F.lit("")).alias(name) for c, name in zip(fields, CSV_HEADER)]
    )


def export_search_csv(store: DataFrame, folder: str, files: int = 1) -> str:
    """Write all posts as one quoted CSV (or ``files`` parts) and return its folder.

    Every field is quoted and inner quotes are doubled, so commas, newlines and
    edge spaces survive a read-back. One file is written by one task; the scan
    and projection stay parallel, and that task reads their rows from a copy
    whose columns are compressed, about a third of the file's size.
    """
    spark = store.sparkSession
    rows = run_dir(spark, "csv-rows")
    search_csv_rows(store).drop("ObjectID").write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", "9").parquet(rows)
    copy = spark.read.parquet(rows).select(F.col("guid").alias("ObjectID"), *CSV_HEADER[1:])
    copy = copy.coalesce(1) if files == 1 else copy.repartition(files)
    copy.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)
    return folder


def _csv_records(spark, folder: str) -> DataFrame:
    """The text of every record of an export, headers left out, each file read by many tasks.

    Fields hold newlines, so a line begins a record only if the quotes before
    it are even in number. Files are read in blocks; one row per block carries
    the quotes and the records of the blocks before it.
    """
    block = ["_file", "_block"]
    inside = Window.partitionBy(*block).orderBy("_line")
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)

    def with_earlier(rows, value, name):
        sums = rows.groupBy(*block).agg(F.sum(value).alias("_n"))
        return rows.join(F.broadcast(sums.select(*block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(name))), block)

    lines = spark.read.text(folder, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"), F.regexp_count("value", F.lit('"')).alias("_quotes"),
    )
    before = F.col("_quotes_earlier") + F.sum("_quotes").over(inside) - F.col("_quotes")
    begun = with_earlier(lines, "_quotes", "_quotes_earlier").withColumn("_begins", (before % 2 == 0).cast("int"))
    numbered = with_earlier(begun, "_begins", "_begun_earlier").withColumn("_record", F.col("_begun_earlier") + F.sum("_begins").over(inside))
    parts = F.sort_array(F.collect_list(F.struct("_block", "_line", "value")))
    whole = F.array_join(F.transform(parts, lambda part: part["value"]), "\n")
    return numbered.where(F.col("_record") > 1).groupBy("_file", "_record").agg(whole.alias("record")).select("record")


def read_search_csv(spark, folder: str) -> DataFrame:
    """Read an export back; a quoted empty field reads as an empty string."""
    schema = ", ".join(f"{c} string" for c in CSV_HEADER)
    options = {**CSV_OPTIONS, "header": "false", "lineSep": "\n", "nullValue": "\u0000"}
    return _csv_records(spark, folder).select(F.from_csv("record", schema, options).alias("r")).select("r.*")


DEFAULT_SENDER = "alerts@feeds.example"
DEFAULT_RECIPIENT = "alerts@feeds.example"


def _escape_html(c):
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def notification_outbox(new_posts: DataFrame, sender: str = DEFAULT_SENDER, recipient: str = DEFAULT_RECIPIENT) -> DataFrame:
    """One mail message per new post, with an escaped header and the article HTML."""
    author, source, datestr, link = (_escape_html(F.coalesce(F.col(c), F.lit(""))) for c in ("author", "blogsource", "datestr", "link"))
    body = F.concat(
        F.lit("<p>"), author, F.lit(" &middot; "), source, F.lit(" &middot; "), datestr, F.lit("</p>"),
        F.lit('<p><a href="'), link, F.lit('">'), link, F.lit("</a></p>"),
        F.coalesce(F.col("rawhtml"), F.lit("")),
    )
    return new_posts.select(
        "guid", "timest", F.lit(sender).alias("sender"), F.lit(recipient).alias("recipient"),
        F.concat(F.upper(F.coalesce("blogsource", F.lit(""))), F.lit(" - "), F.coalesce("title", F.lit(""))).alias("subject"),
        body.alias("html_body"),
    )


# Expected-result SQL (DuckDB) for the search documents and the default snapshot rows.
SEARCH_DOCUMENTS_SQL = """SELECT guid AS objectID, timest, title, description, link, blogsource, author, guid
FROM post_store WHERE timest <> 0
QUALIFY row_number() OVER (PARTITION BY guid ORDER BY timest DESC) = 1"""

# Unicode White_Space characters, for trimming descriptions.
_UNICODE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

SNAPSHOT_ROWS_SQL = f"""WITH recent AS (
    SELECT * FROM post_store WHERE timest > 1 AND timest > {params.DEFAULT_SNAPSHOT_AS_OF - params.SECONDS_PER_DAY}
), routed AS (
    SELECT blogsource AS snapshot, * FROM recent WHERE blogsource IS NOT NULL
    UNION ALL
    SELECT 'all' AS snapshot, * FROM recent WHERE visible = 'y'
)
SELECT snapshot, guid, CAST(timest AS VARCHAR) AS timest, blogsource, title, datestr, link,
       regexp_replace(description, '^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$', '', 'g') AS description, author
FROM routed"""

_SNAPSHOT_ROW = "snapshot, guid, timest, blogsource, title, datestr, link, description, author"

ORDER_SNAPSHOT_SQL = f"""WITH {SNAPSHOT_ITEMS_CTE}
SELECT snapshot,
       row_number() OVER (PARTITION BY snapshot
                          ORDER BY TRY_CAST(timest AS BIGINT) DESC NULLS LAST, guid DESC NULLS LAST, pos)::INTEGER AS rank,
       pos, timest, guid
FROM old_rows"""

_DELTA_CTE = f"""{SNAPSHOT_ITEMS_CTE},
new_rows AS ({SNAPSHOT_ROWS_SQL}),
delta AS (
    SELECT {_SNAPSHOT_ROW} FROM new_rows r
    WHERE NOT EXISTS (SELECT 1 FROM old_rows o WHERE o.snapshot = r.snapshot AND o.guid = r.guid)
)"""

SNAPSHOT_DELTA_SQL = f"WITH {_DELTA_CTE} SELECT * FROM delta"

MERGE_SNAPSHOT_SQL = f"""WITH {_DELTA_CTE},
merged AS (
    SELECT {_SNAPSHOT_ROW}, 0 AS src, pos FROM old_rows
    UNION ALL
    SELECT {_SNAPSHOT_ROW}, 1 AS src, 0 AS pos FROM delta
)
SELECT snapshot,
       row_number() OVER (PARTITION BY snapshot
                          ORDER BY TRY_CAST(timest AS BIGINT) DESC NULLS LAST, guid DESC NULLS LAST, src, pos,
                                   title NULLS FIRST, link NULLS FIRST)::INTEGER AS rank,
       guid, timest, blogsource, title, datestr, link, description, author
FROM merged"""

SNAPSHOT_LINES_SQL = f"""SELECT snapshot, (rank - 1)::INTEGER AS pos, timest, blogsource, title, datestr, guid, link,
       description, author
FROM ({MERGE_SNAPSHOT_SQL})"""

EXPORT_SEARCH_CSV_SQL = """SELECT coalesce(guid, '') AS ObjectID, coalesce(guid, '') AS guid,
       coalesce(CAST(timest AS VARCHAR), '') AS timest, coalesce(datestr, '') AS datestr,
       coalesce(blogsource, '') AS blogsource, coalesce(category, '') AS category, coalesce(link, '') AS link,
       coalesce(description, '') AS description, coalesce(author, '') AS author, coalesce(title, '') AS title
FROM post_store WHERE timest <> 0"""
