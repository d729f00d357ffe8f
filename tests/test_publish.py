"""Publishing sinks read back equal to what they were given."""

import glob
import json
import os
import uuid

from feedloom import jobs
from feedloom.operators import publish
from feedloom.session import run_dir
from feedloom.tables import read_table


def test_refresh_rewrites_only_changed_snapshots(spark, sf001):
    delta = jobs.snapshot_delta(spark, sf001)
    changed = {r.snapshot for r in delta.select("snapshot").distinct().collect()}
    refreshed = {r.snapshot for r in jobs.refresh_snapshots(spark, sf001).collect()}
    assert refreshed == (changed | {"all"} if changed else set())


def test_csv_round_trip_keeps_awkward_fields(spark):
    # Made-up posts with commas, quotes, newlines, edge spaces and empty fields.
    cols = "guid string, timest bigint, blogsource string, title string, description string, link string, author string, category string, datestr string"
    store = spark.createDataFrame(
        [("g,1", 5, "s", 'say "hi"', "line1\nline2", " l ", "", "a, b", "01-01-2024 00:00"),
         ("g2", 6, "s", "plain", "  ", "l2", "blank", "none", "02-01-2024 00:00")],
        cols,
    )
    folder = publish.export_search_csv(store, run_dir(spark, f"csv-{uuid.uuid4().hex}"))
    files = glob.glob(f"{folder}/part-*.csv")
    assert len(files) == 1
    assert open(files[0], encoding="utf-8").readline().strip() == ",".join(f'"{h}"' for h in publish.CSV_HEADER)
    back = publish.read_search_csv(spark, folder)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, publish.search_csv_rows(store).collect()))


def test_one_csv_file_is_read_back_by_many_tasks(spark):
    # Made-up posts whose texts hold lines that look like records of their own.
    text = 'a\n"x","y"\n\r\n"\n",",\n' * 40
    store = spark.createDataFrame(
        [(f',\n"{i}' if i % 3 == 0 else f"g{i}", i + 2, "s", 't"', text if i % 2 else "", "\n", None, "none", "01-01-2024 00:00") for i in range(3000)],
        "guid string, timest bigint, blogsource string, title string, description string, link string, author string, category string, datestr string")
    folder = publish.export_search_csv(store, run_dir(spark, f"csv-{uuid.uuid4().hex}"))
    assert len(glob.glob(f"{folder}/part-*.csv")) == 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        read = publish.read_search_csv(spark, folder)
        # The csv source would read such a file in one task.
        assert "FileScan csv" not in read._jdf.queryExecution().executedPlan().toString()
        back = sorted(map(tuple, read.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert back == sorted(map(tuple, publish.search_csv_rows(store).collect()))


def test_outbox_escapes_inserted_fields(spark):
    # A made-up post whose fields carry markup.
    post = spark.createDataFrame(
        [("g", 1, "acme", "Hello <b>", "A & B", "01-01-2024 00:00", 'https://x/?a=1&b="2"', "<p>body</p>")],
        "guid string, timest bigint, blogsource string, title string, author string, datestr string, link string, rawhtml string",
    )
    msg = publish.notification_outbox(post).first()
    assert msg.subject == "ACME - Hello <b>"
    assert "A &amp; B" in msg.html_body and "&quot;2&quot;" in msg.html_body
    assert msg.html_body.endswith("<p>body</p>")


def test_unreadable_snapshot_files_are_reported(spark, sf001):
    out = run_dir(spark, f"unreadable-{uuid.uuid4().hex}")
    jobs.read_snapshots(spark, sf001, report=out)
    reported = {r.snapshot for r in spark.read.parquet(out).collect()}
    bodies = {r.snapshot: r.body for r in read_table(spark, sf001, "snapshot_files").collect()}
    invalid = set()
    for name, body in bodies.items():
        try:
            if not isinstance(json.loads(body), list):
                invalid.add(name)
        except ValueError:
            invalid.add(name)
    assert reported == invalid and invalid


def test_rebuild_counts_overwrites_the_table(spark, sf001):
    table = run_dir(spark, f"counts-{uuid.uuid4().hex}")
    first = sorted(map(tuple, jobs.rebuild_counts(spark, sf001, table).collect()))
    second = sorted(map(tuple, jobs.rebuild_counts(spark, sf001, table).collect()))
    assert first == second and ("all",) == tuple(r[0] for r in first if r[0] == "all")
