"""Rejects written beside valid rows, and published snapshots that stay untouched."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from feedloom import jobs
from feedloom.operators import publish


def rejected(spark, monkeypatch, tmp_path, job, folder):
    monkeypatch.setattr(jobs, "run_dir", lambda spark, name: f"{tmp_path}/{name}")
    rows = job(spark, folder).collect()
    [part] = [p for p in Path(tmp_path).glob("*/rejected=true")]
    return rows, spark.read.parquet(str(part)).collect()


def test_rejected_entries(spark, sf001, monkeypatch, tmp_path):
    rows, rejects = rejected(spark, monkeypatch, tmp_path, jobs.validate_entries, sf001)
    assert sorted((r.poll_id, r.entry_pos or -1, r.reject_reason) for r in rejects) == sorted(
        (r.poll_id, r.entry_pos or -1, r.reject_reason) for r in rows if r.reject_reason)
    assert {"bad_document", "missing_time"} <= {r.reject_reason for r in rejects}


def test_rejected_documents(spark, sf001, monkeypatch, tmp_path):
    rows, rejects = rejected(spark, monkeypatch, tmp_path, jobs.parse_feed_entries, sf001)
    assert rejects and not {r.poll_id for r in rejects} & {r.poll_id for r in rows}
    assert {r.reason for r in rejects} <= {"not_well_formed", "not_a_feed", "empty_body"}


def test_posts_without_page(spark, sf001, monkeypatch, tmp_path):
    rows, rejects = rejected(spark, monkeypatch, tmp_path, lambda s, f: jobs.attach_pages(s, f, days=60), sf001)
    assert sorted((r.guid, r.timest) for r in rejects) == sorted((r.guid, r.timest) for r in rows if r.page_status == "missing")
    assert {r.reject_reason for r in rejects} == {"page_missing"}


def test_unchanged_snapshots_keep_their_files(spark, tmp_path):
    def files():
        return {p.parent.name: (p.name, os.stat(p).st_mtime_ns) for p in Path(tmp_path).glob("json/snapshot=*/part-*")}

    bodies = spark.createDataFrame([("a", "[1]"), ("007", "[]"), ("b", "[2]")], "snapshot string, body string")
    publish.write_snapshot_files(bodies, f"{tmp_path}/json")
    first = files()
    publish.write_snapshot_files(bodies.withColumn("body", F.when(F.col("snapshot") == "b", "[3]").otherwise(F.col("body"))), f"{tmp_path}/json")
    second = files()
    assert {name for name in first if first[name] != second[name]} == {"snapshot=b"}
