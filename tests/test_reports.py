"""Diagnostic queries against direct Python versions of their rules."""

import glob

import pyarrow.parquet as pq
import pytest

from feedloom import jobs, params
from feedloom.functions.text import clean_title
from feedloom.operators import entries as E
from feedloom.operators import ingest
from feedloom.sources import feeds, registry
from feedloom.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _parsed(spark, folder):
    return feeds.parse_polls(read_table(spark, folder, "feed_polls"))


def _line_of(spark, folder):
    lines = read_table(spark, folder, "feed_registry_lines")
    return {r.blogsource: r.line_no for r in registry.read_feed_registry(lines).collect()}


def test_edited_entries(spark, folder):
    valid = E.valid_entries(_parsed(spark, folder)).collect()
    stored = {}
    for r in read_table(spark, folder, "post_store").collect():
        if r.timest > 1:
            stored.setdefault(r.guid, []).append(r.timest)
    cut = params.cutoff(params.DEFAULT_AS_OF, 1)
    known = {g for g, ts in stored.items() if any(t > cut for t in ts)}
    want = {}
    for g, t in {(v.guid, v.timest) for v in valid}:
        if any(x != t for x in stored.get(g, [])):
            outcome = "stale" if t <= cut else ("ignored_recent" if g in known else "new_version")
            want[(g, t)] = (max(stored[g]), outcome)
    got = {(r.guid, r.timest): (r.prev_timest, r.outcome) for r in jobs.edited_entries(spark, folder).collect()}
    assert got == want


def test_cross_feed_entries(spark, folder):
    valid = E.valid_entries(_parsed(spark, folder)).collect()
    line = _line_of(spark, folder)
    names = {}
    for v in valid:
        names.setdefault((v.guid, v.timest), set()).add(v.blogsource)
    want = {k: (sorted(n), max(n, key=lambda s: line.get(s, -1))) for k, n in names.items() if len(n) > 1}
    got = {(r.guid, r.timest): (list(r.names), r.winner) for r in jobs.cross_feed_entries(spark, folder).collect()}
    assert got == want


def test_poll_health(spark, folder):
    polls = {r.poll_id: r for r in read_table(spark, folder, "feed_polls").collect()}
    kinds = {r.poll_id: (r.kind, r.n_entries) for r in feeds.documents(_parsed(spark, folder)).collect()}
    want = {name: [0, 0, 0, 0, 0, None, 0] for name in _line_of(spark, folder)}
    for p in polls.values():
        if p.blogsource not in want:
            continue
        w = want[p.blogsource]
        kind, n = kinds.get(p.poll_id, (None, 0))
        good = p.http_status == 200 and kind in (feeds.RSS, feeds.ATOM)
        w[0] += 1
        w[1] += good
        w[2] += p.http_status == 304
        w[3] += p.http_status not in (200, 304)
        w[4] += p.http_status == 200 and not good
        if good:
            w[5] = p.polled_at if w[5] is None else max(w[5], p.polled_at)
            w[6] += n
    got = {r.blogsource: [r.polls, r.ok, r.not_modified, r.failed, r.bad_body, r.last_ok_at, r.entries]
           for r in jobs.poll_health(spark, folder).collect()}
    assert got == want


def test_feed_run_report(spark, folder):
    parsed = _parsed(spark, folder)
    docs = {r.poll_id: r for r in feeds.documents(parsed).collect() if r.kind in (feeds.RSS, feeds.ATOM)}
    new = ingest.new_entries(parsed, read_table(spark, folder, "post_store"), params.DEFAULT_AS_OF, 1)
    titled = new.select("poll_id", "entry_pos", "blogsource", "guid", clean_title(new.title).alias("t")).collect()
    lines = {}
    for r in sorted(titled, key=lambda r: (r.poll_id, r.entry_pos)):
        lines.setdefault(r.poll_id, []).append(f"{r.blogsource} {r.t} {r.guid}")
    want = {pid: (d.blogsource, d.n_entries, bool(lines.get(pid)), lines.get(pid, [])) for pid, d in docs.items()}
    got = {r.poll_id: (r.blogsource, r.entries_seen, r.any_new, list(r.new_lines)) for r in jobs.feed_run_report(spark, folder).collect()}
    assert got == want


def test_unique_polls(spark, folder):
    files = sorted(glob.glob(f"{folder}/feed_polls.parquet") + glob.glob(f"{folder}/feed_polls.parquet/*.parquet"))
    rows = [r for f in files for r in pq.read_table(f, columns=["poll_id", "polled_at"]).to_pylist()]
    want = {}
    seen_max = None
    for pos, r in enumerate(rows):
        if r["poll_id"] not in want:
            late = seen_max is not None and seen_max > r["polled_at"]
            want[r["poll_id"]] = [pos, 0, late]
        want[r["poll_id"]][1] += 1
        seen_max = r["polled_at"] if seen_max is None else max(seen_max, r["polled_at"])
    got = {r.poll_id: [r.arrival, r.deliveries, r.late] for r in jobs.unique_polls(spark, folder).collect()}
    assert got == {k: v for k, v in want.items()}


def test_reject_summary(spark, folder):
    parsed = _parsed(spark, folder)
    checked = E.validate_entries(parsed).collect()
    want = {}

    def add(source, reason, guid):
        rows, guids = want.get((source, reason), (0, set()))
        want[(source, reason)] = (rows + 1, guids | ({guid} if guid is not None else set()))

    for r in checked:
        if r.reject_reason is not None:
            add(r.blogsource, r.reject_reason, r.guid)
    for r in jobs.attach_pages(spark, folder).collect():
        if r.page_status == "missing":
            winner = [w for w in jobs.last_write_wins(spark, folder).collect() if (w.guid, w.timest) == (r.guid, r.timest)][0]
            add(winner.blogsource, "page_missing", r.guid)
    got = {(r.blogsource, r.reason): (r.n_rows, r.n_guids) for r in jobs.reject_summary(spark, folder).collect()}
    assert got == {k: (n, len(g)) for k, (n, g) in want.items()}
