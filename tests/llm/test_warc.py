"""Archives: every page comes back as it was written."""

import gzip
import hashlib

from feedloom.llm import warc

SHARED, SMALL = "<p>é same page</p>" * 10, "<p>small</p>"
PAGES = [
    (3, "http://a.example/3", SHARED), (2, "http://a.example/2 b\r\nX: y", SHARED), (7, None, SHARED), (None, "http://a.example/n", SHARED),
    (4, "u", SMALL), (5, "u", SMALL), (6, "u", None), (8, "u", ""), (9, "u", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9),
    (10, "u", "\x00\n\r\n\r\n \r\n\r\n"), (11, "u", "x" * 99), (12, "u", "x" * 99), (13, "u", "y" * 100), (14, "u", "y" * 100), (14, "u", "y" * 100),
]


def expected(pages):
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html] = min(first.get(html, page_id), page_id)
    out = set()
    for page_id, _, html in pages:
        data = (html or "").encode()
        to = first[html] if len(data) >= 100 and first[html] != page_id else None
        out.add((page_id, len(data), hashlib.sha256(data).hexdigest(), "response" if to is None else "revisit", to))
    return sorted(out, key=str)


def test_small_rows(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as digest").repartition(3)
    assert sorted(map(tuple, warc.archive_round_trip(pages).collect()), key=str) == expected(PAGES)
    assert warc.archive_round_trip(pages.limit(0)).count() == 0


def test_captures_hold_whole_payloads(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/archive", records_per_file=4)
    captures = warc.assemble_captures(warc.read_archives(spark, f"{tmp_path}/archive")).collect()
    found = {(c.metadata.body, c.response.body) for c in captures if c.warc_type == "response"}
    assert {body for _, body in found} == {html or "" for _, _, html in PAGES}
    assert all(c.request.body.startswith("GET ") for c in captures)


def test_whole_table(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet")
    want = expected([(r.page_id, r.url, r.html) for r in pages.collect()])
    assert sorted(map(tuple, warc.archive_round_trip(pages).collect()), key=str) == want


def test_damaged_payload_shows(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "<p>as it was</p>")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/archive")
    [name] = tmp_path.glob("archive/*.gz")
    name.write_bytes(gzip.compress(gzip.decompress(name.read_bytes()).replace(b"as it was", b"as it is!")))
    (tmp_path / f"archive/.{name.name}.crc").unlink(missing_ok=True)
    found = warc.page_captures(warc.assemble_captures(warc.read_archives(spark, f"{tmp_path}/archive"))).first()
    assert found.payload_digest == hashlib.sha256(b"<p>as it is!</p>").hexdigest()
