"""Golden cases for the column functions."""

import pytest
from pyspark.sql import functions as F

from feedloom import params
from feedloom.functions import dates, text


def one(spark, column, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(column(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, want",
    [
        ("Tue, 02 Jan 2024 10:00:00 GMT", 1704189600),
        ("2024-01-02T10:00:00+02:00", 1704182400),
        ("2024-01-02T10:00:00.999Z", 1704189600),
        ("02 Jan 2024 10:00 +0000", 1704189600),
        ("2 Jan 2024 10:00 +0000", 1704189600),
        ("Tue, 02 Jan 24 10:00:00 GMT", 1704189600),
        ("Tue, 02 Jan 2024 05:00:00 EST", 1704189600),
        ("Tue, 02 Jul 2024 05:00:00 EST", 1719914400),
        ("Tue, 02 Jan 2024 03:00:00 PDT", 1704189600),
        ("Tue, 02 Jan 2024 10:00:00 -0130", 1704195000),
        ("junk", None),
        ("N/A", None),
        ("2024-03-02 10:00", None),
        (None, None),
    ],
)
def test_entry_epoch(spark, raw, want):
    assert one(spark, dates.entry_epoch, raw) == want


def test_entry_epoch_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert one(spark, dates.entry_epoch, "Tue, 02 Jan 2024 10:00:00 GMT") == 1704189600
        assert one(spark, dates.format_datestr, 1704189600, "bigint") == "02-01-2024 10:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_format_datestr(spark):
    assert one(spark, dates.format_datestr, 1704189600, "bigint") == "02-01-2024 10:00"
    assert one(spark, dates.format_datestr, 1704189659, "bigint") == "02-01-2024 10:00"
    assert one(spark, dates.format_datestr, -1, "bigint") == "31-12-1969 23:59"


@pytest.mark.parametrize(
    "raw, modern, legacy",
    [
        ('<p>Say "hi"</p>\n', "Say 'hi'", "Say 'hi'"),
        ("&nbsp;sns helps&nbsp;", "sns helps", " hel"),
        ("news about lambdas", "news about lambdas", "ews about lambda"),
        ("news about pans", "news about pans", "ews about pa"),
        ("a &amp; b", "a &amp; b", "a &amp; "),
        ("\nbus\n", "bus", "bus"),
        ("1 < 2 and 3 > 2", "1  2", "1  2"),
        ("<br/>", "...", "..."),
        (" ", " ", " "),
        ("&nbsp;&nbsp;x&nbsp;", "x", "x"),
    ],
)
def test_clean_description(spark, raw, modern, legacy):
    assert one(spark, text.clean_description, raw) == modern
    assert one(spark, lambda c: text.clean_description(c, legacy=True), raw) == legacy


def test_clean_title_and_author(spark):
    assert one(spark, text.clean_title, 'a "b" “c”') == "a 'b' “c”"
    assert one(spark, text.default_author, None) == "blank"
    assert one(spark, text.default_author, "") == ""


def test_join_categories(spark):
    assert one(spark, text.join_categories, ["x", "y", "x"], "array<string>") == "x, y, x"
    assert one(spark, text.join_categories, [], "array<string>") == ""
    assert one(spark, text.join_categories, None, "array<string>") == "none"


@pytest.mark.parametrize(
    "s, budget, want",
    [("abcé", 4, "abc"), ("abcé", 5, "abcé"), ("ab🚀", 5, "ab"), ("ab🚀", 6, "ab🚀"), ("€€", 5, "€"), ("", 4, "")],
)
def test_utf8_prefix(spark, s, budget, want):
    assert one(spark, lambda c: text.utf8_prefix(c, budget), s) == want


def test_tagging_text_law(spark):
    s = "é" * 2600 + "x"
    got = one(spark, lambda c: text.tagging_text(F.lit("T"), c), s)
    full = "T " + s
    assert full.startswith(got) and len(got.encode()) <= 5000 and len(got.encode()) >= 4998


def test_lookback_days():
    assert [params.lookback_days(d) for d in (7, 89, 90, "abc", None, 0, -2)] == [7, 89, 1, 1, 1, 0, -2]
    assert params.cutoff(1706659200, 7) == 1706054400
