"""Physical plans: filters reach the scan, list queries read only list columns,
top-k queries never sort whole tables, and counts combine before the shuffle."""

import datetime as dt

from feedloom import jobs


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_latest_visible_is_a_pruned_top_k(spark, sf001):
    plan = _plan(jobs.latest_visible(spark, sf001))
    assert "TakeOrderedAndProject(limit=25" in plan
    assert "PushedFilters: [IsNotNull(timest), IsNotNull(visible), GreaterThan(timest,1)" in plan
    assert "rawhtml" not in plan and "fulltxt" not in plan


def test_latest_by_source_all_limits_each_source_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.latest_by_source_all(spark, sf001))
    partial = plan.index("WindowGroupLimit")
    exchange = plan.index("Exchange hashpartitioning(blogsource")
    assert "Partial" in plan[exchange:] and partial < exchange
    assert "rawhtml" not in plan


def test_counts_combine_map_side(spark, sf001):
    plan = _plan(jobs.count_by_source(spark, sf001))
    assert "partial_count(1)" in plan
    assert "ReadSchema: struct<timest:bigint,blogsource:string>" in plan


def test_next_page_pushes_the_cursor(spark, sf001):
    plan = _plan(jobs.next_page(spark, sf001, ct=1709000000, cg="g"))
    assert "LessThanOrEqual(timest,1709000000)" in plan
    assert "TakeOrderedAndProject(limit=26" in plan


def test_known_guid_scan_reads_three_columns_with_the_cutoff_pushed(spark, sf001):
    from feedloom import params

    plan = _plan(jobs.known_guids(spark, sf001))
    assert "ReadSchema: struct<guid:string,timest:bigint,visible:string>" in plan
    assert f"GreaterThan(timest,{params.cutoff(params.DEFAULT_AS_OF, 1)})" in plan


def test_detail_versions_use_no_window_per_guid(spark, sf001):
    # The only window left sums one row per sorted partition into offsets.
    plan = _plan(jobs.post_detail_many(spark, sf001))
    assert "windowspecdefinition(guid" not in plan
    assert "windowspecdefinition(_pid" in plan


def test_feed_documents_are_parsed_once_and_never_moved(spark, sf001):
    from feedloom.operators import entries as E
    from feedloom.sources import feeds
    from feedloom.tables import read_table

    parsed = feeds.parse_polls(read_table(spark, sf001, "feed_polls"))
    for df in (E.validate_entries(parsed), feeds.entries_and_rejects(parsed), E.fresh_entries(parsed)):
        plan = _plan(df)
        assert plan.count("FileScan parquet") == 1
        moved = plan[: plan.index("Exchange")]
        assert "body#" not in moved


def test_new_posts_get_their_page_content_without_a_shuffle(spark, tmp_path, monkeypatch):
    from feedloom.plans import ingest
    from feedloom.tables import ARTICLE_FETCHES, ENTITY_LEXICON

    plans, stage = {}, ingest.stage_table

    def staged(df, path):
        plans[path.rsplit("/", 1)[1]] = _plan(df)
        return stage(df, path)

    monkeypatch.setattr(ingest, "stage_table", staged)
    at = dt.datetime(2024, 3, 1)
    posts = spark.createDataFrame(
        [(g, t, link, "t", "d", None, [], "s") for g, t, link in [("a", 5, "l1"), ("a", 6, "l1"), ("b", 5, "l2"), ("c", 5, "l3")]],
        "guid string, timest long, link string, title string, description string, author string, terms array<string>, blogsource string")
    pages = [("l1", at, 200, None, "<article>x</article>"), ("l2", at, 200, None, "<body><div>y</div></body>"), ("l3", at, 404, None, None)]
    records, missing = ingest.enrich(
        posts, spark.createDataFrame(pages, ARTICLE_FETCHES), spark.createDataFrame([("X Y", "PERSON")], ENTITY_LEXICON), str(tmp_path))
    assert sorted((r.guid, r.timest, r.link, r.rawhtml, r.fulltxt) for r in records.collect()) == [
        ("a", 5, "l1", "x", "x"), ("a", 6, "l1", "x", "x"), ("b", 5, "l2", "y", "y")]
    assert [r.guid for r in missing.collect()] == ["c"]
    assert "Exchange" not in plans["records"]
