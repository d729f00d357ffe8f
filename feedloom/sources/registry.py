"""The feed registry: a text list of ``name, url`` lines.

A name listed twice keeps its last line; a URL under several names stays
under each; blank lines, comment lines without a comma and the reserved name
``all`` are skipped. Only the first comma splits, so URLs may hold commas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import params

_EDGE_SPACE = r"\A\s+|\s+\z"


def read_registry_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry text file into ``line_no, line`` rows (1-based numbers).

    The file is read whole and split into numbered lines, so numbering never
    depends on how the file is split into tasks; a registry is a small file.
    """
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split("value", r"\r?\n", -1)).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def registry_entries(lines: DataFrame) -> DataFrame:
    """Every usable line as ``blogsource, url, line_no``, before repeats are resolved."""
    has_comma = F.col("line").contains(",")
    name = F.regexp_replace(F.substring_index("line", ",", 1), _EDGE_SPACE, "")
    url = F.regexp_replace(F.regexp_extract("line", r"(?s)^[^,]*,(.*)$", 1), _EDGE_SPACE, "")
    return (
        lines.where(has_comma)
        .select(name.alias("blogsource"), url.alias("url"), F.col("line_no").cast("bigint").alias("line_no"))
        .where((F.col("blogsource") != "") & (F.col("url") != "") & (F.col("blogsource") != params.ALL))
    )


def read_feed_registry(lines: DataFrame) -> DataFrame:
    """One row per feed name with the URL and number of its last line."""
    last = F.max_by(F.struct("url", "line_no"), F.col("line_no"))
    return registry_entries(lines).groupBy("blogsource").agg(last.alias("l")).select(
        "blogsource", "l.url", "l.line_no"
    )


def registry_conflicts(lines: DataFrame) -> DataFrame:
    """Names listed on several lines, and URLs that several names point to."""
    entries = registry_entries(lines)
    by_name = (
        entries.groupBy("blogsource")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(F.struct("line_no", "url"))).alias("u"))
        .where(F.col("n") > 1)
        .select(
            F.lit("name").alias("kind"), F.col("blogsource").alias("value"),
            F.array_distinct(F.transform("u", lambda x: x["url"])).alias("members"),
        )
    )
    by_url = (
        read_feed_registry(lines)
        .groupBy("url")
        .agg(F.sort_array(F.collect_set("blogsource")).alias("members"))
        .where(F.size("members") > 1)
        .select(F.lit("url").alias("kind"), F.col("url").alias("value"), "members")
    )
    return by_name.unionByName(by_url)


# Expected-result SQL (DuckDB) for the registry: usable lines split at the first
# comma, edges stripped, the last line of each name kept.
_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
FEEDS_CTE = f"""
registry_lines AS (
    SELECT line_no,
           trim(substr(line, 1, strpos(line, ',') - 1), {_WS}) AS blogsource,
           trim(substr(line, strpos(line, ',') + 1), {_WS}) AS url
    FROM feed_registry_lines
    WHERE strpos(line, ',') > 0
),
feeds AS (
    SELECT blogsource, arg_max(url, line_no) AS url, max(line_no)::BIGINT AS line_no
    FROM registry_lines
    WHERE blogsource <> '' AND url <> '' AND blogsource <> 'all'
    GROUP BY blogsource
)"""

FEED_REGISTRY_SQL = f"WITH {FEEDS_CTE} SELECT blogsource, url, line_no FROM feeds"

REGISTRY_CONFLICTS_SQL = f"""WITH {FEEDS_CTE},
kept AS (
    SELECT * FROM registry_lines WHERE blogsource <> '' AND url <> '' AND blogsource <> 'all'
),
name_urls AS (
    SELECT blogsource, url, min(line_no) AS first_line FROM kept GROUP BY blogsource, url
),
names AS (
    SELECT blogsource FROM kept GROUP BY blogsource HAVING count(*) > 1
)
SELECT 'name' AS kind, n.blogsource AS value, list(u.url ORDER BY u.first_line) AS members
FROM names n JOIN name_urls u USING (blogsource)
GROUP BY n.blogsource
UNION ALL
SELECT 'url' AS kind, url AS value, list(blogsource ORDER BY blogsource) AS members
FROM feeds GROUP BY url HAVING count(*) > 1"""
