"""Keyword search over the stored posts: an inverted index and ranked answers.

The index is a folder of three tables: how often each word occurs in which
document, the documents' titles and links, and the number of documents with
their mean length. Postings are range-partitioned and sorted by word, so a
query reads only the row groups that hold its words, and a word of many
documents is spread over several files.

Answers are ranked with the Okapi BM25 weighting (Robertson and Zaragoza, "The
Probabilistic Relevance Framework", 2009).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.operators.publish import SEARCH_DOCUMENTS_SQL

SATURATION, LENGTH_WEIGHT = 1.2, 0.75
TIE = 1e-9  # scores this close, relative to their size, are equal
QUERIES = ("data pipeline", "new region launch", "Café cluster")


def words(text: Column) -> Column:
    """Maximal runs of letters and decimal digits in lower case; none of a null text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.transform(found, F.lower)


def _counted(found: Column) -> Column:
    """Each distinct word of an array with its number ``f``, counted within the row.

    Equal words are neighbours once sorted; a word's number is the distance to
    where the next word begins. So no task keeps a table of the words of all its documents.
    """
    def with_starts(ws):
        starts = F.filter(F.transform(ws, lambda w, i: F.when(~w.eqNullSafe(F.get(ws, i - 1)), i)), lambda i: i.isNotNull())
        return F.struct(ws.alias("words"), starts.alias("starts"))

    def runs(s):
        return F.transform(s["starts"], lambda at, i: F.struct(
            F.get(s["words"], at).alias("word"),
            (F.coalesce(F.get(s["starts"], i + 1), F.size(s["words"])) - at).cast("long").alias("f")))

    # As an element of an array, each step is computed once and not for every word.
    return F.flatten(F.transform(F.transform(F.array(F.sort_array(found)), with_starts), runs))


def build_index(documents: DataFrame, folder: str) -> None:
    """Index the title and description of search documents, one per ``objectID``, into a new folder."""
    listed = documents.select("objectID", "title", "link", F.concat(words(F.col("title")), words(F.col("description"))).alias("words"))
    counted = listed.select("objectID", F.size("words").alias("length"), F.explode(_counted(F.col("words"))).alias("w"))
    postings = counted.select("w.word", "objectID", "length", "w.f")
    postings.repartitionByRange("word", "objectID").sortWithinPartitions("word", "objectID").write.parquet(f"{folder}/postings")
    listed.select("objectID", "title", "link").repartitionByRange("objectID").sortWithinPartitions("objectID").write.parquet(f"{folder}/documents")
    listed.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.avg(F.size("words")), F.lit(0.0)).alias("mean_length")).write.parquet(f"{folder}/totals")


def search(spark: SparkSession, folder: str, queries: Iterable[str] = QUERIES, k: int = 10) -> DataFrame:
    """The ``k`` best documents of an index for every distinct query.

    A document is found by any word of the query and ranked by all of them;
    scores within a relative 1e-9 are ties and go by ``objectID``. Case doesn't
    matter, accents do. A query without a match gives no row.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(words(F.col("query")))).alias("word"))
    # The words of the given queries, to read only their part of the index.
    wanted = [r["word"] for r in asked.select("word").distinct().collect()]
    total = spark.read.parquet(f"{folder}/totals").first()
    postings = spark.read.parquet(f"{folder}/postings").where(F.col("word").isin(wanted))
    held = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    weighted = asked.join(held, "word").select("query", "word", F.log(1 + (total["documents"] - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight"))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(total["mean_length"])
    part = F.col("weight") * (SATURATION + 1) * F.col("f") / (F.col("f") + SATURATION * length)
    # One row for each word of each query: no more than the caller typed.
    scored = postings.join(F.broadcast(weighted), "word").groupBy("query", "objectID").agg(F.sum(part).alias("score"))

    # Documents with equal scores can be many: k of each score are enough, and
    # of those the ones that reach the k-th score, with its ties.
    equal = F.row_number().over(Window.partitionBy("query", "score").orderBy("objectID"))
    few = scored.withColumn("place", equal).where(F.col("place") <= k).drop("place")
    top = few.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "objectID"))).where(F.col("place") <= k)
    least = top.groupBy("query").agg((F.min("score") * (1 - TIE)).alias("least"))
    best = few.join(F.broadcast(least), "query").where("score >= least")
    falling = Window.partitionBy("query").orderBy(F.desc("score"), "objectID")
    drop = F.coalesce(F.lag("score").over(falling) * (1 - TIE) > F.col("score"), F.lit(False)).cast("int")
    stepped = best.withColumn("drop", drop).withColumn("step", F.sum("drop").over(falling))
    ranked = stepped.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("step", "objectID"))).where(F.col("rank") <= k)
    # At most k rows for each query; their ids select the row groups with the titles.
    answers = ranked.select("query", "rank", "objectID", "score").collect()
    documents = spark.read.parquet(f"{folder}/documents").where(F.col("objectID").isin([r["objectID"] for r in answers]))
    found = spark.createDataFrame(answers, "query string, rank int, objectID string, score double")
    return documents.join(F.broadcast(found), "objectID").select("query", "rank", "objectID", "score", "title", "link")


# Expected-result SQL (DuckDB) for the default queries: every document is scored
# directly, without an index.
SEARCH_POSTS_SQL = f"""WITH docs AS ({SEARCH_DOCUMENTS_SQL}),
texts AS (
    SELECT objectID, title, link,
           list_transform(regexp_extract_all(coalesce(title, '') || ' ' || coalesce(description, ''), '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w)) AS words
    FROM docs
),
queries AS (
    SELECT query, unnest(list_distinct(list_transform(regexp_extract_all(query, '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w)))) AS word
    FROM (VALUES {", ".join(f"('{q}')" for q in QUERIES)}) t(query)
),
counted AS (
    SELECT query, word, t.*, len(list_filter(words, lambda w: w = word)) AS f FROM queries, texts t
),
scored AS (
    SELECT query, objectID, title, link, sum(
        ln(1 + ((SELECT count(*) FROM texts) - n + 0.5) / (n + 0.5)) * {SATURATION + 1} * f
        / (f + {SATURATION} * ({1 - LENGTH_WEIGHT} + {LENGTH_WEIGHT} * len(words) / (SELECT avg(len(words)) FROM texts)))) AS score
    FROM counted JOIN (SELECT word, count(DISTINCT objectID) AS n FROM counted WHERE f > 0 GROUP BY word) USING (word)
    WHERE f > 0 GROUP BY ALL
)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, objectID)::INTEGER AS rank, objectID, score, title, link
FROM scored QUALIFY rank <= 10"""
