"""Document statistics against plain Python, and the trees on labels that they haven't seen."""

import re

import numpy as np
import pyarrow as pa

from feedloom.llm import quality as Q

# Made up: repeated lines and windows, symbols, odd spaces.
TEXTS = [None, "", "\n\n", "one", "a b c d e f g h a b c d e f g h i", "x y\nx y\n \nx y\nX y", "é <b> 漢字 | $5", "\vq\x1fr s\n\n",
         "w " * 20, "a b c d e f g h\na b c d e f g h", "line\r\nline\nline\r\n", "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 9"]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), len(lines)]


def test_counts(spark, odd_dir):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").collect()][:200]
    assert Q.text_counts(pa.array(texts))[:, :6].tolist() == [plain_counts(t) for t in texts]
    assert Q.text_counts(pa.array([], pa.string())).shape == (0, len(Q.COUNTS))


def test_score_never_rises_against_its_sign():
    rng = np.random.default_rng(2)
    rows = rng.random((3000, 3))
    # The first feature helps in the labels although it may not; the second hurts with noise.
    good = rng.random(3000) < 0.2 + 0.5 * rows[:, 0] * (rows[:, 2] > 0.5) + 0.3 * (rows[:, 1] < 0.5)
    model = Q.train(rows, good, signs=[-1, -1, 0])
    for j in (0, 1):
        grid = np.repeat(rng.random((50, 3)), 101, 0)
        grid[:, j] = np.tile(np.linspace(0, 1, 101), 50)
        assert (np.diff(model.scores(grid).reshape(50, 101), axis=1) <= 1e-12).all()
    free = Q.train(rows, good, signs=[0, 0, 0])
    assert free.scores(np.array([[0.9, 0.5, 0.9]]))[0] > free.scores(np.array([[0.1, 0.5, 0.9]]))[0] + 0.1


def test_held_out_labels(spark, sf001):
    """Learned from half of the labels, the verdict agrees with the others."""
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    found = Q.judge_documents(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    long = found[found.n_words >= 20]
    assert long[long.quality == 1].kept.mean() >= 0.99
    assert long[long.quality == 0].kept.mean() <= 0.1


def test_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").selectExpr("*", "1 as score", "2 as n_words")
    found = Q.judge_documents(docs, spark.read.parquet(f"{odd_dir}/labels.parquet"))
    assert found.count() == docs.count()
    assert found.where("kept and base_failed").isEmpty()


def test_without_labels_the_limits_decide(spark):
    # Made up: one text of 20 words, one of 19, none, and one that repeats itself.
    rows = [(1, " ".join(map(str, range(20)))), (2, " ".join(map(str, range(19)))), (3, None), (None, "a " * 50), (1, " ".join(map(str, range(20))))]
    docs, none = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")
    assert sorted((str(r.doc_id), r.kept) for r in Q.judge_documents(docs, none).collect()) == [("1", True), ("1", True), ("2", False), ("3", False), ("None", False)]
    assert Q.judge_documents(docs.limit(0), none).count() == 0
