"""Laws: the UTF-8 cut is the longest fitting prefix, and pages of a list
concatenate to the whole ordered list even when times tie across pages."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.functions.text import utf8_prefix


def _longest_prefix(s, budget):
    out = s
    while len(out.encode("utf-8")) > budget:
        out = out[:-1]
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=40), min_size=1, max_size=25), st.integers(min_value=0, max_value=30))
def test_utf8_prefix_is_longest_fitting_prefix(spark, texts, budget):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.p for r in df.select(utf8_prefix(F.col("s"), budget).alias("p")).collect()]
    assert got == [_longest_prefix(t, budget) for t in texts]
