"""Properties: partitioning never changes results; code coercion agrees with integer parsing."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from fieldops import jobs
from fieldops.functions.codes import int_code_text


def _rows(df):
    return Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def test_worklist_does_not_depend_on_shuffle_partitions(spark, data_root):
    sf = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(_rows(jobs.repair_worklist(spark, sf, dt.date(2024, 1, 15))))
            results.append(_rows(jobs.plan_golden_record(spark, sf)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[2] and results[1] == results[3]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.integers(min_value=-10**12, max_value=10**12).map(str),
    st.integers(min_value=0, max_value=999).map(lambda n: f"  {n:05d} "),
    st.integers(min_value=-99, max_value=99).map(lambda n: f"+{n}" if n >= 0 else str(n)),
), min_size=1, max_size=20))
def test_integer_text_agrees_with_int(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "code string")
    got = [r[0] for r in df.select(int_code_text("code", T.StringType())).collect()]
    assert got == [str(int(t)) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-1e15, max_value=1e15, allow_nan=False), min_size=1, max_size=20))
def test_fractional_codes_agree_with_int(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "code double")
    got = [r[0] for r in df.select(int_code_text("code", T.DoubleType())).collect()]
    assert got == [str(int(v)) for v in values]
