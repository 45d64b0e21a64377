"""The composite's exact median and cloud fallback against NumPy on generated observation groups."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from terramosaic.operators.composite import composite_from_groups

ENTRY = T.StructType([T.StructField("scene_id", T.StringType()), T.StructField("clear", T.BooleanType()),
                      T.StructField("b02", T.IntegerType())])
GROUPS = T.StructType([T.StructField("chip_id", T.StringType()), T.StructField("y", T.IntegerType()),
                       T.StructField("x", T.IntegerType()), T.StructField("bin", T.IntegerType()),
                       T.StructField("obs", T.ArrayType(ENTRY))])

observation = st.tuples(st.booleans(), st.one_of(st.none(), st.integers(0, 65535)))
groups = st.lists(st.lists(observation, min_size=0, max_size=9), min_size=1, max_size=60)


def expected(group, mode):
    clear = [v for c, v in group if c and v is not None]
    every = [v for _, v in group if v is not None]
    med = (lambda xs: float(np.median(xs)) if xs else None)
    if mode == "masked":
        return med(clear)
    if mode == "all":
        return med(every)
    m = med(clear) if clear else med(every)
    return None if m is None else math.floor(m)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups)
def test_median_and_fallback_match_numpy(spark, gs):
    rows = [("c", i, 0, 0, [(f"s{j}", c, v) for j, (c, v) in enumerate(g)]) for i, g in enumerate(gs)]
    df = spark.createDataFrame(rows, GROUPS)
    for mode in ("cloudfree", "masked", "all"):
        got = {r["y"]: r["b02"] for r in composite_from_groups(df, mode, bands=("b02",)).collect()}
        assert got == {i: expected(g, mode) for i, g in enumerate(gs)}, mode
