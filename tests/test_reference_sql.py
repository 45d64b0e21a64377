"""Every job with a stated result equals its DuckDB reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import numpy as np
import pytest

from terramosaic.plans import  maps, series
from terramosaic.plans.cube import run_composite_cube

from .compare import assert_same, duckdb_rows


def test_connected_patches_across_tiles(spark, sf001):
    """Tiny tiles force most patches to be merged across tile borders."""
    data_dir = sf001
    assert_same(maps.run_connected_patches(spark, data_dir, tile=4), maps.CONNECTED_PATCHES_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalised_input_equals_reference_sql(spark, data_root, folder):
    """Compared with a tolerance, as the order of summing moves the last digit of a float."""
    data_dir = os.path.join(data_root, folder)
    expected = {r[:3]: r[3:] for r in duckdb_rows(series.NORMALISED_MODEL_INPUT_SQL, data_dir)[1]}
    got = {tuple(r[:3]): tuple(r[3:]) for r in series.run_normalised_model_input(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] for k in expected)
    order = sorted(expected)
    np.testing.assert_allclose([got[k][1] for k in order], [expected[k][1] for k in order], rtol=1e-5, atol=1e-5)
