"""Every table that has reference SQL equals it, on the dirty small tables.

The odd snapshot holds NULLs, repeated rows, repeated keys, junk timestamps
and amounts, case and white-space variants: the edge cases of the build.
"""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows, data_dir, duck_for
from shoplens.operators.sql import available, reference_sql
from shoplens.plans import tables
from shoplens.streaming import jobs as streaming

BATCH = [n for n in available() if not n.startswith("streaming_")]
STREAMING = [n for n in available() if n.startswith("streaming_")]


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd"), duck_for(data_dir("odd"))


@pytest.mark.parametrize("name", BATCH)
def test_batch_table_matches_reference_sql(spark, odd, name):
    folder, con = odd
    assert_same_rows(getattr(tables, name)(spark, folder), con.execute(reference_sql(name)).fetchall())


@pytest.mark.parametrize("name", STREAMING)
def test_streaming_table_matches_reference_sql(spark, odd, name):
    folder, con = odd
    assert_same_rows(getattr(streaming, name)(spark, folder), con.execute(reference_sql(name)).fetchall())
