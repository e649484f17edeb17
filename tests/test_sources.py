"""Raw tables round-trip through headed CSV and read back with their declared types."""

from __future__ import annotations

import tempfile
from collections import Counter

from table_checks import data_dir
from shoplens.sources.raw import MISSING_TOKENS, RAW_TABLES, read_raw, write_table


def test_csv_round_trip_keeps_every_value(spark):
    src = data_dir("odd")
    out = tempfile.mkdtemp(prefix="csv-round-trip-")
    for name in RAW_TABLES:
        original = read_raw(spark, src, name)
        write_table(original, f"{out}/{name}.csv", fmt="csv")
        back = read_raw(spark, out, name, fmt="csv")
        assert back.schema == original.schema
        # An export writes a missing value as text, so text that reads like one is missing.
        want = Counter(tuple(None if v in MISSING_TOKENS else v for v in r) for r in original.collect())
        assert Counter(tuple(r) for r in back.collect()) == want, name
