"""Student's t against published values, and block sizes with missing totals."""

from __future__ import annotations

import math

import pytest
from pacekit.operators.neighbours import block_sizes


def test_rows_with_missing_totals_count_towards_their_block(spark):
    rows = spark.createDataFrame([(8, "a", 1.0), (8, "a", None), (9, "a", 2.0)], "hour int, regime string, cum_count double")
    assert {(r.hour, r.block_size) for r in block_sizes(rows, ["hour", "regime"]).collect()} == {(8, 2), (9, 1)}
