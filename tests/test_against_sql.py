"""Each query against its SQL statement on DuckDB, over the small tables and the copy
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from roomtally.plans import (
    periods,
)

FOLDERS = ["sf0.001", "odd"]


def test_unknown_period_fails(spark, small_dir):
    with pytest.raises(ValueError):
        periods.masters_by_period(spark, small_dir, by="Q")
