"""Keyword predicates and the election classification."""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomtally.config import DEFAULT_CONFIG, ReportConfig
from roomtally.functions.names import _col


def contains_any(c, words: Iterable[str], lower: bool = True) -> Column:
    """True when the (lower-cased) text contains any of ``words`` as a bare substring."""
    text = F.lower(_col(c)) if lower else _col(c)
    tests = [text.contains(w) for w in words]
    if not tests:
        return F.lit(False)
    return reduce(lambda a, b: a | b, tests)


def contains_all(c, words: Iterable[str], lower: bool = False) -> Column:
    text = F.lower(_col(c)) if lower else _col(c)
    tests = [text.contains(w) for w in words]
    if not tests:
        return F.lit(True)
    return reduce(lambda a, b: a & b, tests)


def classify_election(factory, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """General when the lower-cased factory holds a general word, else Primary when
    it holds a primary word, else the configured default."""
    f = _col(factory)
    return (
        F.when(contains_any(f, config.general_words), F.lit("General"))
        .when(contains_any(f, config.primary_words), F.lit("Primary"))
        .otherwise(F.lit(config.default_election))
    )
