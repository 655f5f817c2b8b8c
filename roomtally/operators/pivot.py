"""Cross-tabs with 'All' margins, in long form, and their wide presentation.

A cross-tab groups a measure by row keys and column keys and adds three margins:
per row-key combination over all columns, per column over all rows, and a grand
total.  ``within`` keys (a room, a team) are kept in every grouping set, so the
margins of every room come out of one job.

Plan shape: aggregate to the finest grain first (partial aggregation before the
shuffle), then expand that small result into the four grouping sets and aggregate
again.  Expanding the raw rows instead would multiply the shuffled data by four.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.config import ALL_LABEL

# Aggregate by name: (first aggregate, how partial results merge).
AGGREGATES = {
    "sum": (F.sum, F.sum),
    "count": (F.count, F.sum),
    "min": (F.min, F.min),
    "max": (F.max, F.max),
}


def _not_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols], F.lit(True))


def grouped_with_margins(
    df: DataFrame,
    row_keys: Sequence[str],
    col_keys: Sequence[str],
    value: str | None,
    aggfunc: str = "sum",
    within: Sequence[str] = (),
    out: str = "value",
    label: str = ALL_LABEL,
    total_flag: str | None = None,
) -> DataFrame:
    """Long cross-tab: one row per observed cell plus the 'All' margins.

    Rows with a null key are left out of cells and margins alike.  Rolled-up keys carry
    ``label``; ``within`` keys never roll up.  ``value=None`` counts rows.
    ``total_flag`` names a column that is true where the row keys are rolled up, which tells
    a total from a key that is itself called ``label``.
    """
    if aggfunc not in AGGREGATES:
        raise ValueError(f"unknown aggregate {aggfunc!r}; choose one of {sorted(AGGREGATES)}")
    first, merge = AGGREGATES[aggfunc]
    within, row_keys, col_keys = list(within), list(row_keys), list(col_keys)
    keys = within + row_keys + col_keys
    measure = F.lit(1) if value is None else F.col(value)
    base = (
        df.where(_not_null(keys))
        .groupBy(*keys)
        .agg(first(measure).alias("_v"))
    )
    sets = [keys, within + row_keys, within + col_keys, within]
    agg = base.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in keys]).agg(
        merge("_v").alias(out), *[F.grouping(c).alias(f"_g_{c}") for c in row_keys + col_keys]
    )
    labelled = [F.col(c) for c in within] + [
        F.when(F.col(f"_g_{c}") == 1, F.lit(label)).otherwise(F.col(c).cast("string")).alias(c)
        for c in row_keys + col_keys
    ]
    flag = [(F.col(f"_g_{row_keys[0]}") == 1).alias(total_flag)] if total_flag else []
    return agg.select(*labelled, *flag, F.col(out).cast("bigint").alias(out))


def widen(
    long: DataFrame,
    index: Sequence[str],
    column: str,
    values: Sequence[str],
    value: str,
) -> DataFrame:
    """Wide view of a long cross-tab: one column per ``values`` entry, in that order.

    The column list is passed explicitly, so no discovery job runs and the schema
    is known before any data is read.
    """
    return long.groupBy(*index).pivot(column, list(values)).agg(F.first(value))


def period_columns(long: DataFrame, column: str = "period", label: str = ALL_LABEL) -> list[str]:
    """Column order of a wide period table: 'All' first, then periods newest first.

    Only the distinct period labels (one per week or month) reach the driver.
    """
    periods = [r[0] for r in long.where(F.col(column) != label).select(column).distinct().collect()]
    return [label] + sorted(periods, reverse=True)
