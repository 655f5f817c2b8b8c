"""Table operators: cross-tabs with margins, subtotal tables and orderings."""

from roomtally.operators.ordering import global_position, group_position, is_label, rank_of
from roomtally.operators.pivot import AGGREGATES, grouped_with_margins, period_columns, widen

__all__ = [
    "AGGREGATES",
    "global_position",
    "group_position",
    "grouped_with_margins",
    "is_label",
    "period_columns",
    "rank_of",
    "widen",
]
