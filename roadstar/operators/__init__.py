"""Domain-free DataFrame operators used by the jobs."""

from roadstar.operators.asof import latest_within, longest_gap, nearest_instants, nearest_matches
from roadstar.operators.keys import dense_key, next_keys, number_rows
from roadstar.operators.reshape import conform_schema, union_all, union_distinct, unpivot_by_dimension
from roadstar.operators.stats import lower_quantile

__all__ = [
    "conform_schema",
    "dense_key",
    "latest_within",
    "longest_gap",
    "lower_quantile",
    "nearest_instants",
    "nearest_matches",
    "next_keys",
    "number_rows",
    "union_all",
    "union_distinct",
    "unpivot_by_dimension",
]
