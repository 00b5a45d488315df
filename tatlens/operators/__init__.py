"""Reusable relational building blocks of the jobs."""

from tatlens.operators.aggregates import (
    conditional_count_distinct,
    conditional_min,
    count_distinct,
    nearest_rank_percentile,
)
from tatlens.operators.joins import left_join_skew_safe, left_join_spread_nulls, match_flag_join
from tatlens.operators.lookback import event_time_lookback, partition_lookback
from tatlens.operators.unions import union_all
from tatlens.operators.windows import latest_per_key

__all__ = [
    "conditional_count_distinct", "conditional_min", "count_distinct", "nearest_rank_percentile",
    "left_join_skew_safe", "left_join_spread_nulls", "match_flag_join", "event_time_lookback", "partition_lookback",
    "union_all", "latest_per_key",
]
