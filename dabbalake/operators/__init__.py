"""DataFrame operators shared by the jobs."""

from dabbalake.operators.aggregate import (
    group_by_non_null,
    ordered,
    rank_desc_within,
    sum_if,
    top_k,
    with_share_of_total,
)
from dabbalake.operators.rows import (
    drop_missing,
    filter_distinct_from,
    filter_equal,
    filter_not_blank,
    filter_not_equal,
    filter_not_null,
    filter_range,
    keep_first,
)

__all__ = [
    "drop_missing",
    "filter_distinct_from",
    "filter_equal",
    "filter_not_blank",
    "filter_not_equal",
    "filter_not_null",
    "filter_range",
    "group_by_non_null",
    "keep_first",
    "ordered",
    "rank_desc_within",
    "sum_if",
    "top_k",
    "with_share_of_total",
]
