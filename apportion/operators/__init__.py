"""DataFrame operators: totals and shares, ranks, joins, scoping, columns,
map classes, repeated rows, top-k and sketches."""

from apportion.operators.aggregate import (
    breakdown,
    flagged_share,
    order_by_total,
    share_breakdown,
    strict_sum,
    value_counts,
    with_share,
)
from apportion.operators.classes import value_classes
from apportion.operators.columns import (
    clean_names,
    drop_columns,
    drop_matching,
    move_to_front,
    rename_columns,
    rename_positional,
    select_by_suffix,
    select_renamed,
)
from apportion.operators.duplicates import distinct_rows, duplicate_rows, multiset_merge
from apportion.operators.joins import (
    join_boundaries,
    join_inner_mapped,
    join_inner_using,
    join_left_natural,
    join_on,
    semi_scope,
    unmatched_rows,
)
from apportion.operators.ranking import rank_descending, rank_descending_distributed, rank_spread
from apportion.operators.scope import (
    apply_exclusions,
    first_keys_in_order,
    first_rows,
    keep_keys,
    keyword_screen,
)
from apportion.operators.sketches import approx_distinct_by, approx_quantiles_by
from apportion.operators.topk import top_k_per_group

__all__ = [
    "apply_exclusions",
    "approx_distinct_by",
    "approx_quantiles_by",
    "breakdown",
    "clean_names",
    "distinct_rows",
    "drop_columns",
    "drop_matching",
    "duplicate_rows",
    "first_keys_in_order",
    "first_rows",
    "flagged_share",
    "join_boundaries",
    "join_inner_mapped",
    "join_inner_using",
    "join_left_natural",
    "join_on",
    "keep_keys",
    "keyword_screen",
    "move_to_front",
    "multiset_merge",
    "order_by_total",
    "rank_descending",
    "rank_descending_distributed",
    "rank_spread",
    "rename_columns",
    "rename_positional",
    "select_by_suffix",
    "select_renamed",
    "semi_scope",
    "share_breakdown",
    "strict_sum",
    "top_k_per_group",
    "unmatched_rows",
    "value_classes",
    "value_counts",
    "with_share",
]
