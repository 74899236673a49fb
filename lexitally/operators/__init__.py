"""DataFrame building blocks: tokens to counts, merging, stop words, ranking
and positions."""

from lexitally.operators.counting import (
    count_words,
    drop_empty_tokens,
    explode_tokens,
    merge_counts,
    remove_stop_words,
)
from lexitally.operators.positions import global_positions, positions_in_group
from lexitally.operators.ranking import most_frequent, top_k, top_k_per_group

__all__ = [
    "count_words", "drop_empty_tokens", "explode_tokens", "global_positions",
    "merge_counts", "most_frequent", "positions_in_group", "remove_stop_words",
    "top_k", "top_k_per_group",
]
