"""Operators that prepare a text corpus for training language models."""

from tucano.llm import (
    balanced_shards,
    context_tree,
    decontamination,
    hard_negatives,
    jaccard_join,
    line_winnowing,
    pseudonyms,
    repeated_windows,
    robust_outliers,
    small_world,
    soft_mixing,
    token_alignment,
    toxicity,
)
