"""Column expressions shared by the operators: hashing, validation, formatting."""

from cratewise.functions.hashing import portable_hash, shard_of
from cratewise.functions.columns import (
    normalized_code,
    weight_reason,
    is_whole_weight,
    whole_weight,
    manifest_line,
    threshold_pct,
    ceil_div,
)

__all__ = [
    "portable_hash",
    "shard_of",
    "normalized_code",
    "weight_reason",
    "is_whole_weight",
    "whole_weight",
    "manifest_line",
    "threshold_pct",
    "ceil_div",
]
