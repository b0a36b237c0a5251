"""Packing operators: DataFrame in, DataFrame out."""

from cratewise.operators.sharding import shard_items, chunk_items
from cratewise.operators.scans import grouped_scan, positions_within
from cratewise.operators.first_fit import pack_first_fit
from cratewise.operators.ffd import pack_first_fit_decreasing, ffd_bin_counts, ffd_bin_counts_from_histogram, null_safe_join
from cratewise.operators.fixed import pack_fixed_bins
from cratewise.operators.chunked import pack_chunked, pack_weight_lists, first_fit_fold
from cratewise.operators.iterative import pack_iterative
from cratewise.operators.reports import (
    total_weight,
    lower_bound,
    bin_summary,
    accept_bins,
    explode_bins,
    residual_items,
    unallocated_items,
    bin_manifest,
    packing_report,
    round_report,
    validate_packing,
)

__all__ = [
    "shard_items",
    "chunk_items",
    "grouped_scan",
    "positions_within",
    "pack_first_fit",
    "pack_first_fit_decreasing",
    "ffd_bin_counts",
    "ffd_bin_counts_from_histogram",
    "null_safe_join",
    "pack_fixed_bins",
    "pack_chunked",
    "pack_weight_lists",
    "first_fit_fold",
    "pack_iterative",
    "total_weight",
    "lower_bound",
    "bin_summary",
    "accept_bins",
    "explode_bins",
    "residual_items",
    "unallocated_items",
    "bin_manifest",
    "packing_report",
    "round_report",
    "validate_packing",
]
