"""Readers and item builders: typed scans of the input tables and validated item tables."""

from cratewise.sources.schemas import SCHEMAS
from cratewise.sources.tables import read_table, read_stream
from cratewise.sources.items import items_from_table, generate_items, uniform_bins
from cratewise.sources.feed import (
    distinct_records,
    current_records,
    packable_parcels,
    quarantined_records,
)

__all__ = [
    "SCHEMAS",
    "read_table",
    "read_stream",
    "items_from_table",
    "generate_items",
    "uniform_bins",
    "distinct_records",
    "current_records",
    "packable_parcels",
    "quarantined_records",
]
