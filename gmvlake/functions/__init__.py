"""Column expressions shared by the operators."""

from gmvlake.functions.days import (
    day_folder,
    day_spine,
    landing_day,
    month_ends,
    parse_day,
    partition_fields,
    reference_month,
)
from gmvlake.functions.hashing import TRACKED, render, row_hash
from gmvlake.functions.money import item_gmv, item_gmv_zero_filled

__all__ = [
    "TRACKED",
    "day_folder",
    "day_spine",
    "item_gmv",
    "item_gmv_zero_filled",
    "landing_day",
    "month_ends",
    "parse_day",
    "partition_fields",
    "reference_month",
    "render",
    "row_hash",
]
