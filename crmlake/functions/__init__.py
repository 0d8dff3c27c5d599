"""Column expressions: lenient parsers of exported text and the report's business rules."""

from crmlake.functions.parse import (
    cast_date,
    days_ago,
    iso_prefix_date,
    iso_wall_timestamp,
    strict_date,
    to_bool,
    to_float,
    to_int,
    trim_ws,
)
from crmlake.functions.rules import (
    canonical_label,
    consolidate_category,
    default_if_null,
    display_name,
    in_service_flag,
)

__all__ = [
    "canonical_label",
    "cast_date",
    "consolidate_category",
    "days_ago",
    "default_if_null",
    "display_name",
    "in_service_flag",
    "iso_prefix_date",
    "iso_wall_timestamp",
    "strict_date",
    "to_bool",
    "to_float",
    "to_int",
    "trim_ws",
]
