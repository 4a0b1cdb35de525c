"""Reading monthly trip files and delivered trip tables into the typed trips table."""

from meterwise.sources.trips import (
    MissingInputError,
    delivered_year,
    monthly_paths,
    period_row_counts,
    read_trips,
    register_period_views,
    scan_monthly_files,
    tag_source_month,
    trips_from_records,
    union_months,
)

__all__ = [
    "MissingInputError",
    "delivered_year",
    "monthly_paths",
    "period_row_counts",
    "read_trips",
    "register_period_views",
    "scan_monthly_files",
    "tag_source_month",
    "trips_from_records",
    "union_months",
]
