"""Column expressions used across the reports."""

from meterwise.functions.columns import (
    EXACT,
    PRICE,
    amount_net_of_fee,
    exact_sum,
    fee_factor,
    normalised_flag,
    ratio,
    year_month_label,
)

__all__ = [
    "EXACT",
    "PRICE",
    "amount_net_of_fee",
    "exact_sum",
    "fee_factor",
    "normalised_flag",
    "ratio",
    "year_month_label",
]
