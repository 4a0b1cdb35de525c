"""Repricing of card trips for what-if reports.

A card fee takes a share of each card trip's amount, rounded to cents
per trip on the exact decimal amount (half away from zero, so 1.75 at 2%
gives 1.72). A card surcharge adds a share, unrounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions.columns import amount_net_of_fee
from meterwise.functions.sql_text import CLEAN_CTE, FEE_CTE, SURCHARGE_CTE, TRIP_COLS, TRIPS_CTE
from meterwise.schema import CARD

DEFAULT_RATE = 0.02


def apply_card_fee(trips: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Card trips (payment type 1) take ``round(amount * (1 - rate), 2)``; other rows unchanged."""
    return trips.withColumn("total_amount", card_fee_amount(rate))


def card_fee_amount(rate: float = DEFAULT_RATE) -> Column:
    """The trip amount net of a card fee (card trips only)."""
    return F.when(F.col("payment_type") == CARD, amount_net_of_fee("total_amount", rate)).otherwise(
        F.col("total_amount")
    )


def card_surcharge_amount(rate: float = DEFAULT_RATE) -> Column:
    """The trip amount with a card surcharge (card trips only), unrounded."""
    return F.when(F.col("payment_type") == CARD, F.col("total_amount") * F.lit(1.0 + rate)).otherwise(
        F.col("total_amount")
    )


def apply_card_surcharge(trips: DataFrame, rate: float = DEFAULT_RATE) -> DataFrame:
    """Card trips take ``amount * (1 + rate)``, not rounded; other rows unchanged."""
    return trips.withColumn("total_amount", card_surcharge_amount(rate))


# Plain-SQL statements of the same results over the delivered trip table (rate 2%).
APPLY_CARD_FEE_SQL = f"WITH {TRIPS_CTE}, {CLEAN_CTE}, {FEE_CTE} SELECT {TRIP_COLS}, total_amount FROM fee"
APPLY_CARD_SURCHARGE_SQL = f"WITH {TRIPS_CTE}, {SURCHARGE_CTE} SELECT {TRIP_COLS}, total_amount FROM sur"
