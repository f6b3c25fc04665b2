"""Available stock and days of cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def available_quantity_col(prefix: str = "") -> Column:
    """On hand plus on order minus committed; may be negative."""
    return (F.col(f"{prefix}on_hand_qty") + F.col(f"{prefix}on_order_qty")
            - F.col(f"{prefix}committed_qty"))


def stock_levels(on_hand: DataFrame) -> DataFrame:
    """part_id and available ``quantity`` per snapshot row."""
    return on_hand.select("part_id", available_quantity_col().alias("quantity"))


def attach_stock(df: DataFrame, on_hand: DataFrame) -> DataFrame:
    """Left-join the available quantity by exact part_id: rows without a
    snapshot row keep a NULL quantity."""
    return df.join(stock_levels(on_hand), "part_id", "left")


def days_of_cover_col(quantity: str | Column, annual: str | Column, days_per_year: int) -> Column:
    """Days the quantity lasts at an annual rate: quantity / (annual/365),
    rounded half away from zero.  NULL for a NULL quantity or a zero rate; a
    negative rate gives a negative count."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    a = F.col(annual) if isinstance(annual, str) else annual
    daily = a / F.lit(float(days_per_year))
    return F.round(F.try_divide(q.cast("double"), daily), 0)
