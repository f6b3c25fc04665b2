"""Receipt totals and the five-year receipt profile of each part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.config import ForecastConfig
from stockcast.functions.columns import eligible_part, ratio_round
from stockcast.operators.demand import any_nonzero, eligible_parts, yearly_columns, zero_fill


def receipt_profile(parts: DataFrame, receipts: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Yearly received quantity (``rcpt_<y>``) and receipt lines
    (``num_rcpt_<y>``) per eligible master part, zero-filled, with their
    yearly means.  Only parts with some non-zero yearly quantity are kept:
    lines whose quantities cancel, or counts alone, do not qualify."""
    qty = [f"rcpt_{y}" for y in cfg.years]
    cnt = [f"num_rcpt_{y}" for y in cfg.years]
    totals = yearly_columns(receipts.where(eligible_part("part_id", cfg)), cfg, "rcpt_", "num_rcpt_")
    prof = zero_fill(eligible_parts(parts, cfg).select("part_id", "vendor_id")
                     .join(totals, "part_id", "left"), qty + cnt)
    prof = prof.where(any_nonzero(qty))
    n = F.lit(cfg.n_years)
    sum_qty = sum((F.col(c) for c in qty[1:]), F.col(qty[0]))
    sum_cnt = sum((F.col(c) for c in cnt[1:]), F.col(cnt[0]))
    return prof.select("part_id", "vendor_id", *qty, *cnt,
                       ratio_round(sum_qty, n, 2).alias("avg_annual_receipt"),
                       ratio_round(sum_cnt, n, 2).alias("avg_annual_num_receipt"))
