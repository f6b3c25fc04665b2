"""Forecast parameters.

The defaults are the standard settings of the purchasing reports: five
calendar years 2017-2021, the trend multiplier 0.978 (the one-sided 80 % t value
at 3 degrees of freedom), the mean multiplier 1.638 (the one-sided 90 % t value
at 3 degrees of freedom), 365 days a year, the part-number prefixes of test and
internal parts that reports leave out, and the vendor groups that get their own
report section.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


# Part-number prefixes of test and internal parts, excluded from every report
# (compared without regard to case).
EXCLUDED_PREFIXES = ("TST", "LBL", "LRS", "BRP", "CYL", "ISS")

# Vendor-id prefixes that get a report section of their own, besides "all".
VENDOR_GROUPS = ("RFD", "LSA", "ACR")


@dataclass(frozen=True)
class ForecastConfig:
    """Parameters shared by the forecast, receipt and report jobs."""

    first_year: int = 2017
    n_years: int = 5
    t_trend: float = 0.978
    t_mean: float = 1.638
    days_per_year: int = 365
    excluded_prefixes: tuple[str, ...] = field(default=EXCLUDED_PREFIXES)
    vendor_groups: tuple[str, ...] = field(default=VENDOR_GROUPS)

    def __post_init__(self) -> None:
        if self.n_years < 3:
            raise ValueError("a trend with error bounds needs at least three years")

    @property
    def years(self) -> list[int]:
        return [self.first_year + k for k in range(self.n_years)]

    @property
    def last_year(self) -> int:
        return self.first_year + self.n_years - 1

    def with_window(self, first_year: int, n_years: int, t_trend: float, t_mean: float) -> "ForecastConfig":
        """A copy for another run of years; the multipliers must be given
        because the defaults are only valid for five years."""
        return replace(self, first_year=first_year, n_years=n_years, t_trend=t_trend, t_mean=t_mean)


DEFAULT_CONFIG = ForecastConfig()
