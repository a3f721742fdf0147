"""Validated, immutable parameter sets for cleaning, segmentation and analysis."""

from __future__ import annotations

from dataclasses import dataclass

PRICE_STRATEGIES = ("median", "category_median", "drop")
REGION_STRATEGIES = ("mode", "drop")


@dataclass(frozen=True)
class CleaningConfig:
    drop_duplicate_keys: bool = True
    fix_negative_quantities: bool = True
    missing_price_strategy: str = "median"
    missing_region_strategy: str = "mode"
    min_valid_price: float = 0.01
    max_valid_price: float = 100000.0

    def __post_init__(self) -> None:
        if self.missing_price_strategy not in PRICE_STRATEGIES:
            raise ValueError(
                f"missing_price_strategy must be one of {PRICE_STRATEGIES}, "
                f"got {self.missing_price_strategy!r}"
            )
        if self.missing_region_strategy not in REGION_STRATEGIES:
            raise ValueError(
                f"missing_region_strategy must be one of {REGION_STRATEGIES}, "
                f"got {self.missing_region_strategy!r}"
            )
        if not (0 < self.min_valid_price < self.max_valid_price):
            raise ValueError("need 0 < min_valid_price < max_valid_price")


@dataclass(frozen=True)
class SegmentConfig:
    champion_min_orders: int = 5
    champion_recency_days: int = 30
    loyal_min_orders: int = 3
    at_risk_recency_days: int = 90
    new_customer_window_days: int = 30

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value < 0:
                raise ValueError(f"{name} must be >= 0, got {value}")


@dataclass(frozen=True)
class AnalysisConfig:
    high_return_threshold: float = 0.15
    min_category_volume: int = 50
    min_sku_volume: int = 20
    top_n_return_drivers: int = 5
    top_n_insights: int = 5
    mom_decline_threshold: float = -0.10
    # Floors of the insight detectors.
    region_drop_min_pp: float = 2.0
    compression_min_pp: float = 1.5
    churn_min_customers: int = 10
    churn_min_revenue_share: float = 0.005
    max_seasonal_insights: int = 2
    peak_months: tuple[int, ...] = (11, 12)
    reserve_sku_slot: bool = True
    pareto_top_n: int = 12

    def __post_init__(self) -> None:
        if not (0 < self.high_return_threshold < 1):
            raise ValueError("high_return_threshold must lie in (0, 1)")
        if not self.mom_decline_threshold < 0:
            raise ValueError("mom_decline_threshold must be negative")
        for name in ("min_category_volume", "min_sku_volume", "top_n_return_drivers",
                     "top_n_insights"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    @property
    def threshold_pct(self) -> float:
        return round(self.high_return_threshold * 100.0, 10)

    @property
    def mom_threshold_pct(self) -> float:
        return round(self.mom_decline_threshold * 100.0, 10)
