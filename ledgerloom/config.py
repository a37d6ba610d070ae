"""Settings of a close: group currency, special statement lines and tolerances."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CloseConfig:
    group_currency: str = "EUR"
    taxation_line: str = "taxation"
    tax_recoverable_line: str = "tax_recoverable"
    translation_reserve_line: str = "translation_reserve"
    retained_earnings_line: str = "retained_earnings"
    net_profit_line: str = "net_profit"
    investment_in_associate_line: str = "investment_in_associate"
    share_of_assoc_profit_line: str = "share_of_assoc_profit"
    # Absolute imbalance below which no translation reserve is posted.
    reserve_threshold: str = "0.005"
    # Reconciliation buckets.
    tie_tolerance: int = 1
    rounding_fx_limit: int = 2_000_000
    rounding_fx_share: str = "0.005"
    offset_share: str = "0.01"


DEFAULT = CloseConfig()
