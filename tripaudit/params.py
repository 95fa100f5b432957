"""Audit parameters.

Every threshold, id list and period the audit uses lives here, in one frozen
dataclass, so a caller can rerun any operator with other values
(``dataclasses.replace(DEFAULT, max_fare=500.0)``) without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Location ids treated as the congestion surcharge zone (sorted).
ZONE_IDS: tuple[int, ...] = (
    4, 24, 79, 107, 113, 114, 137, 140, 141, 142, 143, 144, 148, 151, 161, 162, 163,
    164, 170, 186, 229, 230, 231, 233, 236, 237, 238, 239, 246, 249, 261, 262, 263,
)

# Drop-off locations treated as the zone border.
BORDER_IDS: tuple[int, ...] = (142, 143, 238, 239)

# Fraud rule names, in the order the rules are tested.
IMPOSSIBLE_SPEED = "Impossible Speed"
SHORT_DURATION = "Short Duration"
STATIONARY_RIDE = "Stationary Ride"
HIGH_FARE = "High Fare"


@dataclass(frozen=True)
class AuditParams:
    """Knobs of the audit, with the published defaults."""

    target_year: int = 2025
    fleets: tuple[str, ...] = ("yellow", "green")

    # Fraud rules: speed above, duration below, fare above (all strict).
    max_speed_mph: float = 65.0
    min_duration_minutes: float = 1.0
    max_fare: float = 1000.0

    zone_ids: tuple[int, ...] = ZONE_IDS
    border_ids: tuple[int, ...] = BORDER_IDS

    # First-quarter comparison: pickup years and an inclusive month range.
    period_years: tuple[int, ...] = (2024, 2025)
    period_months: tuple[int, int] = (1, 3)

    top_k: int = 3

    # Missing-month imputation: target month, donor months with their keep
    # rates, and the fleets that are imputed.
    impute_target: str = "2025-12"
    impute_donors: tuple[tuple[str, float], ...] = (("2023-12", 0.3), ("2024-12", 0.7))
    impute_fleets: tuple[str, ...] = ("yellow",)
    impute_seed: int = 42

    # Month whose daily demand is forecast from the months before it.
    forecast_month: str = "2025-11"

    # City-centre weather station, as requested from the weather service.
    station_latitude: float = 40.7831
    station_longitude: float = -73.9712

    @property
    def donor_months(self) -> tuple[str, ...]:
        return tuple(m for m, _ in self.impute_donors)

    def expected_months(self) -> list[str]:
        """Months the catalog expects: the target year, then the donor months."""
        months = [f"{self.target_year}-{m:02d}" for m in range(1, 13)]
        return months + [m for m in self.donor_months if m not in months]


DEFAULT = AuditParams()
