"""Scoring parameters of the stress model.

Every weight, cut-off, frame length and category list that a job uses lives
here, so a job is reproducible from its code plus one frozen settings object.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Spending categories treated as high-risk behaviour (in the order the model lists them).
HIGH_RISK_CATEGORIES = ("payday_loan", "atm_cash", "gambling", "alcohol_tobacco")

# The six customer cohorts a holder can belong to.
COHORTS = (
    "stable_earner",
    "gig_worker",
    "stressed_spender",
    "financially_distressed",
    "high_earner",
    "recovering",
)

# Accepted transaction directions.
TRANSACTION_TYPES = ("debit", "credit")

# Stress bands from highest to lowest with their lower score bound.
BAND_CUTS = (("CRITICAL", 0.70), ("HIGH", 0.50), ("MODERATE", 0.30))
LOW_BAND = "LOW"
BANDS = ("LOW", "MODERATE", "HIGH", "CRITICAL")
AT_RISK_BANDS = ("CRITICAL", "HIGH")

# Stress components in composite order: (column, weight).
COMPONENT_WEIGHTS = (
    ("score_spend_pressure", 0.25),
    ("score_income_irregular", 0.20),
    ("score_high_risk_exposure", 0.15),
    ("score_income_shock", 0.20),
    ("score_payday_dependency", 0.10),
    ("score_atm_dependency", 0.05),
    ("score_impulse_spend", 0.05),
)
COMPONENTS = tuple(name for name, _ in COMPONENT_WEIGHTS)


@dataclass(frozen=True)
class StressConfig:
    """Tunable knobs of the scoring model; defaults reproduce the published model."""

    short_frame: int = 7
    long_frame: int = 30
    acceleration_offset: int = 7
    month_frame: int = 3
    income_drop_factor: float = 0.70
    spend_pressure_divisor: float = 1.5
    income_cv_multiplier: float = 2.0
    high_risk_multiplier: float = 5.0
    drop_weight: float = 0.8
    consecutive_weight: float = 0.2
    payday_multiplier: float = 0.5
    atm_multiplier: float = 4.0
    impulse_multiplier: float = 2.5
    component_weights: tuple = COMPONENT_WEIGHTS
    band_cuts: tuple = BAND_CUTS
    high_risk_categories: tuple = HIGH_RISK_CATEGORIES
    priority_score_weight: float = 0.50
    priority_persistence_weight: float = 0.30
    priority_payday_weight: float = 0.20
    priority_payday_cap: float = 5.0
    top_risk_users: int = 500
    extra: dict = field(default_factory=dict)


DEFAULT = StressConfig()
