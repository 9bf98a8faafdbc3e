"""The scoring chain from raw deliveries to marts, as one composable object.

``ScoringChain`` wires the stages together lazily; nothing runs until an
action. The scores can be persisted once and shared by the three marts and the
reports, as a daily refresh does.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from stresslens import config as C
from stresslens.operators.sequence import long_keys
from stresslens.plans import marts, scoring, signals, staging, velocity


@dataclass
class ScoringChain:
    txns: DataFrame
    holders: DataFrame
    cfg: C.StressConfig = field(default_factory=lambda: C.DEFAULT)

    @cached_property
    def curated(self) -> DataFrame:
        return staging.curated_ledger(self.txns)

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_curated(self.curated, self.holders, self.cfg)

    @cached_property
    def monthly_cents(self) -> DataFrame:
        return signals.monthly_cashflow_cents(self.curated, self.holders, self.cfg)

    @cached_property
    def signals_cents(self) -> DataFrame:
        return signals.income_signals_cents(self.monthly_cents, self.cfg)

    @cached_property
    def scores_units(self) -> DataFrame:
        """Scores with the internal ``_units`` and cent columns (for marts and reports)."""
        return scoring.stress_scores_cents(self.signals_cents, self.cfg)

    @property
    def monthly(self) -> DataFrame:
        return self.monthly_cents.select(*signals.MONTHLY_COLUMNS)

    @property
    def signals(self) -> DataFrame:
        return self.signals_cents.select(*signals.SIGNAL_COLUMNS)

    @property
    def scores(self) -> DataFrame:
        return self.scores_units.select(*scoring.SCORE_COLUMNS)

    def velocity(self, **kwargs) -> DataFrame:
        # A holder has no more staged rows than deliveries, and those are counted without a shuffle of the ledger.
        return velocity.spend_velocity(self.staged, self.cfg, heavy_holders=long_keys(self.txns, "user_id"), **kwargs)

    def cohort_health(self) -> DataFrame:
        return marts.cohort_health(self.scores_units, self.cfg)

    def user_risk_profile(self) -> DataFrame:
        return marts.user_risk_profile(self.scores_units, self.cfg)

    def kpi_summary(self) -> DataFrame:
        return marts.kpi_summary(self.scores_units)

    def with_scores(self, scores_units: DataFrame) -> "ScoringChain":
        """A copy whose marts read the given (e.g. persisted) scores."""
        other = ScoringChain(self.txns, self.holders, self.cfg)
        other.__dict__["scores_units"] = scores_units
        return other

    def with_monthly(self, monthly_cents: DataFrame) -> "ScoringChain":
        """A copy that scores the given (e.g. persisted) monthly cash flow."""
        other = ScoringChain(self.txns, self.holders, self.cfg)
        other.__dict__["monthly_cents"] = monthly_cents
        return other
