"""Business rule configuration: weights, thresholds, costs and word lists, with their defaults.

Operators take only the rule group they need. Jobs take the full ``Settings``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any, TypeVar

HEALTHY, AT_RISK, CRITICAL = SEGMENTS = ("Healthy", "At Risk", "Critical")
HIGH, MEDIUM, LOW = CONFIDENCE_LEVELS = ("High", "Medium", "Low")

Rules = TypeVar("Rules")


@dataclass(frozen=True)
class SentimentRules:
    """Keyword lexicon and the lookback window for recent sentiment, from the latest text."""

    positive_words: tuple[str, ...] = (
        "great",
        "satisfied",
        "quickly",
        "fast",
        "solved",
    )
    negative_words: tuple[str, ...] = (
        "terrible",
        "slow",
        "unresolved",
        "disappointed",
        "bugs",
    )
    recent_days: int = 30


@dataclass(frozen=True)
class ChurnRules:
    """Thresholds for the churn label and for the base churn rate used in lifetime value."""

    lapse_days: int = 90
    label_sentiment_below: float = -0.10
    long_lapse_days: int = 110
    tickets_above: int = 5
    rate_sentiment_below: float = -0.15
    lowest_rate: float = 0.03


@dataclass(frozen=True)
class HealthRules:
    """Weights for the health score and its RFM component, and the segment thresholds."""

    churn_weight: float = 0.4
    sentiment_weight: float = 0.3
    rfm_weight: float = 0.3
    recency_weight: float = 0.4
    frequency_weight: float = 0.3
    monetary_weight: float = 0.3
    healthy_from: float = 70.0
    at_risk_from: float = 40.0


@dataclass(frozen=True)
class ValueRules:
    """Intervention cost and uplift per segment, and quantile cutoffs for confidence levels."""

    cost: Mapping[str, float] = field(
        default_factory=lambda: {CRITICAL: 45.0, AT_RISK: 20.0, HEALTHY: 8.0}
    )
    other_cost: float = 15.0
    uplift: Mapping[str, float] = field(
        default_factory=lambda: {CRITICAL: 0.22, AT_RISK: 0.16, HEALTHY: 0.06}
    )
    other_uplift: float = 0.10
    sentiment_slope: float = -0.10
    adjustment_range: tuple[float, float] = (-0.05, 0.08)
    uplift_range: tuple[float, float] = (0.02, 0.45)
    medium_quantile: float = 0.33
    high_quantile: float = 0.66


@dataclass(frozen=True)
class Action:
    """A retention action that the team can take for a customer."""

    name: str
    reason: str
    cost: float


@dataclass(frozen=True)
class ActionRules:
    """Retention actions, listed in rule evaluation order, and the rule thresholds."""

    outreach: Action = Action(
        "Executive retention outreach", "High value account with critical risk", 55.0
    )
    callback: Action = Action(
        "Priority support callback", "Critical health segment", 25.0
    )
    resolution: Action = Action(
        "Proactive issue resolution", "Negative sentiment trend", 22.0
    )
    offer: Action = Action(
        "Targeted retention offer", "High recency and declining activity", 18.0
    )
    upsell: Action = Action("Upsell premium plan", "High value healthy customer", 12.0)
    check_in: Action = Action("Automated check-in email", "Maintain engagement", 3.0)
    high_value_quantile: float = 0.75
    high_return_quantile: float = 0.75
    sentiment_below: float = -0.2
    recency_above: int = 90


@dataclass(frozen=True)
class ReasonRules:
    """Inclusive thresholds for reporting a signal as a reason for a customer's risk."""

    probability_from: float = 0.60
    sentiment_up_to: float = -0.2
    recency_from: int = 90
    tickets_from: int = 6
    mentions_from: int = 6
    reasons_shown: int = 3


@dataclass(frozen=True)
class PriorityRules:
    """Weights for the priority score and for each confidence level."""

    probability_weight: float = 0.45
    value_weight: float = 0.35
    confidence_weight: float = 0.20
    cost_weight: float = 0.10
    trust: Mapping[str, float] = field(
        default_factory=lambda: {HIGH: 1.0, MEDIUM: 0.85, LOW: 0.7}
    )
    other_trust: float = 0.8


@dataclass(frozen=True)
class CampaignRules:
    """Campaign sizes and budgets to compare during planning."""

    percents: tuple[int, ...] = (5, 10, 20)
    budgets: tuple[int, ...] = (5_000, 10_000, 25_000, 50_000, 100_000)
    slider_budgets: tuple[int, ...] = tuple(range(5_000, 100_001, 5_000))
    standard_budget: int = 25_000
    shortlist: int = 3_000


@dataclass(frozen=True)
class ModelRules:
    """Feature columns, label and hyperparameters for the churn classifiers."""

    inputs: tuple[str, ...] = (
        "recency_days",
        "frequency",
        "monetary_avg",
        "ticket_volume",
        "resolution_time_avg",
        "social_mentions_count",
        "sentiment_mean",
        "sentiment_trend",
        "clv",
    )
    label: str = "churned"
    candidates: tuple[str, ...] = (
        "logistic_regression",
        "random_forest",
        "boosted_trees",
    )
    seed: int = 42
    test_percent: int = 20
    folds: int = 5
    logistic_iterations: int = 1_200
    forest_trees: int = 250
    forest_depth: int = 30
    forest_bins: int = 256
    boosting_trees: int = 250
    boosting_depth: int = 5
    boosting_rate: float = 0.05
    boosting_sample: float = 0.9
    boosting_bins: int = 256


@dataclass(frozen=True)
class Settings:
    """All rule groups for a pipeline run."""

    sentiment: SentimentRules = field(default_factory=SentimentRules)
    churn: ChurnRules = field(default_factory=ChurnRules)
    health: HealthRules = field(default_factory=HealthRules)
    value: ValueRules = field(default_factory=ValueRules)
    actions: ActionRules = field(default_factory=ActionRules)
    reasons: ReasonRules = field(default_factory=ReasonRules)
    priority: PriorityRules = field(default_factory=PriorityRules)
    campaigns: CampaignRules = field(default_factory=CampaignRules)
    models: ModelRules = field(default_factory=ModelRules)


DEFAULTS = Settings()


def apply_overrides(rules: Rules, overrides: Mapping[str, Any]) -> Rules:
    """Copy ``rules`` with nested overrides applied, e.g. ``{"health": {"healthy_from": 75}}``."""
    unknown_keys = sorted(set(overrides) - {item.name for item in fields(rules)})
    if unknown_keys:
        raise ValueError(
            f"{type(rules).__name__} has no setting named {', '.join(unknown_keys)}"
        )

    def merge(current: Any, override: Any) -> Any:
        if is_dataclass(current):
            return apply_overrides(current, override)
        if isinstance(current, Mapping):
            return {**current, **override}
        return (
            type(current)(override) if isinstance(current, (tuple, float)) else override
        )

    return replace(
        rules,
        **{
            name: merge(getattr(rules, name), value)
            for name, value in overrides.items()
        },
    )
