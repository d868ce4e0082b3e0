"""The customer feature table: behaviour, sentiment, lifetime value and the churn label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULTS, ChurnRules
from stayline.functions.numeric import finite_or_zero, zero_if_null
from stayline.operators.joins import join_customer_tables
from stayline.operators.rfm import RFM_COLUMNS
from stayline.operators.sentiment import SENTIMENT_COLUMNS
from stayline.operators.statistics import Statistics, population_statistics

FEATURE_COLUMNS = (
    *RFM_COLUMNS,
    *SENTIMENT_COLUMNS,
    "avg_purchase_value",
    "purchase_frequency",
    "clv",
    "churned",
)
# Profile columns that can be null, NaN or infinite. The feature table replaces such values with 0.
MEASURED_COLUMNS = (
    "monetary_total",
    "monetary_avg",
    "resolution_time_avg",
    *SENTIMENT_COLUMNS,
)


def customer_features(
    rfm: DataFrame, sentiment: DataFrame, rules: ChurnRules = DEFAULTS.churn
) -> DataFrame:
    """The feature table from separate ``rfm_base`` and ``customer_sentiment`` tables."""
    return with_features(join_customer_tables(rfm, sentiment), rules)


def base_churn_rate(rules: ChurnRules = DEFAULTS.churn) -> Column:
    """Aggregate the share of lapsed, low-sentiment customers, with a lower bound. Null if empty."""
    rate = F.avg(
        _lapsed_and_unhappy(rules.lapse_days, rules.rate_sentiment_below).cast("int")
    )
    return F.when(rate < rules.lowest_rate, rules.lowest_rate).otherwise(rate)


def churn_label(rules: ChurnRules = DEFAULTS.churn) -> Column:
    """Return 1 for a lapse with low sentiment or a long lapse with many tickets, otherwise 0."""
    sentiment_churn = _lapsed_and_unhappy(rules.lapse_days, rules.label_sentiment_below)
    has_long_lapse = F.col("recency_days") > rules.long_lapse_days
    ticket_churn = has_long_lapse & (F.col("ticket_volume") > rules.tickets_above)
    return F.when(sentiment_churn | ticket_churn, 1).otherwise(0)


def with_features(
    profiles: DataFrame,
    rules: ChurnRules = DEFAULTS.churn,
    stats: Statistics | None = None,
) -> DataFrame:
    """Add lifetime value, its two factors and the churn label, and set non-finite values to 0.

    Lifetime value is the average purchase times the purchase count, each at least 1, divided by
    the base churn rate, which is computed here unless ``stats`` is given. Null and non-finite
    values are replaced last, so a customer with no purchase amounts has a lifetime value of 0.
    """
    stats = stats or population_statistics(
        profiles, {"churn_rate": base_churn_rate(rules)}
    )
    monetary_avg = F.col("monetary_avg")
    purchase_value = F.when(monetary_avg < 1, 1.0).otherwise(monetary_avg)
    purchase_frequency = F.greatest("frequency", F.lit(1))
    columns_to_fill = [name for name in MEASURED_COLUMNS if name in profiles.columns]
    return profiles.withColumns(
        {
            **{name: finite_or_zero(F.col(name)) for name in columns_to_fill},
            "avg_purchase_value": finite_or_zero(purchase_value),
            "purchase_frequency": purchase_frequency,
            "clv": finite_or_zero(
                purchase_value * purchase_frequency / stats["churn_rate"]
            ),
            "churned": churn_label(rules),
        }
    )


def _lapsed_and_unhappy(lapse_days: int, sentiment_below: float) -> Column:
    return (F.col("recency_days") > lapse_days) & (
        zero_if_null("sentiment_mean") < sentiment_below
    )
