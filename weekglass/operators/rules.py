"""Anomaly detection rules: the monitored metrics and the thresholds at which a change raises a signal."""

from dataclasses import dataclass
from typing import NamedTuple


class MetricCheck(NamedTuple):
    """A monitored metric. Requires `volume` >= `min_volume` in both weeks and a minimum share of `share_of`."""

    metric: str
    label: str
    volume: str
    min_volume: int
    share_of: str


# Divergence (traffic grows but revenue does not) is monitored like a metric, with its own thresholds.
DIVERGENCE_RULE = "traffic_vs_revenue"

# Monitored metrics. Their order is the tie-breaker when ranking signals.
METRIC_CHECKS = (
    MetricCheck("revenue", "Revenue", "transactions", 20, "revenue"),
    MetricCheck("transactions", "Transactions", "transactions", 20, "revenue"),
    MetricCheck("sessions", "Sessions", "sessions", 1000, "sessions"),
    MetricCheck("users", "Users", "sessions", 1000, "sessions"),
    MetricCheck("conversion_rate", "Conversion rate", "sessions", 1000, "sessions"),
    MetricCheck("engagement_rate", "Engagement rate", "sessions", 1000, "sessions"),
    MetricCheck("aov", "Average order value", "transactions", 30, "revenue"),
    MetricCheck(
        "revenue_per_session", "Revenue per session", "sessions", 1000, "sessions"
    ),
    MetricCheck(
        "view_to_cart_rate",
        "Product view to cart rate",
        "sessions_with_product_view",
        300,
        "sessions",
    ),
    MetricCheck(
        "cart_to_checkout_rate",
        "Cart to checkout rate",
        "sessions_with_add_to_cart",
        150,
        "sessions",
    ),
    MetricCheck(
        "checkout_to_purchase_rate",
        "Checkout to purchase rate",
        "sessions_with_checkout",
        100,
        "sessions",
    ),
    MetricCheck(
        DIVERGENCE_RULE,
        "Traffic up, revenue not following",
        "sessions",
        1000,
        "sessions",
    ),
)


@dataclass(frozen=True)
class DetectionRules:
    """Anomaly detection thresholds. Changes and shares are percentages; scores are in standard deviations."""

    checks: tuple[MetricCheck, ...] = METRIC_CHECKS
    baseline_weeks: int = 4
    min_share: float = 5
    min_gap_to_total: float = 15
    watch_change: float = 10
    warning_change: float = 15
    warning_score: float = 1.5
    critical_change: float = 25
    critical_score: float = 2
    unusual_previous_score: float = 2
    tracking_change: float = 50
    divergence_traffic_growth: float = 20
    divergence_revenue_growth: float = 2
    divergence_warning_change: float = -5
    signals_for_total: int = 6
    signals_per_segment: int = 2


DEFAULT_RULES = DetectionRules()
