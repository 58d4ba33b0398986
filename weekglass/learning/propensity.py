"""Session purchase propensity model, using only features available at session start."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekglass.learning.classifier import train_classifier, with_probability
from weekglass.operators.sequences import with_prior_session_aggregates, running_sum

_CATEGORICAL_FEATURES = ("source", "medium", "campaign", "device", "country")
_HISTORY_COUNTERS = {
    "earlier_sessions": "1",
    "earlier_carts": "int(added_to_cart)",
    "earlier_checkouts": "int(began_checkout)",
    "earlier_purchases": "int(purchased)",
}
# Counts are capped or converted to smoothed rates, so that one very active user doesn't dominate the feature scale.
_DERIVED_FEATURES = {
    "visit": "string(if(session_number > 5, 5, session_number))",
    "seen_before": "least(earlier_sessions, 3)",
    "bought_before": "least(earlier_purchases, 2)",
    "cart_rate": "earlier_carts / (earlier_sessions + 1)",
    "checkout_rate": "earlier_checkouts / (earlier_sessions + 1)",
    "purchase_rate": "earlier_purchases / (earlier_sessions + 1)",
}
FEATURES = (*_CATEGORICAL_FEATURES, *_DERIVED_FEATURES)
SESSION_COLUMNS = (
    "session_key",
    "user_pseudo_id",
    "session_date",
    "session_start_ts",
    "session_number",
    *_CATEGORICAL_FEATURES,
    "added_to_cart",
    "began_checkout",
    "purchased",
)


def with_features(sessions: DataFrame) -> DataFrame:
    """Add features derived from the session number and the user's prior sessions. Drops null user ids."""
    running_counts = {
        name: running_sum(F.expr(expr)) for name, expr in _HISTORY_COUNTERS.items()
    }
    with_history = with_prior_session_aggregates(
        sessions.filter("user_pseudo_id IS NOT NULL"), running_counts
    )
    return with_history.selectExpr(
        *sessions.columns,
        *(f"{expr} AS {name}" for name, expr in _DERIVED_FEATURES.items()),
    )


def train(sessions: DataFrame) -> PipelineModel:
    """Train the propensity model using only the given sessions."""
    return train_classifier(with_features(sessions), FEATURES, "purchased")


def score(model: PipelineModel, session_features: DataFrame) -> DataFrame:
    """Return each session's purchase probability and actual outcome. Expects the output of `with_features`."""
    scored = with_probability(model, session_features, "score")
    return scored.select("session_key", "user_pseudo_id", "purchased", "score")
