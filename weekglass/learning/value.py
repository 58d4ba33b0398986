"""Forecast each known user's expected revenue over the next four weeks.

The forecast is the purchase probability times the expected spend given a purchase. Both parts are trained
on features as of four weeks before the cutoff, with labels from the four weeks up to it. Spend is then
scaled by the last week's order rate relative to those four weeks, so a sales peak that has ended isn't
projected forward.
"""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.functions.dates import parse_export_date
from weekglass.functions.events import is_event, purchase_revenue
from weekglass.functions.measures import money_sum
from weekglass.learning.classifier import (
    HORIZON_DAYS,
    train_classifier,
    with_probability,
)
from weekglass.sources.scratch import checkpoint

# Activity features use a fixed four-week lookback, so they are comparable regardless of history length.
FEATURES = {
    "idle_weeks": "idle_days / 7",
    "regularity": "log1p(active_days)",
    "cart_habit": "log1p(cart_days)",
    "order_habit": "log1p(order_days)",
    "spending": "log1p(recent_revenue)",
    "account": "int(signed_in)",
}
SPEND_SCHEMA = "base_spend double, carry_over double, level double"
# Pseudocount of order days added to the numerator and denominator of `level`, keeping it near 1 for small shops.
LEVEL_PRIOR = 20


class ValueModel(NamedTuple):
    """A purchase classifier and one row of spend coefficients: level * (base_spend + carry_over * recent_revenue)."""

    will_buy: PipelineModel
    spend: DataFrame


def aggregate_user_days(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per known user and active day."""
    return (
        events.filter("user_pseudo_id IS NOT NULL")
        .groupBy("user_pseudo_id", parse_export_date("event_date").alias("day"))
        .agg(
            F.bool_or(is_event("add_to_cart")).alias("carted"),
            F.bool_or(is_event("purchase")).alias("ordered"),
            F.expr("count_if(user_id != '') > 0 AS signed_in"),
            F.sum(purchase_revenue()).alias("revenue"),
        )
    )


def build_user_features(user_days: DataFrame, cutoff: Column) -> DataFrame:
    """Return features as of the cutoff for users seen by then, and their actual_revenue in the next four weeks."""
    age, revenue = F.col("age"), F.col("revenue")
    is_historical = age >= 0
    is_recent = age.between(0, HORIZON_DAYS - 1)
    return (
        user_days.withColumn("age", F.datediff(cutoff, "day"))
        .filter(age >= -HORIZON_DAYS)
        .groupBy("user_pseudo_id")
        .agg(
            F.min(F.when(is_historical, age)).alias("idle_days"),
            F.count_if(is_recent).alias("active_days"),
            F.count_if(is_recent & F.col("carted")).alias("cart_days"),
            F.count_if(is_recent & F.col("ordered")).alias("order_days"),
            F.bool_or(is_historical & F.col("signed_in")).alias("signed_in"),
            F.greatest(money_sum(F.when(is_recent, revenue)), F.lit(0)).alias(
                "recent_revenue"
            ),
            money_sum(F.when(is_historical, revenue)).alias("revenue_before"),
            money_sum(F.when(~is_historical, revenue)).alias("actual_revenue"),
        )
        .filter("idle_days IS NOT NULL")
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in FEATURES.items()))
    )


def train(user_days: DataFrame, cutoff: Column) -> ValueModel:
    """Train the value model using only data up to and including the cutoff."""
    user_features = build_user_features(user_days, F.date_sub(cutoff, HORIZON_DAYS))
    training_df = checkpoint(
        user_features.withColumn("bought", F.col("actual_revenue") > 0)
    )
    slope = (
        "round(least(greatest(regr_slope(actual_revenue, recent_revenue), 0), 1), 4)"
    )
    intercept = f"avg(actual_revenue) - {slope} * avg(recent_revenue)"
    spend = training_df.filter("bought").selectExpr(
        f"round(greatest({intercept}, min(actual_revenue), 0), 2) AS base_spend",
        f"{slope} AS carry_over",
    )
    classifier = train_classifier(training_df, list(FEATURES), "bought")
    return ValueModel(
        classifier,
        spend.withColumn(
            "level", _compute_relative_order_rate(user_days, cutoff).scalar()
        ),
    )


def _compute_relative_order_rate(user_days: DataFrame, cutoff: Column) -> DataFrame:
    """Return the smoothed ratio of the one-week order rate to the four-week rate, both ending at the cutoff."""
    orders = user_days.filter("ordered").select(F.datediff(cutoff, "day").alias("age"))
    last_week, all_weeks = (
        F.count_if(F.col("age").between(0, num_days - 1))
        for num_days in (7, HORIZON_DAYS)
    )
    return orders.agg(
        (last_week * HORIZON_DAYS / 7 + LEVEL_PRIOR) / (all_weeks + LEVEL_PRIOR)
    )


def forecast(model: ValueModel, user_days: DataFrame, cutoff: Column) -> DataFrame:
    """Return each known user's revenue up to the cutoff, and actual and predicted revenue for the next four weeks."""
    scored_users = with_probability(
        model.will_buy, build_user_features(user_days, cutoff), "chance"
    )
    return scored_users.withColumn(
        "spend", model.spend.select(F.struct("*")).scalar()
    ).selectExpr(
        "user_pseudo_id",
        "revenue_before",
        "actual_revenue",
        "chance * spend.level * (spend.base_spend + spend.carry_over * recent_revenue) AS predicted_revenue",
    )
